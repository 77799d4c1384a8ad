"""Predefined jobs and reports over a folder of subscriber tables. Each takes ``(spark, folder)``."""
