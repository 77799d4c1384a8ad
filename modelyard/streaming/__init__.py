"""Structured Streaming jobs that score requests and keep monitoring tables up to date."""
