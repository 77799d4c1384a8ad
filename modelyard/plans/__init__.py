"""Idempotent jobs that combine operators and persist their results to a workspace."""
