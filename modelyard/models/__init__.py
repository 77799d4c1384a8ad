"""Feature stages, estimators and model storage formats."""
