"""Model families and hyperparameter search strategies."""
