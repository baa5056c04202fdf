"""Training data preparation, classifier fitting and model comparison."""
