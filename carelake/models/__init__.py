"""Feature preparation, model training, evaluation protocols and explanations on MLlib."""
