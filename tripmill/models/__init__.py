"""Preprocessing recipes, regression families, hyperparameter search and the model registry."""
