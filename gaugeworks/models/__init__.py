"""Regression models: training, inference, evaluation and a versioned model registry."""
