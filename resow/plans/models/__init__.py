"""Retention model training, evaluation and inference."""
