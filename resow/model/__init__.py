"""The retention model: feature selection, encoding, training and evaluation."""
