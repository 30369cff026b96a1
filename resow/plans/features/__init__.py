"""Customer and retailer features, and the training and scoring datasets built from them."""
