"""Machine learning models trained on the shop's history and evaluated on held-out data."""
