"""Models trained on the order history and the catalog."""
