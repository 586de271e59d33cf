"""MLlib models trained on silver, using only features available when an order was placed."""
