"""User preference models, fitted with joins and aggregations and evaluated on held-out data."""
