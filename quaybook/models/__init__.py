"""Models trained on historical data, using MLlib or aggregations."""
