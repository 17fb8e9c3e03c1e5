"""Models trained on the status history. Each model is a DataFrame, so it is stored and applied like any table."""
