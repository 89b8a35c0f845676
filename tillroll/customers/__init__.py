"""Customer models: segments, the account dimension and the customer 360 view."""
