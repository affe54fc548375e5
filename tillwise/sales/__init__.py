"""Order processing and revenue aggregation by day, category and region."""
