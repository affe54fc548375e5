"""Product catalog: categories, prices, stock and daily metrics."""
