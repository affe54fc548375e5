"""Spark jobs for e-commerce order and clickstream analytics."""

__version__ = "0.1.0"
