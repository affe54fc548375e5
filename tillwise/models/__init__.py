"""Predictive models and customer clustering."""
