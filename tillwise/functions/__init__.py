"""Shared column expressions for consistent handling of timestamps, money and text across jobs."""
