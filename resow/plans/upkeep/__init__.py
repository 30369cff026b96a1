"""Seasonal job runs and maintenance of stored tables."""
