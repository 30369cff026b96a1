"""Skew-resistant aggregations, joins and sorting."""
