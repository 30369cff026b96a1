"""Territories, market penetration and campaign reach."""
