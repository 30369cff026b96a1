"""Uploads, export file ingestion and input data quality."""
