"""Input data sources: schemas, tables and uploaded export files."""
