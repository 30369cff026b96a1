"""Predefined queries, each taking a Spark session and a directory of input tables.

Each topic includes DuckDB reference SQL that defines the expected results under the default
settings. ``resow.plans.statements`` assembles those files, and the tests compare both outputs.
"""
