"""Reports, organised by domain.

In each domain, topic modules transform DataFrames into reports, ``queries`` runs them on a directory
of tables, and ``sql`` provides equivalent DuckDB queries that the tests use as a reference.
"""
