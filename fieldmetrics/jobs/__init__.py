"""Batch jobs that read their inputs, write results and return the written data.

Each job overwrites only its own subdirectories of the output directory, so it is safe to rerun.
If an optional output directory is omitted, a new one is created under ``spark.checkpoint.dir``.
"""
