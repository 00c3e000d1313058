"""Sales dashboard metrics, computed from the dashboard's CSV export.

Rows are not deduplicated. A sum that includes a missing quantity is null rather than understated,
unless the report states that it skips nulls.
"""
