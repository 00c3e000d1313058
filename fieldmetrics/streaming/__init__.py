"""Tables maintained incrementally by Structured Streaming.

Sales and logger files may arrive weeks late and must still be included, so no watermark could
safely evict their state. The sinks instead keep state in date-partitioned tables in shared storage.
Each batch reads and writes only the affected dates, so older partitions add no processing cost.
"""
