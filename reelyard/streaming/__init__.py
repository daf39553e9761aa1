"""Streaming jobs that update tables incrementally.

Rows can be duplicated or arrive up to a month late, and none may be dropped. No watermark could
safely evict entries from Spark's state store, so state is kept in stored tables instead. These are
partitioned by calendar period, and each micro-batch reads and rewrites only affected partitions.
"""
