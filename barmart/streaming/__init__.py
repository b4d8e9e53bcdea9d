"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``start_*`` function returns a running query. Most must never drop late rows, so they cannot
use a watermark to evict state. They keep state in day-partitioned tables instead of the state
store, and each micro-batch reads only the affected partitions. Batch processing is idempotent,
which together with checkpointing gives exactly-once results.

Static tables (companies, watchlists) are used as of job startup.
"""
