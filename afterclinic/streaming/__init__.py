"""Tables maintained incrementally with Structured Streaming.

Late data is always accepted, so no watermark could evict entries from Spark's state store. The
output table serves as the state instead. A micro-batch either appends its totals or overwrites the
rows for its keys, rewriting only the affected day partitions or buckets. The batch ID is committed
with the data, so a batch replayed after a restart is skipped.

Each function processes the files added since its last run on the same `output` and returns the
table. If `pace` has a trigger interval, it polls for new files until it is stopped.
"""
