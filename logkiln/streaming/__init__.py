"""Structured Streaming jobs.

Each job returns a running `StreamingQuery` and can be stopped at any point and restarted from its
checkpoint without data loss or duplicates. Late data is never dropped.
The alarm and claim jobs keep a small amount of per-key state in Spark's state store. The others
keep state in the output table, where it can grow over time while each micro-batch touches only
the affected date partitions.
"""
