"""Analytics reports on the curated table.

Every report applies a partial aggregation to the events before any sort or join.
Unless noted otherwise, rows are not deduplicated and a null service forms its own group.
"""
