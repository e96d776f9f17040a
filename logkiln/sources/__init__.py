"""Readers for raw log files, the curated table and snapshots of the pipeline's tables."""
