"""DataFrame transformations for curation, ingestion and monitoring."""
