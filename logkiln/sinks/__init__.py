"""Writers for the curated table, its catalog entry, the quarantine and raw exports."""
