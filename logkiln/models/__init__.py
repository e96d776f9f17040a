"""Models over the curated table: prediction, segmentation, template mining, incident detection."""
