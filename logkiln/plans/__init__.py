"""End-to-end batch jobs that read input from storage and write output back to storage."""
