"""Directory utilities, scratch storage and atomic tables on any file system Spark supports."""
