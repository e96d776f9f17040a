"""Column expressions composed of built-in Spark functions, so they all run in the JVM."""
