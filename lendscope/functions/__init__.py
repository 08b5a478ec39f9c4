"""Column expressions composed from Spark built-in functions, which run in the JVM."""
