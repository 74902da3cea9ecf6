"""Column expressions composed of Spark built-in functions, which run inside the JVM."""
