"""Column expressions that use Spark's built-in functions so that they run inside the JVM."""
