"""Column expressions: every function returns a pyspark Column and runs in the JVM."""
