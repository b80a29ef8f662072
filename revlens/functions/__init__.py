"""Column expressions for text and vectors, all evaluated inside the JVM."""
