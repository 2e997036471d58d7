"""Column expressions for text, time, numbers and JSON. All of them run inside the JVM."""
