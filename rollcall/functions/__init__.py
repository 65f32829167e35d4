"""Column expressions for parsing exported text. All of them run inside the JVM."""
