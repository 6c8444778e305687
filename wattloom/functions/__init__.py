"""Column expressions for JSON strings, timestamps and measures. All of them run in the JVM."""
