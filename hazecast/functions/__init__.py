"""Column expressions for timestamps, numbers and paths. All are evaluated in the JVM."""
