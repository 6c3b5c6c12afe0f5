"""Column expressions shared by the operators. All are built-in functions that run in the JVM."""
