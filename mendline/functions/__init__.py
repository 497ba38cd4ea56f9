"""Column expressions for the formats of the back office. All are built-ins and run in the JVM."""
