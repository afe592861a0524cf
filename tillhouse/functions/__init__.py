"""Column expressions for the shop's business rules. All use built-in Spark functions, so they run in the JVM."""
