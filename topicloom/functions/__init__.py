"""Column expressions. Everything here builds native Spark SQL expressions."""
