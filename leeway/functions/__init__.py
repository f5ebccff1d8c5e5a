"""Column expressions. All use built-in Spark functions except the two p-value UDFs."""
