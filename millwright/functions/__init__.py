"""Column expressions: each function takes and returns columns without triggering a Spark job."""
