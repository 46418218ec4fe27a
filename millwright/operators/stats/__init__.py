"""Statistics and inference. Spark computes every statistic over the full dataset; NumPy only receives aggregates."""
