"""DataFrame operators that run on Spark."""
