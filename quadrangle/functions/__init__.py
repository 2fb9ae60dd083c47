"""Business rules implemented as reusable column expressions using Spark's built-in functions."""
