"""Column expression helpers that take and return `Column`s and run in Spark's generated code."""
