"""Column-expression helpers that stay inside Spark's code generation."""
