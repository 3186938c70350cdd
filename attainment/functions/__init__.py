"""Column expressions shared by the operators: date parsing, text cleanup,
season labels, limits and the geometric mean.

Every helper returns a `pyspark.sql.Column` built from Spark's own functions,
so it stays inside whole-stage code generation and never calls Python per row.
"""
