"""Spark SQL expression builders for cell-level rules.

Each function takes SQL expressions as strings, usually column names, and returns a SQL string.
The results can be used in `selectExpr`, `where` and `spark.sql`, and run entirely in the JVM.
"""
