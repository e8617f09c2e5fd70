"""Builders for scalar and aggregate SQL expressions.

Each function takes and returns Spark SQL strings, so the result works with ``selectExpr``, ``where``, ``F.expr``
and ``spark.sql``, and a wide projection needs one JVM call instead of thousands.
"""
