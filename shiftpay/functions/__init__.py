"""Builders for row-level Spark SQL expressions.

Each function takes and returns SQL strings, so an expression works in ``F.expr``,
``selectExpr`` or ``spark.sql`` and is sent to the JVM in a single call regardless of its size.
All expressions use only built-in functions and work with ANSI mode on or off.
"""
