"""Scalar functions implemented as Spark SQL expressions.

Every function takes and returns SQL expression strings, so they compose like ordinary calls and are passed to Spark
as a single expression via ``selectExpr``, ``filter`` or ``expr``. All of them use built-in functions only, never
raise on bad data and do not depend on the session time zone.
"""
