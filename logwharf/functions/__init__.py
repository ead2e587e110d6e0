"""Scalar functions that take and return Spark SQL expression strings.

Strings work in ``selectExpr``, ``where`` and settings files alike, and a long expression reaches
the JVM in a single call. Values that come from data or settings must be escaped with ``sql.literal``.
"""
