"""Scalar expression builders.

These functions take and return Spark SQL expression strings, so a projection over hundreds of columns
needs a single JVM call, whereas `Column` objects need several calls per operator.
"""
