"""Spark SQL expression builders.

Each takes and returns SQL expression strings, so they can be composed and passed to `selectExpr`, `where`
and `aliased_columns`. They expand to built-in functions only, so rows never leave the JVM.
"""
