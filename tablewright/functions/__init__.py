"""Spark SQL expression builders for ``selectExpr``, ``where`` and ``F.expr``.

They take and return SQL strings. Every ``Column`` method makes several JVM calls, which adds up to
seconds on a table with hundreds of columns; a SQL string needs one call regardless of its size.
"""
