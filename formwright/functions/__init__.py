"""Scalar helpers that build Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

Operators generate expressions per column and per dependency. A SQL string needs one JVM call,
whereas a ``Column`` tree needs about a dozen per node.
"""
