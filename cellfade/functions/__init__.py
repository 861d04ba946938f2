"""Builders for Spark SQL expression strings, for use with ``selectExpr`` and ``expr``.

A readout has a hundred bin columns, and seven hundred parameters once fitted. A SQL string needs
one JVM call regardless of its size, whereas a tree of ``Column`` objects needs several per node.
"""
