"""Spark SQL expression builders.

Expressions are SQL strings rather than ``Column`` trees. Catalyst gets the same expressions
either way, but a string costs one JVM call instead of dozens, which matters for panels with
two hundred columns.
"""
