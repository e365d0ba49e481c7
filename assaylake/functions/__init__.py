"""Column expressions: text, number, identifier, JSON and hash functions.

Every function takes a column name or ``Column`` and returns a ``Column`` built from Spark's
built-in expressions, so it stays inside whole-stage code generation and works on batch and
streaming DataFrames alike.
"""
