"""Column-level helpers: cleaning, parsing, hashing and nested data.

Every helper returns a Spark ``Column`` or applies built-in expressions to a
DataFrame, so whole-stage code generation covers them and no Python runs per
row.
"""
