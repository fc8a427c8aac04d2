"""Domain-agnostic DataFrame operators, parameterized by columns, limits and tag fields.

All operators are designed for skewed data, where a single key may account for a third of the rows.
"""
