"""Core DataFrame transformations, grouped by domain.

Operators never modify a table. An operator that represents an update returns the resulting rows,
and :mod:`tallyhouse.steps` turns those into writes.
"""
