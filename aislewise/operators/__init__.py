"""Relational building blocks the analyses share: rollups with a hierarchy
level, exact top-k per group that survives skewed groups, neighbour periods
within a series, and row numbers and running totals over whole tables."""
from aislewise.operators.ranking import number_rows, running_totals

__all__ = ["number_rows", "running_totals"]
