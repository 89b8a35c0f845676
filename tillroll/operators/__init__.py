"""Relational compositions that Spark lacks as single operators.

Skew-safe ranking, exact quantiles, as-of and range joins, type-2 history, incremental
merges and data checks, each built from DataFrame joins, aggregates and windows.
"""
