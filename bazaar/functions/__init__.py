"""Column expressions shared by the jobs; all built-in, JVM-side functions."""

from bazaar.functions.exprs import day_name_padded, div_round, pct_round

__all__ = ["day_name_padded", "div_round", "pct_round"]
