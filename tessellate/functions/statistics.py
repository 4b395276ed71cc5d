"""Aggregates of two measures that hold for constant ones too."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _changes(c: Column, within: float) -> Column:
    return F.max(c) - F.min(c) > within * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))


def correlation(x: Column, y: Column, within: float = 0.0) -> Column:
    """Pearson's correlation over the rows that have both; null if either is constant (``within`` its size)."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    value = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_changes(x, within) & _changes(y, within), value)


def slope(x: Column, y: Column, within: float = 0.0) -> Column:
    """Slope of the least-squares line of y over x; 0 if y is constant (``within`` its size)."""
    return F.when(_changes(y, within), F.try_divide(F.covar_pop(x, y), F.var_pop(x))).otherwise(F.lit(0.0))
