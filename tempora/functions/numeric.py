"""Exact decimal arithmetic for reports on money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is a decimal sum and ``count`` the number of values it holds;
    division happens in decimal, never in floating point, so 1.005 rounds to
    1.01. NULL when ``count`` is 0 or ``total`` is NULL.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale)
