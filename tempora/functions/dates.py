"""Date and time helpers.

Open-ended spans use the date 9999-12-31 rather than NULL. No helper adds days
to that date: comparisons use ``datediff`` instead, so an open end never
overflows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The end date of a span or version that is still in force.
OPEN_END = dt.date(9999, 12, 31)

_EPOCH = dt.datetime(1970, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``: microseconds / 60,000,000."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), col(ts))


def yearmonth(d: str | Column) -> Column:
    """The month of a date as the integer YYYYMM."""
    return (F.year(col(d)) * 100 + F.month(col(d))).cast("int")


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from the month of ``first`` to the month of ``last``.

    Columns: ``yearmonth`` (YYYYMM), ``month_start`` and ``month_end``. The
    table holds exactly the months asked for, so its size is known before any
    join that broadcasts it.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    start = dt.date(first.year, first.month, 1)
    cal = spark.range(max(months, 0), numPartitions=1).select(
        F.add_months(F.lit(start), F.col("id").cast("int")).alias("month_start")
    )
    return cal.select(
        yearmonth("month_start").alias("yearmonth"),
        "month_start",
        F.last_day("month_start").alias("month_end"),
    )


def quarter_calendar(spark: SparkSession, year: int) -> DataFrame:
    """The four quarters of ``year``: ``quarter`` 1-4, ``quarter_start``, ``quarter_end``."""
    q = spark.range(1, 5, numPartitions=1).select(F.col("id").cast("int").alias("quarter"))
    q = q.withColumn(
        "quarter_start",
        F.make_date(F.lit(year), (F.col("quarter") - 1) * 3 + 1, F.lit(1)),
    )
    return q.withColumn("quarter_end", F.last_day(F.add_months("quarter_start", 2)))
