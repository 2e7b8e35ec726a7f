"""Date spans and calendars: month expansion, member months, proration and
interval joins.

A span has an inclusive start and end date; 9999-12-31 is an ordinary date
that marks an open end. A span covers a period when ``start <= period_end``
and ``end >= period_start``. Month expansion explodes each span over the
months it covers inside a required horizon, so it needs no join at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.dates import yearmonth


def _month_start(d: str | Column) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def expand_months(
    df: DataFrame,
    start: str,
    end: str,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """One row per span row and covered month between ``first`` and ``last``.

    Adds ``yearmonth`` (YYYYMM), ``month_start`` and ``month_end``; other
    columns pass through. Rows with a NULL bound give nothing. A reversed
    span covers a month only when both dates fall in it. Months without
    coverage give no row; repeated spans give repeated rows.
    """
    lo_bound = dt.date(first.year, first.month, 1)
    hi_bound = dt.date(last.year, last.month, 1)
    spans = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    lo = F.greatest(_month_start(start), F.lit(lo_bound))
    hi = F.least(_month_start(end), F.lit(hi_bound))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    spans = spans.withColumn("month_start", F.explode(months))
    return spans.withColumn("yearmonth", yearmonth("month_start")).withColumn(
        "month_end", F.last_day("month_start")
    )


def member_months(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Exactly one row per key and covered month, however many spans cover it.

    Columns: keys, ``yearmonth``, ``month_start``, ``month_end``.
    """
    exp = expand_months(df.select(*keys, start, end), start, end, first, last)
    return exp.select(*keys, "yearmonth", "month_start", "month_end").distinct()


def prorate_months(
    df: DataFrame,
    start: str,
    end: str,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """:func:`expand_months` with weights for partial months.

    ``weight_full`` is 1. ``weight_half`` is 0.5 when the span starts inside
    the month after its first day, else 1. ``weight_days`` is the share of
    the month's days inside the span (0 for a reversed span).
    """
    exp = expand_months(df, start, end, first, last)
    starts_late = (F.col(start) > F.col("month_start")) & (F.col(start) <= F.col("month_end"))
    lo = F.greatest(F.col(start), F.col("month_start"))
    hi = F.least(F.col(end), F.col("month_end"))
    covered = F.greatest(F.datediff(hi, lo) + 1, F.lit(0))
    return (
        exp.withColumn("weight_full", F.lit(1.0))
        .withColumn("weight_half", F.when(starts_late, F.lit(0.5)).otherwise(F.lit(1.0)))
        .withColumn("weight_days", covered.cast("double") / F.dayofmonth("month_end").cast("double"))
    )


def join_overlaps(
    spans: DataFrame,
    periods: DataFrame,
    span_cols: tuple[str, str],
    period_cols: tuple[str, str],
) -> DataFrame:
    """Inner interval join: each span row with every period sharing a day with it.

    ``span_cols`` and ``period_cols`` name the (start, end) columns. Rows
    with a NULL bound pair with nothing.

    Two spans overlap where one starts within the other. So each side's starts
    are looked up in the other side's spans. A span is covered by aligned blocks
    of 1, 8, 64, ... months, few of each size, and a start lies in exactly one
    of them. A span of any length thus gives tens of rows at most.
    """
    s0, s1 = span_cols
    p0, p1 = period_cols
    overlap = (F.col(s0) <= F.col(p1)) & (F.col(s1) >= F.col(p0))
    spans = spans.where(F.col(s0).isNotNull() & F.col(s1).isNotNull())
    periods = periods.where(F.col(p0).isNotNull() & F.col(p1).isNotNull())
    in_span = spans.withColumn("_block", F.explode(_cover(s0, s1))).join(
        periods.withColumn("_start", F.explode(_blocks_around(p0))),
        (F.col("_block") == F.col("_start")) & overlap & (F.col(p0) >= F.col(s0)),
    )
    in_period = spans.withColumn("_start", F.explode(_blocks_around(s0))).join(
        periods.withColumn("_block", F.explode(_cover(p0, p1))),
        (F.col("_block") == F.col("_start")) & overlap & (F.col(p0) < F.col(s0)),
    )
    return in_span.drop("_block", "_start").unionByName(in_period.drop("_block", "_start"))


# Blocks have 8 ** level months; the largest level has four of them up to the year 9999.
_LEVELS = 6


def _month(d: str) -> str:
    return f"(year(`{d}`) * 12 + month(`{d}`) - 1)"


def _blocks_around(d: str) -> Column:
    """The block of every size that holds the date ``d``."""
    return F.expr(f"transform(sequence(0, {_LEVELS - 1}), l -> cast(floor({_month(d)} / power(8, l)) AS bigint) * {_LEVELS} + l)")


def _cover(start: str, end: str) -> Column:
    """The fewest blocks that cover the months from ``start`` to ``end``; none if reversed by a month or more."""
    first, after = _month(start), f"({_month(end)} + 1)"
    # Per size, the blocks within the span run from lo to before hi; larger blocks within it hold those from held_lo to before held_hi.
    return F.expr(f"""
        flatten(transform(
            transform(sequence(0, {_LEVELS - 1}), l -> named_struct(
                'l', l, 'lo', ceil({first} / power(8, l)), 'hi', floor({after} / power(8, l)),
                'held_lo', 8 * ceil({first} / power(8, l + 1)), 'held_hi', 8 * floor({after} / power(8, l + 1)))),
            b -> transform(
                if(b.held_lo < b.held_hi,
                   concat(if(b.lo < b.held_lo, sequence(b.lo, b.held_lo - 1), array()),
                          if(b.held_hi < b.hi, sequence(b.held_hi, b.hi - 1), array())),
                   if(b.lo < b.hi, sequence(b.lo, b.hi - 1), array())),
                n -> n * {_LEVELS} + b.l)))""")
