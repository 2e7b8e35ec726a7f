"""Window reports: running totals, moving averages, ranks, deltas, shares
and explicit frames.

Every operator partitions its window by ``keys``; a window without keys
would move all rows into one task, so keys are required. Groups should be
at a reporting grain (one row per key and day, say), where each group's size
is bounded by the calendar; aggregate finer facts to that grain first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.numeric import exact_mean

SUM, AVG, COUNT = "sum", "avg", "count"


def _window(keys: Sequence[str], order: Sequence[str | Column] = ()):
    if not keys:
        raise ValueError("window operators need partition keys")
    w = Window.partitionBy(*keys)
    return w.orderBy(*order) if order else w


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    out: str = "running_total",
) -> DataFrame:
    """Cumulative sum of ``value`` along ``order``, restarting per key.

    NULLs add nothing; the total is NULL until the first non-NULL value.
    """
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def rolling_average(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    preceding: int = 2,
    following: int = 0,
    scale: int = 2,
    out: str = "rolling_avg",
) -> DataFrame:
    """Mean of the non-NULL values from ``preceding`` rows before to
    ``following`` rows after each row, rounded half away from zero.

    Frames count rows, not days; the first and last rows average what
    exists. The mean is exact decimal arithmetic on decimal input.
    """
    w = _window(keys, order).rowsBetween(-preceding, following)
    return df.withColumn(out, exact_mean(F.sum(value).over(w), F.count(value).over(w), scale))


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tie_break: Sequence[str | Column] = (),
) -> DataFrame:
    """Add ``row_num``, ``rnk`` (gaps after ties) and ``dense_rnk`` (no gaps).

    ``tie_break`` orders tied rows for the row number only; ranks depend on
    ``order`` alone.
    """
    ranked = df.withColumn("row_num", F.row_number().over(_window(keys, [*order, *tie_break])))
    w = _window(keys, order)
    return ranked.withColumn("rnk", F.rank().over(w)).withColumn("dense_rnk", F.dense_rank().over(w))


def period_delta(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    offset: int = 1,
    direction: str = "lag",
    fill=None,
    neighbour: str = "prev_value",
    change: str = "change",
) -> DataFrame:
    """Add the neighbouring row's value and the change to or from it.

    ``direction="lag"`` looks back ``offset`` rows and ``change`` is
    ``value - neighbour``; ``"lead"`` looks ahead and ``change`` is
    ``neighbour - value``. ``fill`` stands in where no neighbouring row
    exists; a neighbour row holding NULL stays NULL.
    """
    w = _window(keys, order)
    if direction == "lag":
        nb = F.lag(value, offset, fill).over(w)
    elif direction == "lead":
        nb = F.lead(value, offset, fill).over(w)
    else:
        raise ValueError(f"unknown direction {direction!r}")
    out = df.withColumn(neighbour, nb.cast(df.schema[value].dataType))
    delta = F.col(value) - F.col(neighbour) if direction == "lag" else F.col(neighbour) - F.col(value)
    return out.withColumn(change, delta)


def share_of_total(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    total: str = "total",
    share: str = "share",
) -> DataFrame:
    """Add the key's total of ``value`` and each row's share of it (a double).

    The share is NULL when the value or total is NULL, or the total is 0.
    """
    out = df.withColumn(total, F.sum(value).over(_window(keys)))
    ratio = F.col(value).cast("double") / F.col(total).cast("double")
    return out.withColumn(share, F.when(F.col(total) != 0, ratio))


def frame_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    value: str,
    func: str,
    frame: str,
    lo: int,
    hi: int,
    out: str,
) -> DataFrame:
    """``sum``, ``avg`` or ``count`` of non-NULL ``value`` over an explicit frame.

    ``frame="rows"`` counts rows from ``lo`` to ``hi`` around each row.
    ``frame="range"`` takes the rows whose ``order`` value lies within
    ``[order + lo, order + hi]``, so ties share a frame and missing values
    shrink it; ``order`` must be numeric (use ``unix_date`` for dates).
    """
    w = _window(keys, [order])
    if frame == "rows":
        w = w.rowsBetween(lo, hi)
    elif frame == "range":
        w = w.rangeBetween(lo, hi)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    agg = {SUM: F.sum, AVG: F.avg, COUNT: F.count}[func]
    return df.withColumn(out, agg(value).over(w))


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """Rows ranked ``n`` or better per key, keeping every tie at the cut.

    Spark runs the rank limit before and after the shuffle, so each task
    forwards at most the rows that can still rank.
    """
    w = _window(keys, order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)
