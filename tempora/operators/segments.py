"""Skew-safe scans over ordered sequences.

Gaps, sessions and runs compare each row with the row before it in a per-key
order. A window partitioned by the key alone sends every row of a key to one
task, so a key holding a large share of the data would serialise the job.

:func:`sequence_scan` splits each key's sequence into buckets and works in
two levels:

1. A window over ``(key, bucket)`` gives every row its predecessor inside the
   bucket and numbers the segments that start inside the bucket.
2. A summary with one row per ``(key, bucket)`` (first row, last row, segment
   count), read off each bucket's last row, is scanned by a window over the
   key alone. Its size per key is the number of buckets, which the time span
   bounds, not the data volume. This gives each bucket the last row of the
   bucket before it and the number of segments that started earlier.

Joining the summary back completes each row's predecessor and segment number.
Both levels read one shuffle of the rows, the rows keep the partitioning of
the first window, and only the summary is shuffled for the join (adaptive
execution broadcasts it when its measured size is small). The result does
not depend on the bucket width; the width only sets how much of one key a
single task holds.

:func:`segment_summaries` does the same but collapses each bucket's rows into
partial segments before the join, and :func:`prefix_aggregate` gives a
running maximum or sum over a key's rows with the same two levels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tempora.functions.dates import epoch_micros

DEFAULT_BUCKET = dt.timedelta(hours=1)

StartTest = Callable[[Mapping[str, Column], Mapping[str, Column]], Column]


def time_bucket(ts: str | Column, width: dt.timedelta) -> Column:
    """Integer index of the ``width``-long interval holding ``ts``."""
    width_us = int(width / dt.timedelta(microseconds=1))
    if width_us <= 0:
        raise ValueError("bucket width must be positive")
    # Never NULL for the non-NULL times the scans take, and declared so: a
    # nullable bucket would add an inferred NOT NULL filter to one side of the
    # summary join only, and the two sides could no longer share one shuffle.
    return F.coalesce(F.floor(epoch_micros(ts) / F.lit(width_us)).cast("long"), F.lit(0).cast("long"))


def _levels(df, keys, order, carry, bucket, is_start):
    """Level 1 rows and the level 2 bucket summary of :func:`sequence_scan`."""
    keys, order, carry = list(keys), list(order), list(carry)
    sort_cols = order + [c for c in carry if c not in order]
    n = _Names(carry)
    w1 = Window.partitionBy(*keys, n.b).orderBy(*sort_cols)
    running = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn(n.b, bucket)
    rows = rows.withColumn(n.first, F.row_number().over(w1) == 1)
    rows = rows.withColumn(n.last, F.lead(F.lit(1)).over(w1).isNull())
    for c in carry:
        rows = rows.withColumn(n.lag[c], F.lag(c).over(w1))
        rows = rows.withColumn(n.head[c], F.first(c).over(running))
    if is_start is not None:
        inner = F.when(F.col(n.first), F.lit(0)).otherwise(
            is_start({c: F.col(n.lag[c]) for c in carry}, {c: F.col(c) for c in carry}).cast("int")
        )
        rows = rows.withColumn(n.local, F.sum(inner).over(running))

    # One summary row per (key, bucket), taken from the bucket's last row: it
    # carries the first row's values, its own, and the segments started
    # inside the bucket. No aggregation, so nothing is sorted again.
    key_alias = {k: f"_seq_k{i}" for i, k in enumerate(keys)}
    summary = rows.where(F.col(n.last)).select(
        *[F.col(k).alias(key_alias[k]) for k in keys],
        F.col(n.b).alias("_seq_b"),
        F.struct(*[F.col(n.head[c]).alias(f"c{i}") for i, c in enumerate(carry)]).alias("first_row"),
        F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("last_row"),
        *([F.col(n.local).alias("inner")] if is_start is not None else []),
    )

    w2 = Window.partitionBy(*key_alias.values()).orderBy("_seq_b")
    summary = summary.withColumn("prev_last", F.lag("last_row").over(w2))
    out_cols = [*key_alias.values(), "_seq_b"]
    out_cols += [F.col(f"prev_last.c{i}").alias(f"_seq_pb_{i}") for i in range(len(carry))]
    if is_start is not None:
        starts = F.when(F.col("prev_last").isNull(), F.lit(1)).otherwise(
            is_start(
                {c: F.col(f"prev_last.c{i}") for i, c in enumerate(carry)},
                {c: F.col(f"first_row.c{i}") for i, c in enumerate(carry)},
            ).cast("int")
        )
        summary = summary.withColumn("bucket_start", starts)
        summary = summary.withColumn(
            "_seq_base",
            F.sum(F.col("bucket_start") + F.col("inner")).over(
                w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("inner"),
        )
        out_cols.append("_seq_base")
    return rows, summary.select(*out_cols), key_alias, n


class _Names:
    """Helper column names of the sequence scan."""

    def __init__(self, carry):
        self.b, self.first, self.last, self.local = "_seq_bucket", "_seq_first", "_seq_last", "_seq_local"
        self.lag = {c: f"_seq_lag_{i}" for i, c in enumerate(carry)}
        self.head = {c: f"_seq_head_{i}" for i, c in enumerate(carry)}


def sequence_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    is_start: StartTest | None = None,
    prev_prefix: str = "prev_",
    segment: str = "segment",
) -> DataFrame:
    """Give every row its predecessor's ``carry`` values and a segment number.

    ``order`` names the columns that order a key's rows, ascending with NULLs
    first. ``carry`` names the columns the next row needs; they also break
    ties in the order, so tied rows are interchangeable. ``bucket`` must not
    decrease along the order within a key (a time bucket of the first order
    column does this). Key columns must not be NULL.

    Adds ``prev_<c>`` for each carry column (NULL on a key's first row) and,
    when ``is_start`` is given, ``segment``: 1 on a key's first row, plus one
    at every row where ``is_start(prev, cur)`` holds. ``prev`` and ``cur`` map
    carry names to the predecessor's and the row's values.
    """
    keys, carry = list(keys), list(carry)
    # All columns break ties, so that both levels need the same ones and share a scan.
    rest = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, AtomicType)]
    full = list(dict.fromkeys([*order, *carry, *rest]))
    rows, summary, key_alias, n = _levels(df, keys, full, carry, bucket, is_start)
    cond = [rows[k] == summary[key_alias[k]] for k in keys] + [rows[n.b] == summary["_seq_b"]]
    result = rows.join(summary, cond, "inner")
    for i, c in enumerate(carry):
        result = result.withColumn(
            prev_prefix + c,
            F.when(F.col(n.first), F.col(f"_seq_pb_{i}")).otherwise(F.col(n.lag[c])),
        )
    if is_start is not None:
        result = result.withColumn(segment, (F.col("_seq_base") + F.col(n.local)).cast("long"))
    drop = [n.b, n.first, n.last, *n.lag.values(), *n.head.values(), *key_alias.values(), "_seq_b"]
    drop += [f"_seq_pb_{i}" for i in range(len(carry))]
    if is_start is not None:
        drop += [n.local, "_seq_base"]
    return result.drop(*drop)


_MERGE = {"min": F.min, "max": F.max, "count": F.sum, "sum": F.sum}


def segment_summaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    is_start: StartTest,
    aggs: Sequence[tuple[str, str, str]],
    segment: str = "segment",
    constant: Sequence[str] = (),
) -> DataFrame:
    """One row per segment of :func:`sequence_scan`: keys, ``segment``,
    ``constant`` and ``aggs``.

    ``aggs`` are ``(name, func, column)`` with ``func`` one of ``min``,
    ``max``, ``count`` or ``sum``. ``constant`` names columns that hold one
    value (NULL included) throughout a segment; they are kept as grouping
    columns, so no aggregate has to carry text. Rows are first summarised per bucket-local
    segment, in the partitioning of the first window and so without another
    shuffle; only those partial segments meet the bucket summary and are
    merged across buckets.
    """
    keys = list(keys)
    rows, summary, key_alias, n = _levels(df, keys, order, carry, bucket, is_start)
    partial_fns = {"min": F.min, "max": F.max, "count": F.count, "sum": F.sum}
    constant = list(constant)
    local = rows.groupBy(*keys, n.b, n.local, *constant).agg(*[partial_fns[f](c).alias(name) for name, f, c in aggs])
    cond = [local[k] == summary[key_alias[k]] for k in keys] + [local[n.b] == summary["_seq_b"]]
    joined = local.join(summary, cond, "inner").withColumn(segment, (F.col("_seq_base") + F.col(n.local)).cast("long"))
    return joined.groupBy(*keys, segment, *constant).agg(*[_MERGE[f](name).alias(name) for name, f, _ in aggs])


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
    func: str = "max",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the ``func`` (``"max"`` or ``"sum"``) of ``value`` over the
    key's rows up to each row.

    Rows are ordered by ``order`` (ascending, NULLs first); with
    ``inclusive=False`` the row itself is left out. NULL values are skipped,
    and ``out`` is NULL when no value qualifies. Like :func:`sequence_scan`
    it works per ``(key, bucket)`` and then over one summary row per bucket,
    so no task holds a whole key. ``bucket`` must not decrease along the
    order within a key, and key columns must not be NULL. Rows that tie on
    ``order`` get results in some order among themselves.
    """
    if func not in ("max", "sum"):
        raise ValueError(f"unknown func {func!r}")
    agg = F.max if func == "max" else F.sum
    keys, order = list(keys), list(order)
    b, last, local, upto = "_pa_bucket", "_pa_last", "_pa_local", "_pa_upto"
    w1 = Window.partitionBy(*keys, b).orderBy(*order)
    rows = df.withColumn(b, bucket)
    rows = rows.withColumn(last, F.lead(F.lit(1)).over(w1).isNull())
    rows = rows.withColumn(upto, agg(value).over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if inclusive:
        rows = rows.withColumn(local, F.col(upto))
    else:
        rows = rows.withColumn(local, agg(value).over(w1.rowsBetween(Window.unboundedPreceding, -1)))

    key_alias = {k: f"_pa_k{i}" for i, k in enumerate(keys)}
    summary = rows.where(F.col(last)).select(
        *[F.col(k).alias(key_alias[k]) for k in keys], F.col(b).alias("_pa_b"), F.col(upto).alias("_pa_total")
    )
    w2 = Window.partitionBy(*key_alias.values()).orderBy("_pa_b")
    summary = summary.withColumn("_pa_before", agg("_pa_total").over(w2.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*key_alias.values(), "_pa_b", "_pa_before")

    cond = [rows[k] == summary[key_alias[k]] for k in keys] + [rows[b] == summary["_pa_b"]]
    joined = rows.join(summary, cond, "inner")
    if func == "max":
        combined = F.greatest(F.col("_pa_before"), F.col(local))
    else:
        both_null = F.col("_pa_before").isNull() & F.col(local).isNull()
        combined = F.when(~both_null, F.coalesce(F.col("_pa_before"), F.lit(0)) + F.coalesce(F.col(local), F.lit(0)))
    result = joined.withColumn(out, combined)
    return result.drop(b, last, local, upto, "_pa_b", "_pa_before", *key_alias.values())
