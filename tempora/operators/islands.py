"""Gaps and islands: sessions, streaks, runs and merged spans.

Per-key sequences of events are scanned with :func:`sequence_scan`, which
splits a key's timeline into buckets so that a key with a large share of the
rows is still processed by many tasks. Streaks work on distinct calendar
days, at most one row per key and day. Span merging and span gaps take one
window per key, since a key has few spans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.dates import micros_between, minutes_between
from tempora.operators.segments import (
    DEFAULT_BUCKET,
    segment_summaries,
    sequence_scan,
    time_bucket,
)


def _usable(df: DataFrame, keys: Sequence[str], *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in [*keys, *cols]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _micros(gap: dt.timedelta) -> int:
    return int(gap / dt.timedelta(microseconds=1))


def event_gaps(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    bucket_width: dt.timedelta = DEFAULT_BUCKET,
    out: str = "minutes_since_prev",
) -> DataFrame:
    """Add ``out``: fractional minutes since the key's previous event.

    Rows with a NULL key or time are dropped. Events at the same instant
    follow each other with 0 minutes; a key's first event gets NULL.
    """
    rows = _usable(df, keys, ts)
    scanned = sequence_scan(rows, keys, [ts], [ts], time_bucket(ts, bucket_width), prev_prefix="_prev_")
    return scanned.withColumn(out, minutes_between(f"_prev_{ts}", ts)).drop(f"_prev_{ts}")


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: dt.timedelta,
    bucket_width: dt.timedelta = DEFAULT_BUCKET,
    out: str = "session_num",
) -> DataFrame:
    """Add ``out``, the session number from 1 per key in time order.

    An event starts a session when it is the key's first or comes strictly
    more than ``gap`` after the previous event; a gap of exactly ``gap`` stays
    in the session. Times are compared in whole microseconds. Rows with a
    NULL key or time are dropped.
    """
    gap_us = _micros(gap)
    rows = _usable(df, keys, ts)
    return sequence_scan(
        rows,
        keys,
        [ts],
        [ts],
        time_bucket(ts, bucket_width),
        is_start=lambda prev, cur: micros_between(prev[ts], cur[ts]) > F.lit(gap_us),
        prev_prefix="_prev_",
        segment=out,
    ).drop(f"_prev_{ts}")


def session_parts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: dt.timedelta,
    bucket_width: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """The sessions of :func:`summarize_sessions`, cut where a bucket ends:
    keys, ``session_start``, ``session_end`` and ``event_count``.
    """
    inner = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    rows = _usable(df, keys, ts).select(*keys, ts, time_bucket(ts, bucket_width).alias("_bucket"))
    opens = F.coalesce((micros_between(F.lag(ts).over(inner), ts) > F.lit(_micros(gap))).cast("int"), F.lit(0))
    rows = rows.withColumn("_opens", opens)
    rows = rows.withColumn("_part", F.sum("_opens").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = rows.groupBy(*keys, "_bucket", "_part").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("event_count")
    )
    return parts.drop("_bucket", "_part")


def summarize_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: dt.timedelta,
    bucket_width: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """One row per session: keys, ``session_num``, ``session_start``,
    ``session_end``, ``event_count`` and ``duration_minutes``.

    A session ends at its last event, so a single event lasts 0 minutes. Events
    are first summed up per key and bucket, so one task holds a key's partial
    sessions but not its events.
    """
    parts = session_parts(df, keys, ts, gap, bucket_width)
    outer = Window.partitionBy(*keys).orderBy("session_start")
    apart = micros_between(F.lag("session_end").over(outer), "session_start") > F.lit(_micros(gap))
    parts = parts.withColumn("_opens", F.coalesce(apart.cast("int"), F.lit(1)))
    number = F.sum("_opens").over(outer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sessions = parts.withColumn("session_num", number).groupBy(*keys, "session_num").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    )
    return sessions.withColumn("duration_minutes", minutes_between("session_start", "session_end"))


def state_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    state: str,
    bucket_width: dt.timedelta = DEFAULT_BUCKET,
    count_col: str = "row_count",
) -> DataFrame:
    """Run-length compression of ``state`` along each key's time order.

    Rows are ordered by ``ts``, then ``state`` (NULL first). A run is a
    maximal stretch of consecutive rows with an equal state, NULL equal only
    to NULL. One row per run: keys, ``run_num`` from 1, ``state``,
    ``run_start``, ``run_end`` and ``count_col``. Rows with a NULL key or time
    are dropped.
    """
    runs = segment_summaries(
        _usable(df, keys, ts),
        keys,
        [ts, state],
        [state],
        time_bucket(ts, bucket_width),
        lambda prev, cur: ~cur[state].eqNullSafe(prev[state]),
        [("run_start", "min", ts), ("run_end", "max", ts), (count_col, "count", ts)],
        segment="run_num",
        constant=[state],
    )
    return runs.select(*keys, "run_num", state, "run_start", "run_end", count_col)


def daily_streaks(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Runs of consecutive calendar days with at least one event.

    A row's day is the date part of ``ts`` (no zone shift). Days are made
    distinct first, so the per-key window holds at most one row per calendar
    day. One row per streak: keys, ``streak_start``, ``streak_end`` and
    ``streak_days``.
    """
    days = _usable(df, keys, ts).select(*keys, F.to_date(ts).alias("_day")).distinct()
    w = Window.partitionBy(*keys).orderBy("_day")
    anchored = days.withColumn("_anchor", F.date_sub("_day", F.row_number().over(w)))
    return anchored.groupBy(*keys, "_anchor").agg(
        F.min("_day").alias("streak_start"),
        F.max("_day").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("streak_days"),
    ).drop("_anchor")


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_days: int = 0,
) -> DataFrame:
    """Merge each key's overlapping or touching date spans into windows.

    Spans with a NULL bound or ``start > end`` are ignored. Two spans join one
    window when one starts no more than ``1 + max_gap_days`` days after the
    other ends; joining is transitive. One row per window: keys,
    ``window_start``, ``window_end`` and ``span_count``. Day differences use
    ``datediff``, so 9999-12-31 is an ordinary date.

    Along the spans ordered by start, a span opens a window when it starts
    more than the allowed gap after the latest end of all earlier spans. A
    key's spans are compared in one task.
    """
    spans = _usable(df, keys, start, end).where(F.col(start) <= F.col(end))
    ordered = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("_reach").isNull() | (F.datediff(start, "_reach") > 1 + max_gap_days)
    opened = spans.withColumn("_reach", reach).withColumn("_opening", F.when(begins, F.col(start)))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = opened.withColumn("window_start", F.max("_opening").over(so_far))
    return opened.groupBy(*keys, "window_start").agg(
        F.max(end).alias("window_end"),
        F.count(F.lit(1)).alias("span_count"),
    )


def span_gaps(
    windows: DataFrame,
    keys: Sequence[str],
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """Gaps between consecutive merged windows of each key.

    One row per pair of consecutive windows: keys, ``gap_start`` (day after
    the earlier end), ``gap_end`` (day before the later start) and
    ``gap_days``.
    """
    before = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
    scanned = windows.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).withColumn(f"_prev_{end}", before)
    g = scanned.where(F.col(f"_prev_{end}").isNotNull())
    return g.select(
        *keys,
        F.date_add(f"_prev_{end}", 1).alias("gap_start"),
        F.date_sub(start, 1).alias("gap_end"),
        (F.datediff(start, f"_prev_{end}") - 1).cast("int").alias("gap_days"),
    )
