"""Sessionization of a stream of events.

Two modes:

* ``lateness=None`` (exact): no event is dropped for lateness, so a late
  event that joins or bridges sessions changes them. Sessions are kept in a
  stored table, not in the stream's state. A trigger reads those that its events
  can touch and adds only what changed; see :func:`session_table`.
* ``lateness`` given: a watermark of that delay bounds the state; sessions
  are written once, when the watermark passes their end, and events behind
  the watermark are dropped.

Sessions follow the batch rule: a gap of exactly ``gap`` stays in the
session. A session ends at its last event, so a single event lasts 0 minutes
(the window end that ``session_window`` reports adds the gap and is not
used).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.dates import epoch_micros, micros_between, minutes_between
from tempora.operators.islands import session_parts
from tempora.operators.snapshots import resolve_snapshots
from tempora.session import new_location
from tempora.sources.growing import GrowingTable
from tempora.sources.tables import save_and_reload

_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def _interval(gap: dt.timedelta) -> str:
    return f"{int(gap / dt.timedelta(microseconds=1))} microseconds"


def _as_instant(ts: str):
    """The zone-less time as an instant read in UTC, whatever the session zone."""
    return F.timestamp_micros(epoch_micros(ts))


def _as_local(instant) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def closed_sessions(stream: DataFrame, keys: Sequence[str], ts: str, gap: dt.timedelta, lateness: dt.timedelta) -> DataFrame:
    """The streaming session table behind a watermark: keys, ``session_start``,
    ``session_end``, ``event_count``, ``duration_minutes``. Rows with a NULL time are dropped.
    """
    rows = stream.where(F.col(ts).isNotNull()).withColumn("_at", _as_instant(ts)).withWatermark("_at", _interval(lateness))
    sessions = rows.groupBy(*keys, F.session_window("_at", _interval(gap))).agg(
        F.min("_at").alias("_start"), F.max("_at").alias("_end"), F.count(F.lit(1)).alias("event_count")
    )
    sessions = sessions.withColumns({"session_start": _as_local(F.col("_start")), "session_end": _as_local(F.col("_end"))})
    return sessions.select(*keys, "session_start", "session_end", "event_count", _duration())


def _duration() -> F.Column:
    return minutes_between("session_start", "session_end").alias("duration_minutes")


def session_table(spark: SparkSession, path: str, keys: Sequence[str]) -> GrowingTable:
    """The stored sessions at ``path``, as :func:`sessionize_stream` keeps them.

    Each version of a session names the trigger that wrote it. A session that a
    late event joined to an earlier one is marked as removed.
    """
    newest = ["absorbed", "session_end", "event_count"]
    return GrowingTable(
        spark, path, lambda rows: resolve_snapshots(rows, [*keys, "session_start"], "trigger", newest), removed="absorbed"
    )


def read_sessions(spark: SparkSession, path: str, keys: Sequence[str], gap: dt.timedelta | None = None) -> DataFrame:
    """Keys, ``session_start``, ``session_end``, ``event_count`` and ``duration_minutes`` of the sessions at ``path``.

    With ``gap`` only closed sessions are returned: those that ended longer
    ago than that when the newest event came. Only a late event still changes them.
    """
    sessions = session_table(spark, path, keys).read()
    if sessions is None:
        raise FileNotFoundError(f"no sessions under {path}")
    if gap is not None:
        newest = sessions.agg(F.max("session_end").alias("_newest"))
        ended = micros_between("session_end", "_newest") > F.lit(int(gap / dt.timedelta(microseconds=1)))
        sessions = sessions.join(F.broadcast(newest)).where(ended)
    return sessions.select(*keys, "session_start", "session_end", "event_count", _duration())


def add_events(table: GrowingTable, events: DataFrame, number: int, keys: Sequence[str], ts: str, gap: dt.timedelta) -> None:
    """Add ``events`` to the stored sessions as load ``number``, and write those sessions that they change.

    Only sessions of the same keys that end no earlier than ``gap`` before the
    first new event are read. If the events are many beside the stored sessions,
    most of these change, and the whole table is written anew in the same pass.
    One key's sessions lie more than ``gap`` apart, so a task holds few.
    """
    spark, limit = events.sparkSession, F.lit(int(gap / dt.timedelta(microseconds=1)))
    columns = [*keys, "session_start", "session_end", "event_count"]
    fresh = save_and_reload(session_parts(events, keys, ts, gap).select(*columns), new_location(spark, "new-sessions"))
    first, found = fresh.agg(F.min("session_start"), F.count(F.lit(1))).first()
    stored = table.versions(before=number)
    if first is None and stored is not None:
        return
    anew = stored is None or found > table.share / 2 * stored.count()
    parts = fresh.withColumns({"absorbed": F.lit(False), "trigger": F.lit(number).cast("bigint"), "_new": F.lit(True)})
    if stored is not None:
        if not anew:
            # A session's versions only grow, so the filter never leaves an old one without the newest.
            stored = stored.where(F.col("session_end") >= F.lit(first - gap))
            stored = stored.join(fresh.select(*keys).distinct(), list(keys), "left_semi")
        parts = parts.unionByName(stored.withColumn("_new", F.lit(False)))
    # All steps share this order, and so one shuffle and one sort. Of a stored session's versions the newest comes first.
    newest = [F.desc(c) for c in ("_new", "trigger", "absorbed", "session_end", "event_count")]
    along = Window.partitionBy(*keys).orderBy("session_start", *newest)
    replaced = F.lag("session_start").over(along).eqNullSafe(F.col("session_start")) & ~F.lag("_new").over(along)
    parts = parts.withColumn("_replaced", replaced).where(~F.col("_replaced") & ~F.col("absorbed"))
    ended = F.max("session_end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(micros_between(ended, "session_start") > limit, F.lit(True))
    parts = parts.withColumn("_opening", F.when(opens, F.col("session_start")))
    parts = parts.withColumn("_start", F.max("_opening").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = parts.groupBy(*keys, F.col("_start").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("event_count").alias("event_count"), F.max("trigger").alias("trigger")
    ).withColumn("absorbed", F.lit(False))
    if anew:
        table.replace(sessions, number)
        return
    # The first part of a session stands for all of it; stored parts that start later are absorbed.
    absorbed = parts.where(~F.col("_new") & (F.col("session_start") > F.col("_start"))).select(
        *columns, F.lit(number).cast("bigint").alias("trigger"), F.lit(True).alias("absorbed")
    )
    table.add(sessions.where(F.col("trigger") == number).unionByName(absorbed), number)


def sessionize_stream(
    stream: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: dt.timedelta,
    out_path: str,
    checkpoint: str,
    lateness: dt.timedelta | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that keeps the session table at ``out_path``.

    Without ``lateness`` each trigger adds the sessions that changed; read them
    with :func:`read_sessions`. With ``lateness``, closed sessions are appended to
    ``out_path``, a plain Parquet table. Restarting with the same ``checkpoint``
    resumes without loss or double counting.
    """
    if lateness is None:
        table = session_table(stream.sparkSession, out_path, keys)

        def write(batch: DataFrame, number: int) -> None:
            add_events(table, batch, number, keys, ts, gap)

        writer = stream.writeStream.foreachBatch(write)
    else:
        sessions = closed_sessions(stream, keys, ts, gap, lateness)
        writer = sessions.writeStream.outputMode("append").format("parquet").option("path", out_path)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
