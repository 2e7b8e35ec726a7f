"""A resolved snapshot table that is kept current as files land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.snapshots import resolve_snapshots
from tempora.sources.growing import GrowingTable


def resolved_table(spark: SparkSession, path: str, keys: Sequence[str], version: str, tie_break: Sequence[str]) -> GrowingTable:
    """The stored table at ``path`` that holds the newest version of each record; see :func:`resolve_snapshots`."""
    return GrowingTable(spark, path, lambda rows: resolve_snapshots(rows, keys, version, tie_break))


def resolve_stream(
    stream: DataFrame, out_path: str, keys: Sequence[str], version: str, tie_break: Sequence[str], checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that merges arriving rows into the :func:`resolved_table` at ``out_path``.

    Files may land in any order and more than once; an older file never
    replaces a newer version. A trigger writes the records that arrived, not the
    table, and a repeated one changes nothing.
    """
    table = resolved_table(stream.sparkSession, out_path, keys, version, tie_break)
    writer = stream.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
