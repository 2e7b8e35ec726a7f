"""A stored Type 2 history that is kept current as files of changes land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.history import build_history
from tempora.operators.snapshots import resolve_snapshots
from tempora.sources.growing import DerivedTable, GrowingTable


def stored_history(
    spark: SparkSession, path: str, keys: Sequence[str], effective: str, attrs: Sequence[str], order: Sequence[str]
) -> DerivedTable:
    """The history at ``path``, beside the surviving changes it follows from; see :func:`build_history`."""
    changes = GrowingTable(
        spark, f"{path}/changes", lambda rows: resolve_snapshots(rows, [*keys, effective], order[0], [*order[1:], *attrs])
    )
    return DerivedTable(changes, f"{path}/history", keys, lambda rows: build_history(rows, keys, effective, attrs, order))


def history_stream(
    stream: DataFrame, out_path: str, keys: Sequence[str], effective: str, attrs: Sequence[str], order: Sequence[str],
    checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that merges arriving changes into the stored history at ``out_path``.

    Files may land in any order and more than once: a change dated before
    stored versions corrects them. A trigger rebuilds and writes only the
    history of the keys that arrived. Read it with :func:`read_history`.
    """
    history = stored_history(stream.sparkSession, out_path, keys, effective, attrs, order)
    columns = [*keys, effective, *order, *attrs]
    writer = stream.select(*columns).writeStream.foreachBatch(lambda batch, number: history.add(batch, number))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_history(
    spark: SparkSession, path: str, keys: Sequence[str], effective: str, attrs: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keys, ``attrs``, ``valid_from``, ``valid_to`` and ``is_current`` of the history at ``path``."""
    history = stored_history(spark, path, keys, effective, attrs, order).read()
    if history is None:
        raise FileNotFoundError(f"no history under {path}")
    return history
