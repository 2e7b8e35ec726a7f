"""Snapshot resolution: the newest reported version of every record.

Periodic files restate most records; later files supersede earlier ones for
the records they include, and records they drop stay at their last reported
version. Resolution is a top-1 per record, written as a grouped ``max`` over
a struct of (version, tie-breaks, row): a hash aggregate with a map-side
partial step, so a record reported many times never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep one whole row per ``keys``: the greatest ``version``, then the
    greatest ``tie_break`` values in order (NULL lowest; text in code-point
    order). Exact repeats are one row. The remaining columns come from the
    winning row, NULLs included. Output has the input's columns and order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != version and c not in tie_break]
    order = [version, *tie_break, *rest]
    best = F.max(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(order)])).alias("_best")
    won = df.groupBy(*keys).agg(best)
    return won.select(*keys, *[F.col(f"_best.f{i}").alias(c) for i, c in enumerate(order)]).select(*df.columns)


def merge_snapshot(
    resolved: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Fold one arriving file into a resolved table.

    ``resolved`` and ``snapshot`` have the same columns, ``version`` holding
    each row's file date. Records the file reports take its newest row,
    other records stay as they are, and new records are added. The result
    equals :func:`resolve_snapshots` over all files, in any arrival order.
    """
    return resolve_snapshots(resolved.unionByName(snapshot), keys, version, tie_break)


def reported_versions(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    values: Sequence[str],
) -> DataFrame:
    """One row per record and file: the file's greatest ``values`` (NULL lowest)."""
    best = F.max(F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(values)])).alias("_best")
    per_file = df.groupBy(*keys, version).agg(best)
    return per_file.select(*keys, version, *[F.col(f"_best.v{i}").alias(c) for i, c in enumerate(values)])


def _changed(cols: Sequence[str], prefix: str) -> F.Column:
    diff = F.lit(False)
    for c in cols:
        diff = diff | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return diff


def snapshot_revisions(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    values: Sequence[str],
) -> DataFrame:
    """Each file that reports different ``values`` for a record than the
    previous file reporting it (NULL equal to NULL).

    Columns: keys, ``version``, ``prev_<version>``, and ``prev_<v>`` beside
    each value column. A record's first file gives no row.
    """
    rows = reported_versions(df, keys, version, values)
    w = Window.partitionBy(*keys).orderBy(version)
    for c in [version, *values]:
        rows = rows.withColumn("prev_" + c, F.lag(c).over(w))
    return rows.where(F.col("prev_" + version).isNotNull() & _changed(values, "prev_"))


def snapshot_history(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    values: Sequence[str],
    open_end=None,
) -> DataFrame:
    """Type 2 history of each record's reported ``values`` across files.

    A version starts at a record's first file and at each file whose values
    differ from the previous reporting file's. Columns: keys, values,
    ``valid_from`` (the file starting the version), ``valid_to`` (the day
    before the next version, or ``open_end``) and ``is_current``.
    """
    import datetime as dt

    open_end = open_end or dt.date(9999, 12, 31)
    rows = reported_versions(df, keys, version, values)
    w = Window.partitionBy(*keys).orderBy(version)
    for c in values:
        rows = rows.withColumn("prev_" + c, F.lag(c).over(w))
    first = F.lag(version).over(w).isNull()
    rows = rows.withColumn("_first", first)
    starts = rows.where(F.col("_first") | _changed(values, "prev_"))
    nxt = F.lead(version).over(w)
    hist = starts.withColumn("_next", nxt)
    return hist.select(
        *keys,
        *values,
        F.col(version).alias("valid_from"),
        F.coalesce(F.date_sub("_next", 1), F.lit(open_end)).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
