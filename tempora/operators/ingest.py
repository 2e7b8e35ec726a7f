"""Idempotent ingest into an append-only log keyed by content.

A replaying source returns the same rows again in later batches. The log
stores each distinct content once, with a content hash as its key, the
batch that first delivered it and when. Loading a batch appends only
contents the log does not hold yet, so a re-run or a replayed batch
appends nothing, and a load that stopped half-way can simply be run again.

The log is partitioned by a date derived from the content (part of the
hash), so a batch probes only the log partitions of its own dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.hashing import content_hash
from tempora.session import new_location
from tempora.sources.tables import save_and_reload

HASH = "event_hash"
FIRST_BATCH = "first_poll_id"
FIRST_SEEN = "first_seen_at"
PART = "event_date"


def with_hash(
    df: DataFrame,
    cols: Sequence[str],
    algorithm: str = "sha256",
    encoding: str = "json",
    out: str = HASH,
) -> DataFrame:
    """Add the content hash of ``cols`` as ``out``."""
    return df.withColumn(out, content_hash(cols, algorithm, encoding))


def unseen_rows(
    batch: DataFrame,
    target: DataFrame,
    cols: Sequence[str],
    algorithm: str = "sha256",
    encoding: str = "json",
    hash_col: str = HASH,
) -> DataFrame:
    """Batch rows whose content hash does not occur in ``target``'s ``hash_col``.

    Only the hash column of the target is read. Repeats inside the batch are
    all returned; deduplicate with :func:`first_deliveries`. A batch that
    already has ``hash_col`` keeps it.
    """
    hashed = batch if hash_col in batch.columns else with_hash(batch, cols, algorithm, encoding, hash_col)
    return hashed.join(target.select(hash_col), hash_col, "left_anti")


def first_deliveries(
    batch: DataFrame,
    cols: Sequence[str],
    batch_col: str | None,
    seen_col: str | None,
) -> DataFrame:
    """One row per distinct content of ``cols`` (NULL equal to NULL), with the
    lowest ``batch_col`` holding it and that batch's earliest ``seen_col``.

    Grouping on the content itself is exact and runs as a hash aggregate
    with a map-side partial step. The batch times come from a table with one
    row per batch, joined to the distinct contents.
    """
    if not batch_col:
        firsts = batch.groupBy(*cols).agg(F.min(seen_col).alias(seen_col)) if seen_col else batch.select(*cols).distinct()
        return firsts
    firsts = batch.groupBy(*cols).agg(F.min(batch_col).alias(batch_col))
    if seen_col:
        seen = batch.groupBy(batch_col).agg(F.min(seen_col).alias(seen_col))
        firsts = firsts.join(seen, batch_col)
    return firsts


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The stored log, or None when nothing has been written yet."""
    try:
        return spark.read.parquet(log_path)
    except AnalysisException as exc:
        # A missing folder, or one a failed first load left without files, holds nothing yet.
        if any(m in str(exc) for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def _earlier(log_path: str) -> str:
    return f"{log_path.rstrip('/')}-earlier"


def read_first_sightings(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The stored log with the lowest batch that ever delivered each content.

    The log itself is append-only. When a content it holds arrives again in a
    lower batch, that sighting is stored beside it and wins here.
    """
    log, earlier = read_log(spark, log_path), read_log(spark, _earlier(log_path))
    if log is None or earlier is None:
        return log
    lowest = earlier.groupBy(HASH).agg(F.min(F.struct(FIRST_BATCH, FIRST_SEEN)).alias("_low"))
    found = log.join(lowest, HASH, "left").withColumn("_wins", F.coalesce(F.col(f"_low.{FIRST_BATCH}") < F.col(FIRST_BATCH), F.lit(False)))
    better = {c: F.when(F.col("_wins"), F.col(f"_low.{c}")).otherwise(F.col(c)) for c in (FIRST_BATCH, FIRST_SEEN)}
    return found.withColumns(better).select(log.columns)


def ingest_batch(
    batch: DataFrame,
    log_path: str,
    cols: Sequence[str],
    date_col: str,
    batch_col: str | None = None,
    seen_col: str | None = None,
    seen_at=None,
    algorithm: str = "sha256",
    encoding: str = "json",
) -> None:
    """Append the batch's unseen contents to the log at ``log_path``.

    ``cols`` are the content columns and ``date_col`` the content timestamp
    or date that partitions the log. A batch may hold several source
    batches: each content is attributed to the lowest ``batch_col`` with
    that batch's ``seen_col``, which gives the same log as loading them one
    at a time in ``batch_col`` order. Without ``batch_col`` every row gets
    ``first_seen_at = seen_at`` (default: the load time). With the pipe
    encoding a NULL field gives a NULL hash; the load then fails inside the
    plan and appends nothing.
    """
    spark = batch.sparkSession
    firsts = first_deliveries(batch, cols, batch_col, None if batch_col else seen_col)
    if batch_col and seen_col:
        # Stored first, so that its size is known and the contents are not shuffled for this join.
        seen = batch.groupBy(batch_col).agg(F.min(seen_col).alias(seen_col))
        firsts = firsts.join(save_and_reload(seen, new_location(spark, "batch-times")), batch_col)
    if batch_col:
        firsts = firsts.withColumnRenamed(batch_col, FIRST_BATCH)
    else:
        firsts = firsts.withColumn(FIRST_BATCH, F.lit(None).cast("long"))
    if seen_col:
        firsts = firsts.withColumnRenamed(seen_col, FIRST_SEEN)
    else:
        stamp = F.lit(seen_at).cast("timestamp_ntz") if seen_at is not None else F.localtimestamp()
        firsts = firsts.withColumn(FIRST_SEEN, stamp)
    firsts = firsts.withColumn(PART, F.to_date(date_col))
    digest = content_hash(cols, algorithm, encoding)
    digest = F.when(digest.isNull(), F.raise_error(F.lit("content hash is NULL; use the json encoding"))).otherwise(digest)
    log = read_first_sightings(spark, log_path)
    if log is not None:
        # Stored, since it is compared with the log more than once.
        firsts = save_and_reload(firsts, new_location(spark, "new-contents"))
        # The content date is part of the hash, so only the batch's dates can hold a match.
        dates = [r[0] for r in firsts.select(PART).distinct().collect()]
        held = F.col(PART).isin([d for d in dates if d is not None])
        known = log.where(held | F.col(PART).isNull() if None in dates else held)
        if batch_col and _may_precede(firsts, known):
            stored = known.select(HASH, F.col(FIRST_BATCH).alias("_stored"))
            sooner = firsts.withColumn(HASH, digest).join(stored, HASH).where(F.col(FIRST_BATCH) < F.col("_stored"))
            if not sooner.isEmpty():
                sooner.select(HASH, FIRST_BATCH, FIRST_SEEN).write.mode("append").parquet(_earlier(log_path))
        # Digests don't compress: as bytes they are half as long, and they are left out of the next shuffle.
        short = firsts.withColumn("_digest", F.unhex(digest))
        firsts = unseen_rows(short, known.select(F.unhex(HASH).alias("_digest")), cols, hash_col="_digest").drop("_digest")
    # One task per date, or several for a large one, instead of a file per task and date.
    out = firsts.select(*cols, FIRST_BATCH, FIRST_SEEN, PART).hint("rebalance", F.col(PART))
    out = out.select(digest.alias(HASH), *cols, FIRST_BATCH, FIRST_SEEN, PART)
    out.write.mode("append").partitionBy(PART).parquet(log_path)


def _may_precede(firsts: DataFrame, known: DataFrame) -> bool:
    """Whether a batch in ``firsts`` is lower than one that the log names."""
    low, high = firsts.agg(F.min(FIRST_BATCH)).first()[0], known.agg(F.max(FIRST_BATCH)).first()[0]
    return low is not None and high is not None and low < high


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, or with a NULL part, with their row counts.

    Stands in for a primary key on storage that has none. Columns: keys,
    ``row_count``.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return counts.where((F.col("row_count") > 1) | has_null)


def insert_if_absent(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Insert-only merge on ``keys``: stored rows win, new keys take their
    first batch row by ``order`` (ascending, NULL first).

    Returns the whole merged table; write it to a new location.
    """
    rest = [c for c in batch.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    candidates = batch.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]])
    candidates = candidates.select(*batch.columns)
    if target is None:
        return candidates
    fresh = candidates.join(target.select(*keys), keys, "left_anti")
    return target.select(*batch.columns).unionByName(fresh)
