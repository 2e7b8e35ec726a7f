"""Extendible hashing: shards of bounded size from the leading bits of a key's hash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import save_and_reload

BITS = 12  # by which the directory deepens at a time


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the hash, as a number."""
    return F.shiftrightunsigned("_hash", 64 - bits)


def shard_directory(rows: DataFrame, max_bytes: int) -> list[DataFrame]:
    """The directory of shards for ``rows`` of (_hash, _bytes).

    All rows start in one bucket. A bucket over ``max_bytes`` splits on the
    next hash bit, the others stay. The hash is read :data:`BITS` bits at a
    time, and only while buckets remain too large. Each returned level maps a
    prefix of that many more bits to its shard; an unmapped prefix continues
    in the next level. A bucket whose rows all share one hash can't split and
    becomes a shard whatever its size.
    """
    levels: list[DataFrame] = []
    for end in range(BITS, 61, BITS):
        start = end - BITS
        if levels:
            open_ = levels[-1].where("shard IS NULL").select("prefix")
            rows = rows.join(open_, _prefix(start) == F.col("prefix"), "left_semi")
        leaves = save_and_reload(
            rows.groupBy(_prefix(end).alias("leaf")).agg(
                F.sum("_bytes").alias("bytes"), F.min("_hash").alias("low"), F.max("_hash").alias("high")
            ),
            new_location(rows.sparkSession, "shard-sizes"),
        )
        depth, up = F.col("depth"), F.expr(f"shiftright(leaf, {end} - depth)")
        nodes = leaves.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")).withColumn("node", up)
        sizes = nodes.groupBy("depth", "node").agg(
            F.sum("bytes").alias("bytes"), (F.min("low") == F.max("high")).alias("whole")
        )
        # The highest node that fits holds the leaf.
        fits = sizes.where((F.col("bytes") <= max_bytes) | F.col("whole"))
        held = (
            nodes.select("leaf", "depth", "node")
            .join(fits.select("depth", "node", "bytes"), ["depth", "node"], "left")
            .groupBy("leaf")
            .agg(F.min(F.when(F.col("bytes").isNotNull(), F.struct(depth, "node", "bytes"))).alias("held"))
        )
        name = F.expr("right(concat(repeat('0', 64), bin(held.node)), held.depth)")
        level = save_and_reload(
            held.select(
                F.col("leaf").alias("prefix"), name.alias("shard"), F.col("held.bytes").alias("shard_bytes")
            ),
            new_location(rows.sparkSession, "shard-directory"),
        )
        levels.append(level)
        if level.where("shard IS NULL").isEmpty():
            break
    return levels


def assign_shards(
    df: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = 64 << 20, shard: str = "shard"
) -> DataFrame:
    """``df`` with the column ``shard``, such that no shard's texts exceed ``max_bytes``.

    A shard is named by the hash bits its rows share; the empty name is the
    only shard of a small table. Rows with equal keys, and rows without a key,
    share a shard, so one shard can exceed the limit if such a group or a
    single text does. A missing text has no bytes. Columns already named
    ``shard`` or ``shard_bytes`` are replaced; the latter holds the shard's
    size.
    """
    df = df.drop(shard, "shard_bytes").withColumn("_hash", F.xxhash64(F.col(key)))
    levels = shard_directory(
        df.select("_hash", F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("_bytes")), max_bytes
    )
    for i, level in enumerate(levels):
        level = level.where("shard IS NOT NULL")
        named = [F.col(c).alias(f"_{c}{i}") for c in ("prefix", "shard", "shard_bytes")]
        df = df.join(level.select(named), _prefix((i + 1) * BITS) == F.col(f"_prefix{i}"), "left")
    found = {
        name: reduce(lambda a, b: F.coalesce(a, b), [F.col(f"_{source}{i}") for i in range(len(levels))])
        for name, source in ((shard, "shard"), ("shard_bytes", "shard_bytes"))
    }
    return df.withColumns(found).drop(
        "_hash", *[f"_{c}{i}" for c in ("prefix", "shard", "shard_bytes") for i in range(len(levels))]
    )
