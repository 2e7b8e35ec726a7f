"""Interleaving sources at target weights with proportionate fair scheduling.

Each source's documents form blocks of equal length, and one block takes one
slot. With a share ``w`` of all slots, block ``j`` of a source may start at
slot ``floor(j / w)`` and must be done by slot ``ceil((j + 1) / w)``. Giving
every slot to the released block with the earliest deadline keeps each source
within one block of its exact share at any point until it runs out. Shares are
not rounded and nothing repeats, so this holds at any length. The schedule is
computed in one pass over the blocks, not the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import save_and_reload

# The next block of source i, after {turn} others. Blocks past the last are never released.
_BLOCK = """
named_struct(
  'deadline', ceil(({turn} + 1) * total / sources[{i}].weight), 'i', {i}, 'turn', {turn},
  'release', if({turn} < sources[{i}].blocks, floor({turn} * total / sources[{i}].weight), 9223372036854775807L)
)
"""
_RUN = 256  # blocks placed before their list is set aside, as appending copies it
_SCHEDULE = f"""
aggregate(
  sequence(0L, (steps - 1) div {_RUN}),
  named_struct(
    'slot', 0L, 'next', transform(sequence(0, size(sources) - 1), i -> {_BLOCK.format(i="i", turn="0L")}),
    'runs', cast(array() AS array<array<struct<i: int, turn: bigint, slot: bigint>>>)
  ),
  (all, run) -> transform(array(aggregate(
    sequence(run * {_RUN}, least(steps, (run + 1) * {_RUN}) - 1),
    named_struct('slot', all.slot, 'next', all.next, 'placed', cast(array() AS array<struct<i: int, turn: bigint, slot: bigint>>)),
    (s, step) -> transform(
      array(if(exists(s.next, b -> b.release <= s.slot), s.slot, array_min(transform(s.next, b -> b.release)))),
      now -> transform(
        array(array_min(filter(s.next, b -> b.release <= now))),
        due -> named_struct(
          'slot', now + 1,
          'next', transform(s.next, b -> if(b.i = due.i, {_BLOCK.format(i="b.i", turn="(b.turn + 1)")}, b)),
          'placed', array_append(s.placed, named_struct('i', due.i, 'turn', due.turn, 'slot', now))
        )
      )[0]
    )[0]
  )), r -> named_struct('slot', r.slot, 'next', r.next, 'runs', array_append(all.runs, r.placed)))[0],
  all -> all.runs
)
"""


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.7) -> DataFrame:
    """Target weights (source, weight) that follow each source's rows to the power ``exponent``.

    Below 1, small sources get more than their natural share.
    """
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _schedule(sources: DataFrame, most: int | None = None) -> DataFrame:
    """(source, share, turn, slot) of the first ``most`` blocks, or of all, for (source, weight, blocks)."""
    listed = F.array_sort(F.collect_list(F.struct("source", F.col("weight").cast("double").alias("weight"), F.col("blocks").cast("long").alias("blocks"))))
    steps = F.expr("aggregate(sources, 0L, (n, x) -> n + x.blocks)")
    runs = (
        sources.agg(listed.alias("sources"))
        .where(F.size("sources") > 0)
        .withColumn("total", F.expr("aggregate(sources, 0D, (sum, x) -> sum + x.weight)"))
        .withColumn("steps", steps if most is None else F.least(steps, F.lit(most)))
        .select("sources", "total", F.explode(F.expr(_SCHEDULE)).alias("run"))
    )
    return runs.select("sources", "total", F.inline("run")).select(
        F.expr("sources[i].source").alias("source"), F.expr("sources[i].weight / total").alias("share"), "turn", "slot"
    )


def block_schedule(weights: DataFrame, parts: int = 1000) -> DataFrame:
    """The first ``parts`` slots of the schedule: (source, share, turn, slot).

    ``weights`` has one row (source, weight) per source, with positive
    weights. ``share`` is how many of these slots a source should get, which
    need not be a whole number.
    """
    endless = _schedule(weights.select("source", "weight", F.lit(parts).alias("blocks")), parts)
    return endless.withColumn("share", F.col("share") * parts)


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, source: str = "source", key: str = "doc_id",
    block_rows: int = 32, groups: int = 1024, max_blocks: int = 200_000,
) -> DataFrame:
    """``docs`` with ``block`` (its number within the source) and ``slot`` (when the block is due).

    Read in slot order, the sources mix at their target ``weights``, by default
    :func:`tempered_weights`. No document is dropped or repeated: once a source
    has run out, the others keep their shares, slots that none of them is due
    stay empty, and ``on_target`` is false from there on.
    Within a source the order is that of the key's hash.

    A block has ``block_rows`` documents, or as many more as keep the number of
    blocks near ``max_blocks``: the schedule is made in one task, and this bounds
    its work whatever the number of documents.

    Rows without a source form a source of their own. A source without a
    positive weight gets the smallest positive one. Columns already named ``block``,
    ``slot`` or ``on_target`` are replaced. ``groups`` splits each source for
    numbering, so that no task holds a whole source.
    """
    docs = docs.drop("block", "slot", "on_target").withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)))
    sizes = docs.groupBy(F.col(source).alias("_source"), "_group").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = save_and_reload(
        sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))),
        new_location(docs.sparkSession, "source-sizes"),
    )
    totals = sizes.groupBy("_source").agg(F.sum("_rows").alias("_total"))
    rows = totals.agg(F.sum("_total")).first()[0] or 0
    block_rows = max(block_rows, -(-rows // max_blocks))
    if weights is None:
        weights = totals.select(F.col("_source").alias("source"), F.pow("_total", F.lit(0.7)).alias("weight"))
    given = weights.where("weight > 0").groupBy(F.col("source").alias("_given")).agg(F.sum("weight").alias("weight"))
    least = F.coalesce(F.min("weight").over(Window.partitionBy(F.lit(1))), F.lit(1.0))
    targets = totals.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").select(
        F.col("_source").alias("source"), F.coalesce("weight", least).alias("weight"),
        F.expr(f"(_total + {block_rows - 1}) div {block_rows}").alias("blocks"),
    )
    schedule = save_and_reload(_schedule(targets), new_location(docs.sparkSession, "schedule"))
    # The first slot at which a source would be due again but has no block left.
    ends = schedule.groupBy("source", "share").agg(F.count("*").alias("blocks"))
    full = ends.agg(F.min(F.floor(F.col("blocks") / F.col("share")))).first()[0] or 0

    number = F.row_number().over(Window.partitionBy(source, "_group").orderBy(F.xxhash64(key), key)) - 1
    numbered = docs.withColumn("_number", number).join(
        sizes.select(F.col("_source"), F.col("_group").alias("_of"), "_before"),
        F.col(source).eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of")),
    )
    numbered = numbered.withColumn("block", F.expr(f"(_before + _number) div {block_rows}")).drop("_source")
    turns = schedule.select(F.col("source").alias("_source"), "turn", "slot")
    due = numbered.join(turns, F.col(source).eqNullSafe(F.col("_source")) & (F.col("block") == F.col("turn")))
    return due.withColumn("on_target", F.col("slot") < full).select(
        *[c for c in docs.columns if c != "_group"], "block", "slot", "on_target"
    )
