"""Near-duplicate documents by min-max hashing of their word shingles.

1. A document's signature keeps the smallest and the largest value of its
   shingles under each permutation, two samples for one hash evaluation.
2. Documents with equal shingle sets collapse into the one with the lowest key.
3. The others meet where a band of their signatures is equal. Each band's
   documents link to its lowest key only, and connected documents form a
   candidate cluster. So a band of any size costs one row per document.
4. Within a cluster, links are confirmed on the full shingle sets. A large
   cluster is dealt into blocks, and its hub, the text that met most others,
   joins each of them. What a block links to the hub is connected for good.
5. Only texts that stay apart from the hub are compared with all blocks. So a
   large group of near copies costs little more than one comparison per block.

Pages that share a template meet in step 3 although none is a copy. So a cluster
of more than :data:`FEW_BLOCKS` blocks is first divided by its rare shingles: two
texts at the threshold always share one of their rarest, if each lists enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.graph import connected_components
from tempora.llm.words import SPACED_LOWER, mix, read_words, signed, slices, window_hashes
from tempora.session import new_location
from tempora.sources.tables import save_and_reload

BANDS = 40
# Comparing all pairs of so many blocks takes less time than dividing their cluster first.
FEW_BLOCKS = 8
_SKETCH = pa.schema({"id": pa.int64(), "n": pa.int64(), "low": pa.int64(), "high": pa.int64(), "bands": pa.list_(pa.int64())})


def band_permutations(percent: int) -> int:
    """The most permutations per band with which texts at the threshold meet.

    Each gives a minimum and a maximum. The chance that such texts share none
    of the :data:`BANDS` bands stays under one in 100,000.
    """
    return max([1, *(n for n in range(1, 9) if (1 - (percent / 100) ** (2 * n)) ** BANDS < 1e-5)])


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The distinct hashed runs of ``size`` words of each text, sorted.

    A text with fewer words is one shingle; one without words has none.
    """
    out = []
    for part in slices(texts):
        words = read_words(texts[part], SPACED_LOWER)
        windows = window_hashes(words.hash, size)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            n = b - a
            out.append(np.unique(windows[a : b - size + 1] if n >= size else window_hashes(words.hash[a:b], max(n, 1))))
    return out


def _bands(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(factors), dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        values = shingles[i : i + 1024, None] * factors
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    grouped = np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], axis=1)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in grouped.T:
        keys = mix(keys ^ column)
    return keys


def _sketches(size: int, permutations: int):
    factors = mix(np.arange(1, BANDS * permutations + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time become Python strings.
        for rows in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            batch = rows.to_pandas()
            sets = shingle_sets(batch["text"].tolist(), size)
            yield pa.RecordBatch.from_pydict({
                "id": rows["id"],
                "n": [len(s) for s in sets],
                "low": [int(signed(mix(s).sum(keepdims=True))[0]) for s in sets],
                "high": [int(signed(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True))[0]) for s in sets],
                "bands": [signed(_bands(s, factors)) if len(s) else [] for s in sets],
            }, schema=_SKETCH)

    return sketch


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect what the symmetric matrix ``linked`` connects."""
    free = np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if free[root]:
            free[root], front = False, [root]
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & free)
                free[front] = False
                yield from ((int(i), root) for i in front)


def _listed(size: int):
    schema = pa.schema({"cluster": pa.int64(), "id": pa.int64(), "form": pa.int64(), "shingles": pa.list_(pa.int64())})

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            sets = [signed(s) for s in shingle_sets(rows["text"].to_pylist(), size)]
            yield pa.RecordBatch.from_pydict({**{c: rows[c] for c in ("cluster", "id", "form")}, "shingles": sets}, schema=schema)

    return listed


def _divide(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, part) of those ``texts`` (id, text, cluster) that can have a link: texts of different parts have none.

    Of n shingles, a partner at the threshold holds ``percent`` of 100 or more. So
    it shares one of any n - percent * n / 100 + 1 of them, if both take their
    shingles in the same order. Taking those first that the fewest texts of the
    cluster have leaves out what a template gives to all.
    """
    spark, text = texts.sparkSession, ["cluster", "id", "form"]
    rows = texts.select("cluster", "id", F.xxhash64("text").alias("form"), "text")
    sets = save_and_reload(
        rows.mapInArrow(_listed(size), "cluster bigint, id bigint, form bigint, shingles array<bigint>"), new_location(spark, "cluster-shingles")
    )
    every = sets.select(*text, F.explode("shingles").alias("shingle"))
    times = every.groupBy("cluster", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    ordered = every.join(times, ["cluster", "shingle"], "left").groupBy(*text).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("times", F.lit(1)).alias("times"), "shingle"))).alias("all"))
    first = F.expr(f"slice(all, 1, cast(size(all) - ({percent} * size(all) + 99) div 100 + 1 AS int))")
    rare = ordered.select("cluster", "id", F.explode(first).alias("s")).where("s.times > 1").select("cluster", "id", "s.shingle")
    rare = save_and_reload(rare.distinct(), new_location(spark, "rare-shingles"))
    lowest = rare.groupBy("cluster", "shingle").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("b < top").drop("top")
    edges = rare.join(lowest, ["cluster", "shingle"]).select(F.col("id").alias("a"), "b")
    return connected_components(edges).withColumnsRenamed({"node": "id", "component": "part"})


def _confirm(size: int, percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hub", ascending=False, kind="stable")  # the forest's first root
        ids, side = rows["id"].to_numpy(), rows["side"].to_numpy()
        sets = shingle_sets(rows["text"].tolist(), size)
        sizes = np.array([len(s) for s in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = np.bincount(column, minlength=len(values)) > 1
        number = np.cumsum(shared) - 1
        row, column = row[shared[column]], number[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        step = 2048
        for first in range(0, int(shared.sum()), step):
            a, b = np.searchsorted(column, [first, first + step])
            present = np.zeros((len(sets), step), dtype=np.float32)
            present[row[a:b], column[a:b] - first] = 1
            common += present @ present.T
        # 100 * common >= percent * union, without a second matrix of numbers
        linked = np.stack([(100 + percent) * c.astype(np.int64) >= percent * (n + sizes) for c, n in zip(common, sizes, strict=True)])
        if side.any():  # two blocks: links within one are another task's
            linked &= side[:, None] != side
        edges = list(_forest(linked))
        return pd.DataFrame({"a": [ids[i] for i, _ in edges], "b": [ids[j] for _, j in edges]}, dtype="int64")

    return links


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
    block_docs: int = 512, block_chars: int = 4 << 20,
) -> DataFrame:
    """(key, n_shingles, component_id, kept): groups of documents linked by similar texts.

    Two documents link where their sets of ``shingle``-word runs, A-Z
    lower-cased, have a Jaccard similarity of at least ``percent`` / 100. A
    group is everything reachable over links; ``component_id`` is its lowest
    key and only that document has ``kept``. Documents without words link with
    nothing. ``key`` must be an integer; rows with equal keys count as one
    document per text, and rows without a key are left out.

    Clusters larger than about ``block_docs`` texts or ``block_chars``
    characters are compared in several tasks of bounded size. Their number
    grows with the cluster's texts times those that no block links to its hub.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    sketches = save_and_reload(
        docs.mapInArrow(_sketches(shingle, band_permutations(percent)), "id bigint, n bigint, low bigint, high bigint, bands array<bigint>"),
        new_location(spark, "sketches"),
    )
    content = ["n", "low", "high"]
    sets = save_and_reload(
        sketches.where("n > 0").groupBy(*content).agg(F.min("id").alias("first"), F.first("bands").alias("bands")),
        new_location(spark, "shingle-sets"),
    )
    banded = sets.select("first", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("first").alias("b"), F.max("first").alias("top")).where("b < top")
    met = save_and_reload(met.select("band", "b"), new_location(spark, "bands"))
    candidates = save_and_reload(
        banded.join(met, "band").select(F.col("first").alias("a"), "b"), new_location(spark, "candidates")
    )
    clusters = save_and_reload(
        connected_components(candidates).withColumnsRenamed({"node": "id", "component": "cluster"}),
        new_location(spark, "clusters"),
    )
    texts = save_and_reload(docs.join(clusters, "id"), new_location(spark, "cluster-texts"))
    blocks = F.ceil(F.greatest(F.count("*") / block_docs, F.sum(F.char_length("text")) / block_chars))
    loose = save_and_reload(
        texts.groupBy("cluster").agg(blocks.alias("blocks")).where(F.col("blocks") > FEW_BLOCKS).select("cluster"), new_location(spark, "loose-clusters")
    )
    if not loose.isEmpty():
        parts = _divide(texts.join(loose, "cluster"), shingle, percent)
        divided = texts.join(loose, "cluster", "left_anti").select("id", "cluster").distinct().unionByName(
            parts.withColumnRenamed("part", "cluster"))
        clusters = save_and_reload(divided, new_location(spark, "divided-clusters"))
        texts = save_and_reload(texts.drop("cluster").join(clusters, "id"), new_location(spark, "divided-texts"))
    met_by = candidates.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("n"))
    hubs = clusters.join(met_by, "id", "left").groupBy("cluster").agg(F.max_by("id", F.struct("n", "id")).alias("hub_id"))
    # Stored, so that Spark knows its size and need not gather a cluster's texts to join it.
    large = save_and_reload(
        texts.groupBy("cluster").agg(blocks.alias("blocks")).where("blocks > 1").join(hubs, "cluster"),
        new_location(spark, "large-clusters"),
    )

    def compare(placed: DataFrame) -> DataFrame:
        # Each pair of blocks gets its own place, wherever a join left the cluster.
        pair = ["cluster", "left", "right"]
        found = placed.repartition(*pair).groupBy(*pair).applyInPandas(_confirm(shingle, percent), "a bigint, b bigint")
        return save_and_reload(found, new_location(spark, "links"))

    own = F.expr("pmod(xxhash64(id), coalesce(blocks, 1))")
    within = compare(
        texts.join(large, "cluster", "left")
        .withColumn("hub", F.expr("coalesce(id = hub_id, false)"))
        .withColumn("left", F.explode(F.when(F.col("hub"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array(own))))
        .select("id", "text", "cluster", "left", F.col("left").alias("right"), F.lit(0).alias("side"), "hub")
    )
    linked = within.select(F.col("a").alias("id"), F.col("b").alias("hub_id"))
    apart = save_and_reload(
        texts.join(large, "cluster").where("id != hub_id").join(linked, ["id", "hub_id"], "left_anti")
        .select("id", "cluster", F.char_length("text").alias("chars")),
        new_location(spark, "texts-apart"),
    )
    more = F.ceil(F.greatest(F.count("*") / block_docs, F.sum("chars") / block_chars))
    unfinished = save_and_reload(
        large.join(apart.groupBy("cluster").agg(more.alias("more")), "cluster"), new_location(spark, "unfinished-clusters")
    )
    # The blocks of texts apart are numbered after the others. They meet every
    # block, themselves included, once.
    placed = (
        texts.join(unfinished, "cluster")
        .join(apart.select("id", F.lit(True).alias("apart")).distinct(), "id", "left")
        .withColumn("own", F.expr("if(apart, blocks + pmod(xxhash64(id), more), pmod(xxhash64(id), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(if(apart, 0, blocks), blocks + more - 1)")))
    )
    across = compare(placed.select(
        "id", "text", "cluster", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), F.lit(False).alias("hub"),
    ))
    links = within.union(across)
    groups = connected_components(links).withColumnsRenamed({"node": "first", "component": "group"})
    members = sets.drop("bands").join(groups, "first", "left").select(*content, F.coalesce("group", "first").alias("group"))
    found = sketches.drop("bands").join(save_and_reload(members, new_location(spark, "groups")), content, "left")
    component = F.coalesce("group", "id")
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
