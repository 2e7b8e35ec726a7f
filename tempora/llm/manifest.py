"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Rows are the leaves of one tree per group, in order; the groups' roots are the
leaves of a last tree. Every three consecutive nodes have the digest of their
joined digests as parent, until one node remains. Digests are SHA-256 over
text, joined as lower-case hex.

A tree is stored in blocks, aligned subtrees of :data:`HEIGHT` levels whose
roots are the leaves of the next blocks. So no task holds more than one block,
and trees of any size take a few rounds. Within a block the nodes have the van
Emde Boas order: the upper half of the levels first, then each subtree below,
each laid out the same way. A path from leaf to root then touches few places.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import save_and_reload

ARITY, HEIGHT = 3, 6
BLOCK = ARITY**HEIGHT
PROOF = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_BLOCKS = "tree bigint, pos bigint, total bigint, digest string, nodes binary, leaves int"


def record_digest(*fields: str | Column) -> Column:
    """The digest of a record: each field as its size in bytes, a colon and its text, or - if NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: str) -> Column:
    """The digest of all siblings in ``proof``, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(digest: str, proof: str) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``proof``."""
    return F.aggregate(proof, F.col(digest), lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def _size(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where a tree of ``levels`` levels stores the nodes ``index`` of ``depth``; the root has depth 0."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    width = ARITY ** (depth - top)
    inside = address(levels - top, depth - top, index % width)
    return _size(top) + index // width * _size(levels - top) + inside


class Block:
    """One stored subtree, with ``leaves`` leaves in use."""

    def __init__(self, height: int, leaves: int, nodes: np.ndarray):
        self.height, self.leaves, self.nodes = height, leaves, nodes

    @classmethod
    def build(cls, digests: list[str], height: int) -> Block:
        block = cls(height, len(digests), np.zeros((_size(height + 1), 32), dtype=np.uint8))
        block.nodes[block.at(height)] = np.frombuffer(bytes.fromhex("".join(digests)), dtype=np.uint8).reshape(-1, 32)
        for depth in range(height - 1, -1, -1):
            below = block.nodes[block.at(depth + 1)]
            runs = [sha256(below[i : i + ARITY].tobytes().hex().encode()).digest() for i in range(0, len(below), ARITY)]
            block.nodes[block.at(depth)] = np.frombuffer(b"".join(runs), dtype=np.uint8).reshape(-1, 32)
        return block

    def at(self, depth: int) -> np.ndarray:
        """The addresses of the nodes in use at ``depth``."""
        used = -(-self.leaves // ARITY ** (self.height - depth))
        return address(self.height + 1, depth, np.arange(used))

    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def siblings(self) -> list[list[tuple[str, str]]]:
        """For each leaf, the siblings before and after it or its ancestor, level by level."""
        levels = []
        for depth in range(self.height, 0, -1):
            names = [n.tobytes().hex() for n in self.nodes[self.at(depth)]]
            levels.append([
                ("".join(names[i - i % ARITY : i]), "".join(names[i + 1 : i - i % ARITY + ARITY])) for i in range(len(names))
            ])
        return [[pairs[leaf // ARITY**up] for up, pairs in enumerate(levels)] for leaf in range(self.leaves)]


def _height(total: int, leaves: int) -> int:
    """Levels to climb in a block of a tree with ``total`` leaves: all, or up to the root."""
    return HEIGHT if total > BLOCK else next(h for h in range(HEIGHT + 1) if ARITY**h >= leaves)


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("pos")
    tree, pos, total = (rows[c][0].as_py() for c in ("tree", "pos", "total"))
    block = Block.build(rows["digest"].to_pylist(), _height(total, len(rows)))
    return pa.table({
        "tree": [tree], "pos": [pos // BLOCK], "total": [-(-total // BLOCK)], "digest": [block.root()],
        "nodes": pa.array([block.nodes.tobytes()], pa.binary()), "leaves": pa.array([len(rows)], pa.int32()),
    })


def _grow(entries: DataFrame) -> list[DataFrame]:
    """The stored blocks over ``entries`` (tree, pos, total, digest), level by level."""
    levels, more = [], True
    while more:
        blocks = entries.groupBy("tree", F.floor(F.col("pos") / BLOCK)).applyInArrow(_build, _BLOCKS)
        levels.append(save_and_reload(blocks, new_location(entries.sparkSession, "manifest-blocks")))
        entries = levels[-1].where("total > 1").select("tree", "pos", "total", "digest")
        more = not entries.isEmpty()
    return levels


def _climb(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Each row of a block with its siblings there, followed by those above the block."""
    (block,) = blocks.to_pylist()
    nodes = np.frombuffer(block["nodes"], dtype=np.uint8).reshape(-1, 32)
    height = next(h for h in range(HEIGHT + 1) if _size(h + 1) == len(nodes))
    within = Block(height, block["leaves"], nodes).siblings()
    above = [(s["left"], s["right"]) for s in block["proof"]]
    paths = [within[p % BLOCK] + above for p in rows["pos"].to_pylist()]
    steps = [s for path in paths for s in path]
    values = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], fields=list(_STEP))
    ends = np.cumsum([0, *map(len, paths)])
    return rows.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))


def _with_proofs(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` (tree, pos, ...) with their ``proof``, given the ``blocks`` above them with theirs."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", proof {PROOF}"
    mine = rows.groupBy("tree", F.floor(F.col("pos") / BLOCK))
    return mine.cogroup(blocks.groupBy("tree", F.col("pos"))).applyInArrow(_climb, schema)


def _prove(rows: DataFrame, levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """``rows`` with the path to their tree's root and on by ``outer`` (tree, proof)."""
    above = None
    for blocks in reversed(levels):
        done = blocks.where("total = 1").join(outer, "tree")
        above = done if above is None else done.unionByName(_with_proofs(blocks.where("total > 1"), above))
    return _with_proofs(rows, above)


def _placed(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their position ``pos`` in each group and the group's size ``total``.

    Rows are sorted over the whole cluster. Only each partition's share of a
    group is counted together, so a group may have any size.
    """
    spark, keys = rows.sparkSession, [*within, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    ranged = save_and_reload(ranged, new_location(spark, "manifest-order")).withColumn("_part", F.shiftright("_id", 33))
    parts = ranged.groupBy(*within, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*within, F.lit(0))
    shares = parts.select(
        *within, "_part", F.sum("_n").over(group).alias("total"),
        (F.sum("_n").over(group.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    return ranged.join(shares, [*within, "_part"]).withColumn("pos", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift")


def prove(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, the root of their group, ``root``, that of the table, and their ``proof``.

    Within a group, leaves ascend by ``order`` (NULL first), then by ``digest``,
    so row order changes nothing; groups ascend by value, NULL first. Repeated
    rows are leaves of their own. ``proof`` holds the siblings on the way to
    ``root``, for :func:`fold`. An empty table has no root and gives no rows.
    Columns already named like these three, or ``tree``, ``pos`` or ``total``,
    are replaced.
    """
    new = ("subroot", "root", "proof", "tree", "pos", "total")
    rows = save_and_reload(rows.drop(*[c for c in new if c not in (group, order, digest)]), new_location(rows.sparkSession, "manifest-leaves"))
    groups = rows.select(F.struct(group).alias("_group")).distinct()
    numbers = _placed(groups, [], ["_group"]).withColumnsRenamed({"pos": "tree", "total": "_groups"})
    numbers = save_and_reload(numbers, new_location(rows.sparkSession, "manifest-groups"))
    # A struct of NULL equals another one.
    leaves = rows.withColumn("_group", F.struct(group)).join(numbers, "_group").drop("_group", "_groups")
    leaves = save_and_reload(_placed(leaves, ["tree"], [order, digest]), new_location(rows.sparkSession, "manifest-placed"))
    levels = _grow(leaves.select("tree", "pos", "total", F.col(digest).alias("digest")))
    subroots = reduce(DataFrame.unionByName, [b.where("total = 1").select("tree", "digest") for b in levels])
    tops = subroots.join(numbers, "tree").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("pos"), F.col("_groups").alias("total"), "digest"
    )
    trunk = _grow(tops)
    none = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.lit(None).cast(PROOF).alias("proof"))
    none = none.withColumn("proof", F.expr(f"cast(array() AS {PROOF})"))
    outer = _prove(tops, trunk, none).select(F.col("pos").alias("tree"), F.col("digest").alias("subroot"), "proof")
    outer = save_and_reload(outer, new_location(rows.sparkSession, "manifest-subroots"))
    proved = _prove(leaves, levels, outer.select("tree", "proof")).join(outer.select("tree", "subroot"), "tree")
    root = trunk[-1].where("total = 1").select(F.col("digest").alias("root"))
    return proved.join(F.broadcast(root)).drop("tree", "pos", "total")
