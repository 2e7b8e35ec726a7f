"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import save_and_reload


HUBS = 1000


def _with_lowest(edges: DataFrame, total: int) -> DataFrame:
    """``edges`` (a, b) with ``low``, the smallest b of each a.

    A node with over ``total / HUBS`` edges would fill one task of the join, so
    the values of these hubs are broadcast. There are at most :data:`HUBS` of
    them if ``total`` is no less than the number of edges.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    hub = F.col("n") * HUBS > total
    hubs = F.broadcast(low.where(hub).drop("n"))
    others = edges.join(hubs, "a", "left_anti").join(low.where(~hub).drop("n"), "a")
    return edges.join(hubs, "a").unionByName(others)


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node of ``edges`` (a, b) has either one b, or none and only nodes below it."""
    ends = edges.select(F.inline(F.expr("array(struct(a AS node, 1 AS up, 0 AS down), struct(b AS node, 0 AS up, 1 AS down))")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 OR (up = 1 AND down = 1)").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it reaches.

    Alternates two steps until every node links straight to the smallest: link each
    node's larger neighbours, then its smaller ones, to its smallest neighbour. The number
    of edges never grows, and the rounds grow with the logarithm of the graph.
    Each round is stored in the shared folder, so a lost executor costs one
    round at most. Edges with a NULL end are left out; self-loops keep their
    node.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return save_and_reload(df, new_location(spark, "edges"))

    edges = stored(edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select("a").union(edges.select("b")).distinct()
    edges = edges.where("a > b")
    while not _all_stars(edges):
        total = edges.count()
        both = _with_lowest(edges.union(edges.select("b", "a")), 2 * total)
        edges = stored(both.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        near = _with_lowest(edges, total)
        edges = stored(
            near.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(near.select("a", "low")).distinct()
        )
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.withColumnRenamed("a", "node").join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
