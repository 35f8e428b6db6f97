"""Connected components over edge lists, as iterated DataFrame joins.

Each round links every node's larger neighbours to its smallest one (large
star) and then every node's smaller neighbours to the smallest of them (small
star). Paths shorten by half or better each time, so a chain of n nodes takes
about log2(n) rounds. Rounds go on until the edges no longer change; by then
each component is a star around its smallest node.

A hub's minimum is partially aggregated before the shuffle, and the joins that
follow are plain equality joins whose skewed keys can be split at run time.
Callers build star-shaped edges (member to group node) instead of all pairs
within a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def component_links(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` (undirected) -> ``(node, component)`` for every node that is not the smallest of its own."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    pairs = materialize(pairs, "cc-edges")
    mark = _fingerprint(pairs)
    while True:
        pairs = materialize(_small_star(_large_star(pairs)), "cc-edges")
        previous, mark = mark, _fingerprint(pairs)
        if mark == previous:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(pairs: DataFrame):
    return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` (undirected) -> ``(node, component)``
    where ``component`` is the smallest node of the component."""
    links = component_links(edges)
    return (nodes.select("node").distinct().join(links, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))
