"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node to the least one around it, then what is left
    of each node's smaller neighbours to the least of them. ``links`` has a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    root = large.groupBy("a").agg(F.min("b").alias("least"))
    pairs = large.join(root, "a").select(F.inline(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct(F.col("a"), F.col("least").alias("b")))))
    return pairs.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The least node reachable from every linked node: columns node and root.

    Direction, repeats and links from a node to itself don't matter; links with a NULL end are
    ignored. A root itself has no row. The rounds grow with the logarithm of the longest chain,
    and no node's neighbours are ever gathered in one row.
    """
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    state = cut_lineage(state.where("whole and a > b").select("a", "b").distinct())
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    before = state.agg(*mark).first()
    while before[0]:
        state = cut_lineage(_star(state))
        now = state.agg(*mark).first()
        if now == before:
            break
        before = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
