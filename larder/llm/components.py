"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``links`` has bigint columns ``a`` and ``b``. Each round hangs every
    neighbour of a node on the smallest one near it, first the larger
    neighbours, then the smaller ones, until all links point at the smallest
    node of their component; the number of rounds grows with the logarithm of
    the graph, not with its longest path. Rounds are aggregations and
    equi-joins on pairs of numbers, so a node with very many links is reduced
    before the shuffle and no component is ever gathered in one task. Each
    round is written below ``folder``, which all executors must share.

    Returns ``node`` and ``component`` for every node that has a link; links
    of a node to itself, nulls and repeated links change nothing.
    """
    spark = links.sparkSession
    down = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    state, seen, turn = written(down(links.dropna()), "links"), None, 0
    while True:
        # Larger neighbours move to the smallest neighbour of each node ...
        both = state.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(down(large), f"larger-{turn}")
        # ... then smaller neighbours, and the node itself, to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        state = written(down(small), f"round-{turn}")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen, turn = now, turn + 1
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
