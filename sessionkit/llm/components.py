"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.common import materialized


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest reachable node) for every node in ``links``.

    ``links`` has integer columns ``a`` and ``b``; order, repeats and self
    links do not matter.  Alternates two steps until nothing changes: every
    node passes its smallest neighbour to its larger neighbours, then to its
    smaller ones.  Only per-node minima are aggregated (combined map-side)
    and joined back, so a node with very many links is never gathered in one
    place, and the number of steps grows with the logarithm of the longest
    chain.
    """
    edges = materialized(links.where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .distinct())
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = (wide.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = materialized(narrow)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
