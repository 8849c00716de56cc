"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Large-star and small-star steps alternate until every id hangs on its smallest one. Each step
    replaces links by as many or fewer, so the work stays in proportion to the links, and the
    number of rounds grows with the logarithm of the longest chain. Loops and repeats are allowed.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = cut_lineage(links.select(*ordered(F.col("a"), F.col("b"))).where("a != b").distinct())
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(smallest, "a").where("b != least").select(*ordered(F.col("b"), F.col("least")))
        links = cut_lineage(moved.union(smallest.select("a", "least")).distinct())
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
