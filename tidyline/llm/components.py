"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyline.llm.storage import join_by_common_key, stored


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """The smallest ``b`` of every ``a``, and how many links it has."""
    return stored(links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("copies")), "smallest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Minima are combined
    before the shuffle and no step gathers the neighbours of a node, so a node
    with very many links is no trouble. Each step is written to the workspace.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = join_by_common_key(both.where("b > a"), _smallest_neighbours(both), "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "larger-neighbours")
        lows = _smallest_neighbours(larger)
        smaller = join_by_common_key(larger, lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = stored(smaller.union(lows.select("a", "low")).distinct(), "links")
        # Once every link leads to a root, both steps leave the table as it is.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
