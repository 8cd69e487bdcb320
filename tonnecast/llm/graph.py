"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller and equal) neighbours of every node on the node's smallest neighbour."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"),
                                                                           F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = both.join(least, "a")
    if larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (``id``, ``component``).

    ``links`` has the columns ``a`` and ``b``. Alternates the large-star and
    small-star steps of Kiveris et al. (2014) until nothing changes; each step
    sends a number of rows in proportion to the links, whatever a node's degree.
    """
    links = links.select("a", "b").where("a != b")
    digest = None
    while True:
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == digest:
            break
        digest = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
