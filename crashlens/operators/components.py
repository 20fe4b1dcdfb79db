"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around: the larger ones of each node,
    or the node itself and its smaller ones."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    moved = joined.where("b > a").select("b", "least") if larger else joined.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where("a > b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, of any one type
    that can be ordered); a component is named by its smallest node.

    Links are redrawn towards smaller nodes until each node hangs on the smallest
    of its component, in a few rounds even for long chains.  Each round is written
    below ``folder``.  No step gathers the neighbours of a node.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
        links = _star(_star(links, larger=True), larger=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
