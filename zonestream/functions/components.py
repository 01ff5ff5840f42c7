"""Connected components of an edge table, in rounds that grow with the logarithm of a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonestream.session import run_dir


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return (both.select("a", "b", least.alias("least")).filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _to_root(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = F.min("b").over(Window.partitionBy("a"))
    down = edges.select("a", "b", least.alias("least"))
    return (down.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a != b"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` of every node that has an edge; a component is named by its least node.

    Edges may repeat, run either way or join a node to itself (such a node alone
    is left out); edges with a null end count for nothing.  Each round is written
    to the shared folder, so a lost executor costs no more than the round at hand.
    """
    spark = edges.sparkSession
    path = run_dir(spark, "components")
    links = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                          (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
             .filter("whole and a != b").select("a", "b").distinct())
    seen, turn = None, 0
    while True:
        links.write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen, turn = now, turn + 1
        links = _to_root(_to_least(links).distinct()).distinct()
