"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewloom.session import materialize


def _measure(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node, and the node, to its smallest neighbour.

    ``links`` holds (u, v); the smallest neighbour is a partial aggregate, so a
    node with very many links sends one row per task, and the join back splits
    such a node's links over several tasks.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (u bigint, v bigint) with the smallest node it can reach.

    Returns (node, label) for every node that occurs.  Alternates two star
    contractions (large: a node's larger neighbours go to its smallest one;
    small: its smaller neighbours do), which needs a logarithmic number of
    rounds.  Each round is stored in the shared folder.  Links of a node to
    itself and repeated links are allowed; an empty table gives an empty one.
    """
    links = materialize(links.select("u", "v"), "links")
    loops = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    tree = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                    F.least("u", "v").alias("v")).distinct())
    before = None
    while (now := _measure(tree)) != before:
        before = now
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        near = _to_smallest(large)
        small = (near.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(near.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        tree = materialize(small)
    labels = tree.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return loops.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
