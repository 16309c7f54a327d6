"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixwright.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b): the smallest node it reaches.

    Each step takes the smallest root among a node's neighbours and then the root's own
    root, so long chains shorten quickly. Nothing but the number of changes reaches the
    driver.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    while True:
        roots = cut_lineage(roots)
        lower = (both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("lower")))
        step = roots.join(lower, roots.node == lower.a).select("node", "root", F.least("root", "lower").alias("next"))
        step = cut_lineage(step)
        above = step.select(F.col("node").alias("_at"), F.col("next").alias("_above"))
        jumped = cut_lineage(step.join(above, step.next == above._at).select("node", F.least("next", "_above").alias("next"), "root"))
        if not jumped.filter("next != root").take(1):
            return roots
        roots = jumped.select("node", F.col("next").alias("root"))
