"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` of all nodes in ``links (a, b)``; the label is the smallest node that links reach.

    Each turn takes the smallest label among the neighbours and then the label's own label, so
    long chains halve.  Every turn is checkpointed: a lost executor costs one turn.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.node == near.a).select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = closer.select(F.col("node").alias("at"), F.col("label").alias("further"))
        turned = closer.join(jump, closer.label == jump.at).select("node", F.least("label", "further").alias("label"), "old").checkpoint()
        changed = turned.where("label <> old").limit(1).count()
        labels = turned.select("node", "label")
        if not changed:
            return labels
