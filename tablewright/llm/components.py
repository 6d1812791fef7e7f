"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (a, b).

    Each round links every node to the smallest label around it and lets labels jump to the
    label of their label, so a chain of n links ends after about log n rounds. Sums over a node
    with very many links are formed on all tasks first. Each round is written to the shared
    checkpoint folder, so a lost executor costs at most one round.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = checkpointed(labels.select("node", F.least("node", "near").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        # The label of a node also learns what the node has seen, so whole trees merge at once.
        seen = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("best"))
        roots = seen.groupBy(F.col("component").alias("node")).agg(F.min("best").alias("hooked"))
        hooked = seen.join(roots, "node", "left").select("node", "component", F.least("best", F.coalesce("hooked", "best")).alias("best"))
        jump = hooked.select(F.col("node").alias("best"), F.col("best").alias("further"))
        after = hooked.join(jump, "best", "left").select("node", F.least("best", F.coalesce("further", "best")).alias("next"), "component")
        after = checkpointed(after)
        changed = after.where("next <> component").limit(1).count()
        labels = after.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
