"""The most similar sets of each set, by shared members, without comparing every two sets.

Members are ordered from rare to common. Two sets of similarity t or more share a member so early
in that order that enough others can follow it, so members of very many sets form few pairs:

1. Each member names the few smallest sets that hold it. These pairs give every set a lower bound
   for its k-th best similarity. They also settle all pairs that share no more than one member.
2. Sets then meet at the members that leave room for the similarity asked, on both sides.
3. Shared members are counted for the pairs found, from the smaller set of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .positions import global_positions


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("size") + F.col("other_size") - shared)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar others of each set, with ``rank``; ties by the smaller other."""
    order = Window.partitionBy("set").orderBy(F.desc("similarity"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def placed_members(members: DataFrame) -> DataFrame:
    """Distinct (set, member) rows with the set's ``size`` and ``room``, the number of its members that are more common."""
    rows = members.select("set", "member").na.drop().distinct()
    spread = checkpointed(rows.groupBy("member").agg(F.count(F.lit(1)).alias("sets")))
    placed = global_positions(rows.join(spread, "member"), ["set", "sets", "member"], "place")
    sizes = checkpointed(placed.groupBy("set").agg(F.count(F.lit(1)).alias("size"), F.max("place").alias("last")))
    return checkpointed(placed.join(sizes, "set").select("set", "member", "size", (F.col("last") - F.col("place")).alias("room")))


def candidate_pairs(placed: DataFrame, k: int) -> DataFrame:
    """Pairs (set, other) with their sizes, among them the ``k`` most similar others of each set."""
    other = placed.select("member", F.col("set").alias("other"), F.col("size").alias("other_size"), F.col("room").alias("other_room"))
    smallest = Window.partitionBy("member").orderBy("other_size", "other")
    small = checkpointed(other.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1).select("member", "other", "other_size"))
    first = placed.join(small, "member").where("set <> other").groupBy("set", "size", "other", "other_size").agg(F.count(F.lit(1)).alias("shared"))
    first = checkpointed(first.withColumn("similarity", _jaccard(F.col("shared"))))
    least = _best(first, k).groupBy("set").agg(F.min("similarity").alias("least"), F.count(F.lit(1)).alias("n"))
    # A little less than the bound, so that rounding never drops a tie.
    least = checkpointed(least.select("set", F.when(F.col("n") == k, F.col("least") * (1 - 1e-9)).otherwise(0.0).alias("least")))
    most = 1 + F.least("room", "other_room")
    met = placed.where("room > 0").join(least, "set").where(F.col("room") + 1 >= F.col("least") * F.col("size")).join(other.where("other_room > 0"), "member")
    met = met.where((F.col("set") != F.col("other")) & (_jaccard(F.least(most, "size", "other_size")) >= F.col("least")))
    pair = ["set", "size", "other", "other_size"]
    return first.select(*pair).union(met.select(*pair)).distinct()


def most_similar_sets(members: DataFrame, k: int = 10) -> DataFrame:
    """For each ``set``, the ``k`` others with the highest Jaccard similarity, from rows (set, member).

    Columns: set, rank (from 1), other, shared (members of both) and similarity. Ties go to the
    smaller ``other``. Repeated rows count once, rows with a null are left out, and a set that
    shares no member has no row.
    """
    placed = placed_members(members)
    pairs = candidate_pairs(placed, k)
    # Each pair once, with its smaller set first.
    turned = (F.col("size") > F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("set") > F.col("other")))
    once = checkpointed(pairs.select(*[F.when(turned, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (("set", "other"), ("size", "other_size"), ("other", "set"), ("other_size", "size"))]).distinct())
    inside = placed.select(F.col("set").alias("other"), "member")
    counted = once.join(placed.select("set", "member"), "set").join(inside, ["other", "member"]).groupBy("set", "size", "other", "other_size").agg(F.count(F.lit(1)).alias("shared"))
    counted = counted.withColumn("similarity", _jaccard(F.col("shared"))).select("set", "other", "shared", "similarity")
    both = counted.union(counted.select("other", "set", "shared", "similarity"))
    return _best(both, k).select("set", "rank", "other", "shared", "similarity")
