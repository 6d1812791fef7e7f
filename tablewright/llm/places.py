"""A place of its own for every row, also where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_places(docs: DataFrame, id_col: str, name: str) -> DataFrame:
    """``docs`` with the column ``name``, which differs in every row and follows the order of ids, then of text hashes.

    Rows without an id come last. Ids that are all there and differ are places already. Otherwise
    the rows are sorted and written once, so that every later pass sees the same places.
    """
    holders = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    if holders.where("n > 1 or id is null").isEmpty():
        return docs.withColumn(name, F.col(id_col))
    numbered = docs.withColumn(name, F.monotonically_increasing_id())  # parts copies, so that no task has to sort all of them
    ordered = numbered.sort(F.col(id_col).asc_nulls_last(), F.xxhash64("text"), name)
    return checkpointed(ordered.withColumn(name, F.monotonically_increasing_id()))
