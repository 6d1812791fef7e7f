"""Groups of any size for tasks that compare every two rows of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meet_in_buckets(rows: DataFrame, keys: list[str], own: Column, most: int) -> DataFrame:
    """``rows`` with a ``bucket``, so that every two rows with equal ``keys`` share one.

    A group with more than ``most`` rows is cut into pieces by ``own``, a hash of the row, and every
    two pieces get a bucket of their own. No bucket holds a whole large group, and no pair is lost.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > most).select(*keys, F.ceil(F.col("count") / most).cast("int").alias("_pieces"))
    met = rows.withColumn("_hash", own).join(large, keys, "left").withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
    met = met.withColumn("_own", F.pmod("_hash", F.col("_pieces")).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    bucket = F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return met.select(*rows.columns, bucket.alias("bucket"))
