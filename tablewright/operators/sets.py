"""Duplicates and set membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: list[str], copies: str = "copies") -> DataFrame:
    """Keys occurring in more than one row with their row count and ``extra = copies - 1``.

    Nulls in keys compare equal, as in a grouping.
    """
    counted = df.groupBy(*keys).agg(F.count("*").alias(copies)).where(F.col(copies) > 1)
    return counted.withColumn("extra", F.col(copies) - 1)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the fields of the row with the greatest ``order`` (a struct comparison).

    A plain grouped aggregate, so rows are combined map-side before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_f_" + c) for c in fields]))
    out = df.groupBy(*keys).agg(best.alias("_best"), F.count("*").alias("_rows"))
    return out.select(*keys, *[F.col("_best._f_" + c).alias(c) for c in fields], "_rows")


def drop_duplicates(df: DataFrame, keys: list[str] | None = None, keep: str = "first", order: list[Column] | None = None) -> DataFrame:
    """Deduplicate on all columns or on ``keys``.

    Without ``order`` any copy is kept (copies are assumed identical); with
    ``order`` the first or last row of each key in that order is kept.
    """
    if order is None:
        return df.dropDuplicates(keys) if keys else df.dropDuplicates()
    from pyspark.sql import Window

    o = order if keep == "first" else [c.desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*o)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def present_in_both(df: DataFrame, key: str, side: str, a, b, name_a: str, name_b: str) -> DataFrame:
    """Keys with at least one row where ``side == a`` and one where ``side == b``, with both counts."""
    sub = df.where(F.col(side).isin(a, b) & F.col(key).isNotNull())
    agg = sub.groupBy(key).agg(
        F.count(F.when(F.col(side) == a, 1)).alias(name_a), F.count(F.when(F.col(side) == b, 1)).alias(name_b)
    )
    return agg.where((F.col(name_a) > 0) & (F.col(name_b) > 0))
