"""As-of joins: each row with the latest row of another table that is not after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, others: DataFrame, by: list[str], time: str, fields: list[str], name: str = "latest") -> DataFrame:
    """``rows`` with a struct ``name`` of ``time`` and ``fields``: the latest of ``others`` with equal ``by``, at or before ``time``.

    At equal times the greatest ``fields`` win. Without such a row the struct is null. ``by`` and
    ``time`` must not be null.

    Both tables are first reduced to one row for each key and moment. Moments are searched day by day,
    and a day takes over what the days before it left, so a task holds one day of a key at most.
    """
    known = others.groupBy(*by, time).agg(F.max(F.struct(*fields)).alias("_found"))
    moments = known.unionByName(rows.select(*by, time), allowMissingColumns=True).groupBy(*by, time).agg(F.max("_found").alias("_found"))
    hit = F.when(F.col("_found").isNotNull(), F.struct(F.col(time).alias(time), *[F.col("_found").getField(f).alias(f) for f in fields]))
    timed = moments.select(*by, time, F.to_date(time).alias("_day"), hit.alias("_hit"))
    in_day = Window.partitionBy(*by, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    left_over = timed.groupBy(*by, "_day").agg(F.max("_hit").alias("_last")).withColumn("_before", F.max("_last").over(days_before)).drop("_last")
    found = timed.withColumn("_today", F.last("_hit", ignorenulls=True).over(in_day)).join(left_over, [*by, "_day"])
    return rows.join(found.select(*by, time, F.coalesce("_today", "_before").alias(name)), [*by, time], "left")
