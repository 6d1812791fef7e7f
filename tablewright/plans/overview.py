"""Reports that bring several logs together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import concat_columns
from ..sources.tables import read_table


def day_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Page views, ad results and cart actions of every day side by side, for a daily dashboard.

    Each log is counted by day on its own, and the short results are joined. A day that a log lacks
    has nulls in that log's columns. Rows without a day are left out.
    """

    def different(column: str, kind: str, value: str) -> Column:
        return F.countDistinct(F.when(F.col(kind) == value, F.col(column)))

    views = read_table(spark, root, "access_log").withColumnRenamed("dt", "day")
    ads = read_table(spark, root, "behavior_log").withColumnRenamed("ds", "day")
    carts = read_table(spark, root, "cart_events").withColumn("day", F.to_date("event_ts").cast("string"))
    counted = {
        "views": (views, [F.count("*").alias("rows"), F.countDistinct("host").alias("hosts")]),
        "ads": (ads, [different("id", "type", "click").alias("clicks"), different("id", "type", "install").alias("installs")]),
        "carts": (carts, [different("event_id", "action", "add").alias("adds"), different("user_id", "action", "add").alias("users")]),
    }
    days = concat_columns({name: log.where(F.col("day").isNotNull()).groupBy("day").agg(*counts) for name, (log, counts) in counted.items()}, ["day"])
    return days.withColumn("actions", sum((F.coalesce(c, F.lit(0)) for c in ("views_rows", "ads_clicks", "carts_adds")), F.lit(0).cast("bigint")))


# Reference SQL (DuckDB dialect).
DAY_OVERVIEW_SQL = """WITH v AS (SELECT dt AS day, count(*) AS views_rows, count(DISTINCT host) AS views_hosts FROM access_log GROUP BY 1),
a AS (SELECT ds AS day, count(DISTINCT id) FILTER (type = 'click') AS ads_clicks, count(DISTINCT id) FILTER (type = 'install') AS ads_installs
  FROM behavior_log GROUP BY 1),
c AS (SELECT strftime(event_ts, '%Y-%m-%d') AS day, count(DISTINCT event_id) FILTER (action = 'add') AS carts_adds,
  count(DISTINCT user_id) FILTER (action = 'add') AS carts_users FROM cart_events GROUP BY 1)
SELECT *, coalesce(views_rows, 0) + coalesce(ads_clicks, 0) + coalesce(carts_adds, 0) AS actions
FROM v FULL JOIN a USING (day) FULL JOIN c USING (day) WHERE day IS NOT NULL"""
