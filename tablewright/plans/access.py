"""Access-log jobs: partition scans, host counts and traffic tables, top hosts, name cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import strip_ws
from ..operators.ordering import top_n_per_group
from ..operators.sets import present_in_both
from ..session import work_path
from ..sources import partitions as parts
from ..sources.tables import read_table

ACCESS_SCHEMA = "host string, city int, dt string"


def access_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def day_span(df: DataFrame) -> tuple[str, str]:
    """First and last day of the log (two values reach the driver)."""
    row = df.agg(F.min("dt"), F.max("dt")).first()
    return row[0], row[1]


def scan_partitions(spark: SparkSession, root: str, from_dt: str | None = None, to_dt: str | None = None) -> DataFrame:
    """Rows of an inclusive day range (``from_dt == to_dt`` for one day); the whole log by default."""
    log = access_log(spark, root)
    if from_dt is None or to_dt is None:
        from_dt, to_dt = day_span(log)
    return parts.scan_range(log, "dt", from_dt, to_dt).select("host", "city", "dt")


def host_counts(rows: DataFrame) -> DataFrame:
    """Rows per host exactly as stored; null hosts form one group."""
    return rows.groupBy(F.col("host").alias("name")).agg(F.count("*").cast("int").alias("count"))


def host_report_job(spark: SparkSession, root: str, from_dt: str | None = None, to_dt: str | None = None,
                    out_dt: str | None = None, table_path: str | None = None) -> DataFrame:
    """Count page views per host over [from_dt, to_dt] into partition dt=out_dt of a host-count table.

    Defaults cover the whole log and write into its last day. Returns the written
    partition read back.
    """
    log = access_log(spark, root)
    if from_dt is None and to_dt is None:
        from_dt, to_dt = day_span(log)
    parts.check_day_range(from_dt, to_dt)
    out_dt = out_dt or to_dt
    parts.check_not_blank(out_dt=out_dt)
    table = table_path or work_path(spark, "host_count")
    counts = host_counts(parts.scan_range(log, "dt", from_dt, to_dt))
    parts.write_static_partition(counts, table, {"dt": out_dt})
    written = parts.read_partitioned(spark, table, "name string, count int, dt string")
    return written.where(F.col("dt") == out_dt)


def host_traffic(rows: DataFrame) -> DataFrame:
    """Page views and distinct cities per host; a null host reads as '' and a null city is one value.

    The distinct count is planned as a two-level aggregate on (host, city), so a
    hot host is spread over its cities before the final merge.
    """
    named = rows.withColumn("name", F.coalesce(F.col("host"), F.lit("")))
    agg = named.groupBy("name").agg(
        F.count("*").alias("pv"),
        F.countDistinct("city").alias("_cities"),
        F.max(F.col("city").isNull().cast("int")).alias("_null_city"),
    )
    return agg.select("name", "pv", (F.col("_cities") + F.col("_null_city")).cast("int").alias("citycount"))


def host_traffic_job(spark: SparkSession, root: str, from_dt: str | None = None, to_dt: str | None = None,
                     out_dt: str | None = None, table_paths: tuple[str, str] | None = None) -> DataFrame:
    """Host traffic over a day range written as partition dt=out_dt into two identical tables.

    The first table is written from the aggregate; the second is copied from the
    first table's written files, so both hold identical rows without computing twice.
    """
    log = access_log(spark, root)
    if from_dt is None and to_dt is None:
        from_dt, to_dt = day_span(log)
    parts.check_day_range(from_dt, to_dt)
    out_dt = out_dt or to_dt
    parts.check_not_blank(out_dt=out_dt)
    first, second = table_paths or (work_path(spark, "host_traffic_a"), work_path(spark, "host_traffic_b"))
    schema = "name string, pv bigint, citycount int, dt string"
    parts.write_static_partition(host_traffic(parts.scan_range(log, "dt", from_dt, to_dt)), first, {"dt": out_dt})
    written = parts.read_partitioned(spark, first, schema).where(F.col("dt") == out_dt)
    parts.write_static_partition(written, second, {"dt": out_dt})
    return parts.read_partitioned(spark, second, schema).where(F.col("dt") == out_dt)


def write_access_partitions(spark: SparkSession, root: str, table_path: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Write access-log rows into a table partitioned by day, replacing only the days present.

    Returns the whole target table read back with ``dt`` as text.
    """
    table = table_path or work_path(spark, "access_by_day")
    data = rows if rows is not None else access_log(spark, root)
    parts.write_dynamic_partitions(data.select("host", "city", "dt"), table, ["dt"])
    return parts.read_partitioned(spark, table, ACCESS_SCHEMA).select("host", "city", "dt")


def top_hosts_per_day(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    counts = access_log(spark, root).where(F.col("host").isNotNull()).groupBy("dt", "host").agg(F.count("*").alias("views"))
    ranked = top_n_per_group(counts, ["dt"], [F.desc("views"), F.asc("host")], n)
    return ranked.select("dt", F.col("rank").cast("int"), "host", "views")


def approx_city_reach(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct cities per (dt, host) with HyperLogLog sketches.

    A sketch has at most ``2 ** lg_k`` registers, for an error below 1%, so that even among a
    hundred thousand groups none is off by 5%. It stays a short list while a host has few cities.
    """
    log = access_log(spark, root).where(F.col("host").isNotNull())
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("city", F.lit(lg_k)))
    return log.groupBy("dt", "host").agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("cities"), F.count("*").alias("views"))


def host_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Page views per (dt, normalised host): outer white space removed, lower-cased.

    Views are counted per raw (dt, host) first, so the normalisation runs once per
    distinct raw host and each raw host is one variant of its normalised name.
    """
    log = access_log(spark, root).where(F.col("host").isNotNull())
    per_host = log.groupBy("dt", "host").agg(F.count("*").alias("_views"))
    named = per_host.withColumn("_name", F.lower(strip_ws(F.col("host")))).where(F.col("_name") != "")
    agg = named.groupBy("dt", "_name").agg(F.sum("_views").alias("views"), F.count("*").cast("int").alias("variants"))
    return agg.select("dt", F.col("_name").alias("host"), "views", "variants")


def hosts_on_both_days(spark: SparkSession, root: str, day_a: str | None = None, day_b: str | None = None) -> DataFrame:
    """Hosts with rows on both days (default: the first and the last day of the log)."""
    log = access_log(spark, root)
    if day_a is None or day_b is None:
        day_a, day_b = day_span(log)
    return present_in_both(log, "host", "dt", day_a, day_b, "views_a", "views_b")


# Reference SQL (DuckDB dialect); the jobs' defaults cover the whole log and write into its last day.
SCAN_PARTITIONS_SQL = """SELECT host, city, dt FROM access_log
WHERE dt BETWEEN (SELECT min(dt) FROM access_log) AND (SELECT max(dt) FROM access_log)"""

HOST_REPORT_SQL = """SELECT host AS name, count(*)::INT AS count, (SELECT max(dt) FROM access_log) AS dt
FROM access_log GROUP BY host"""

HOST_TRAFFIC_SQL = """SELECT coalesce(host, '') AS name, count(*) AS pv,
  (count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END))::INT AS citycount,
  (SELECT max(dt) FROM access_log) AS dt
FROM access_log GROUP BY 1"""

WRITE_ACCESS_PARTITIONS_SQL = "SELECT host, city, dt FROM access_log"

TOP_HOSTS_PER_DAY_SQL = """WITH c AS (SELECT dt, host, count(*) AS views FROM access_log WHERE host IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY views DESC, host) AS rank FROM c)
SELECT dt, rank::INT AS rank, host, views FROM r WHERE rank <= 10"""

HOSTS_ON_BOTH_DAYS_SQL = """WITH d AS (SELECT min(dt) AS a, max(dt) AS b FROM access_log),
c AS (SELECT host, count(*) FILTER (WHERE dt = (SELECT a FROM d)) AS views_a, count(*) FILTER (WHERE dt = (SELECT b FROM d)) AS views_b
      FROM access_log WHERE host IS NOT NULL GROUP BY host)
SELECT * FROM c WHERE views_a > 0 AND views_b > 0"""


def city_value_counts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most visited cities (page views, ties by city code), null cities left out."""
    from ..operators.aggregate import value_counts

    return value_counts(access_log(spark, root), "city", n).withColumnRenamed("count", "views")


HOST_NAME_CLEANUP_SQL = """WITH n AS (SELECT dt, host, lower(regexp_replace(host, '^\\s+|\\s+$', '', 'g')) AS name
  FROM access_log WHERE host IS NOT NULL)
SELECT dt, name AS host, count(*) AS views, count(DISTINCT host)::INT AS variants FROM n WHERE name <> '' GROUP BY dt, name"""

CITY_VALUE_COUNTS_SQL = """SELECT city, count(*) AS views FROM access_log WHERE city IS NOT NULL
GROUP BY city ORDER BY views DESC, city LIMIT 20"""
