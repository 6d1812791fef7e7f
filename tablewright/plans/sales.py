"""Shop sales jobs: repair, fills, rescaling, top days, seeded samples, order statistics, bins, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, ordering
from ..operators.ordering import top_n_per_group
from ..session import work_path
from ..sources.tables import read_table

KEYS = ["shop_id", "day_no"]


def shop_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_sales")


def sales_repair_job(spark: SparkSession, root: str, lo: float = 400, hi: float = 5000, k: int = 5,
                     out_dir: str | None = None) -> DataFrame:
    """Null out sales outside [lo, hi] and interpolate every gap; write and return the repaired series."""
    s = shop_sales(spark, root)
    observed = F.col("sales").isNotNull() & F.col("sales").between(lo, hi)
    repaired = clean.interpolate_gaps(s, ["shop_id"], "day_no", "sales", observed, k)
    out = out_dir or work_path(spark, "sales_repaired")
    repaired.select("shop_id", "day_no", "sales", "repaired", "filled").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fill_sales_by_shop_mean(spark: SparkSession, root: str, default_value: float = 0.0) -> DataFrame:
    out = clean.fill_by_group_mean(shop_sales(spark, root), ["shop_id"], "sales", default_value)
    return out.select("shop_id", "day_no", "sales", F.col("_group_mean").alias("shop_mean"), "filled_sales")


def scale_sales(spark: SparkSession, root: str) -> DataFrame:
    return clean.rescale(shop_sales(spark, root), "sales").select("shop_id", "day_no", "sales", "minmax", "zscore", "decimal")


def top_sales_days(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    s = shop_sales(spark, root).where(F.col("sales").isNotNull())
    ranked = top_n_per_group(s, ["shop_id"], [F.desc("sales"), F.asc("day_no")], n)
    return ranked.select("shop_id", F.col("rank").cast("int"), "day_no", "sales")


def sample_rows(spark: SparkSession, root: str, seed: int = 42, n: int = 1000) -> DataFrame:
    return ordering.sample_exact(shop_sales(spark, root), seed, KEYS, n).select(*KEYS, "sales", "draw_hash")


def sample_per_shop(spark: SparkSession, root: str, seed: int = 42, n: int = 3) -> DataFrame:
    picked = ordering.sample_per_group(shop_sales(spark, root), seed, ["shop_id"], KEYS, n)
    return picked.select("shop_id", F.col("pick").cast("int"), "day_no", "sales")


def bootstrap_rows(spark: SparkSession, root: str, seed: int = 42, n: int = 1000) -> DataFrame:
    drawn = ordering.bootstrap_rows(shop_sales(spark, root), seed, KEYS, n)
    return drawn.select("draw", *KEYS, "sales")


def shuffle_rows(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return ordering.shuffle_rows(shop_sales(spark, root), seed, KEYS).select("position", *KEYS, "sales")


def sales_order_statistic(spark: SparkSession, root: str, p: float = 0.9) -> DataFrame:
    return ordering.order_statistic(shop_sales(spark, root), "sales", p)


def sales_bucket_stats(spark: SparkSession, root: str, bins: int = 4) -> DataFrame:
    s = shop_sales(spark, root).where(F.col("sales").isNotNull())
    binned = clean.equal_width_bins(s, "sales", bins)
    return binned.groupBy("bin", "lower", "upper").agg(
        F.min("sales").alias("min"), F.max("sales").alias("max"), F.count("*").alias("count"), F.avg("sales").alias("mean")
    )


def weekday_sales_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean sales by shop and day_no mod 7, with an 'All' row of means over the raw rows.

    The weekday values are fixed, and a rollup computes shop rows and the margin
    row in one aggregation.
    """
    s = shop_sales(spark, root).where(F.col("sales").isNotNull()).withColumn("_dow", F.col("day_no") % 7)
    cells = [F.avg(F.when(F.col("_dow") == d, F.col("sales"))).alias(f"d{d}") for d in range(7)]
    agg = s.rollup("shop_id").agg(*cells, F.avg("sales").alias("all_days"), F.grouping("shop_id").alias("_g"))
    label = F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("shop_id").cast("string"))
    return agg.withColumn("label", label).orderBy("_g", "shop_id").select(
        "shop_id", "label", *[f"d{d}" for d in range(7)], "all_days"
    )


# Reference SQL (DuckDB dialect) for the deterministic sales jobs.
FILL_SALES_BY_SHOP_MEAN_SQL = """SELECT shop_id, day_no, sales, avg(sales) OVER (PARTITION BY shop_id) AS shop_mean,
  coalesce(sales, avg(sales) OVER (PARTITION BY shop_id), 0.0) AS filled_sales FROM shop_sales"""

SCALE_SALES_SQL = """WITH s AS (SELECT min(sales) AS mn, max(sales) AS mx, avg(sales) AS mean, stddev_samp(sales) AS sd,
    max(abs(sales)) AS m FROM shop_sales)
SELECT shop_id, day_no, sales,
  CASE WHEN mx <> mn THEN (sales - mn) / (mx - mn) END AS minmax,
  CASE WHEN sd <> 0 THEN (sales - mean) / sd END AS zscore,
  CASE WHEN m <> 0 THEN sales / pow(10, ceil(log10(m))) END AS decimal
FROM shop_sales, s"""

TOP_SALES_DAYS_SQL = """WITH r AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY sales DESC, day_no) AS rank
  FROM shop_sales WHERE sales IS NOT NULL)
SELECT shop_id, rank::INT AS rank, day_no, sales FROM r WHERE rank <= 5"""

SAMPLE_ROWS_SQL = """SELECT shop_id, day_no, sales, md5('42|' || shop_id || '|' || day_no) AS draw_hash
FROM shop_sales ORDER BY draw_hash LIMIT 1000"""

SAMPLE_PER_SHOP_SQL = """WITH h AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY md5('42|' || shop_id || '|' || day_no)) AS pick
  FROM shop_sales)
SELECT shop_id, pick::INT AS pick, day_no, sales FROM h WHERE pick <= 3"""

SHUFFLE_ROWS_SQL = """SELECT (row_number() OVER (ORDER BY md5('42|' || shop_id || '|' || day_no)) - 1)::BIGINT AS position,
  shop_id, day_no, sales FROM shop_sales"""

BOOTSTRAP_ROWS_SQL = """WITH n AS (SELECT *, row_number() OVER (ORDER BY shop_id, day_no) - 1 AS pos FROM shop_sales),
d AS (SELECT j::INT AS draw, (('0x' || substr(md5('42|' || j), 1, 15))::UBIGINT % (SELECT count(*) FROM shop_sales))::BIGINT AS pos
      FROM range(1000) r(j))
SELECT d.draw, n.shop_id, n.day_no, n.sales FROM d JOIN n USING (pos)"""

SALES_ORDER_STATISTIC_SQL = """WITH v AS (SELECT sales, row_number() OVER (ORDER BY sales) - 1 AS i FROM shop_sales WHERE sales IS NOT NULL),
n AS (SELECT count(*) AS n FROM v)
SELECT n, (SELECT sales FROM v WHERE i = least(floor(0.9 * n), n - 1)) AS value,
  ((SELECT sales FROM v WHERE i = (n - 1) // 2) + (SELECT sales FROM v WHERE i = n // 2)) / 2 AS median FROM n"""

SALES_BUCKET_STATS_SQL = """WITH s AS (SELECT min(sales) AS lo, max(sales) AS hi FROM shop_sales),
e AS (SELECT lo, hi, (hi - lo) / 4 AS w FROM s),
b AS (SELECT sales, len(list_filter([lo + 1 * w, lo + 2 * w, lo + 3 * w], lambda x: x < sales))::INT AS bin, lo, w
      FROM shop_sales, e WHERE sales IS NOT NULL)
SELECT bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, min(sales) AS min, max(sales) AS max, count(*) AS count,
  avg(sales) AS mean FROM b GROUP BY bin, lo, w"""

WEEKDAY_SALES_PIVOT_SQL = """WITH s AS (SELECT *, day_no % 7 AS dow FROM shop_sales WHERE sales IS NOT NULL)
SELECT shop_id, shop_id::VARCHAR AS label,
  avg(sales) FILTER (WHERE dow = 0) AS d0, avg(sales) FILTER (WHERE dow = 1) AS d1, avg(sales) FILTER (WHERE dow = 2) AS d2,
  avg(sales) FILTER (WHERE dow = 3) AS d3, avg(sales) FILTER (WHERE dow = 4) AS d4, avg(sales) FILTER (WHERE dow = 5) AS d5,
  avg(sales) FILTER (WHERE dow = 6) AS d6, avg(sales) AS all_days FROM s GROUP BY shop_id
UNION ALL
SELECT NULL, 'All', avg(sales) FILTER (WHERE dow = 0), avg(sales) FILTER (WHERE dow = 1), avg(sales) FILTER (WHERE dow = 2),
  avg(sales) FILTER (WHERE dow = 3), avg(sales) FILTER (WHERE dow = 4), avg(sales) FILTER (WHERE dow = 5),
  avg(sales) FILTER (WHERE dow = 6), avg(sales) FROM s"""
