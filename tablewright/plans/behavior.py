"""Behaviour tables: one wide, deduplicated record per ad request id and slot.

The seven typed behaviour tables (win, in-view, click, land, download start and
finish, install) share one layout. Each typed input is the behaviour log's rows
of that type, tagged with its route (funnel rank) by a join against the route
table, which reads the log once instead of once per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp, wall_clock_seconds
from ..operators import logs
from ..operators.asof import latest_before
from ..operators.histograms import HISTOGRAM, log_histogram, merged_percentiles
from ..operators.joins import join_with_suffixes
from ..operators.positions import global_positions
from ..operators.udfs import reduce_groups
from ..session import work_path
from ..sources import partitions as parts
from ..sources.tables import read_table

BEHAVIOR_TYPES = ["win", "inview", "click", "land", "dl_start", "dl_finish", "install"]
SLOT = ["ds", "hh", "mi"]


def typed_inputs(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows of known types with a parsable log_time, tagged with the type's funnel rank; rejects dropped."""
    tagged = log.join(routes.select("type", "funnel_rank"), "type")
    return tagged.withColumn("_ts", parse_timestamp(F.col("log_time"))).where(F.col("_ts").isNotNull())


def wide_records(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: distinct-row counts per type, first and last time, and the last row's fields.

    Exact repeats are removed first (a distinct with map-side combining), then a
    single grouped aggregate builds the wide record. The last row is the greatest
    (time, funnel rank), so ties at the last time go to the deepest funnel step.
    """
    distinct_rows = rows.dropDuplicates()
    counts = [F.count_if(F.col("type") == t).alias(t) for t in BEHAVIOR_TYPES]
    last = F.max(F.struct(F.col("_ts"), F.col("funnel_rank"), F.col("type"), F.col("ip"), F.col("device_id")))
    agg = distinct_rows.groupBy(*keys).agg(*counts, F.min("_ts").alias("first_time"), last.alias("_last"))
    return agg.select(
        *keys, *BEHAVIOR_TYPES, "first_time",
        F.col("_last._ts").alias("last_time"), F.col("_last.type").alias("last_type"),
        F.col("_last.ip").alias("ip"), F.col("_last.device_id").alias("device_id"),
    )


OUTPUT = ["id", *BEHAVIOR_TYPES, "first_time", "last_time", "last_type", "ip", "device_id", "ds", "hh", "mi"]


def behavior_wide_job(spark: SparkSession, root: str, ds: str | None = None, hh: str | None = None, mi: str | None = None,
                      out_dir: str | None = None, all_slots: bool = False) -> DataFrame:
    """Merge the behaviour tables of one slot (or every slot) into the wide table.

    Blank slot arguments are rejected before reading. The slot's partition of the
    wide table is overwritten; other slots are left alone. Returns the written rows.
    """
    if not all_slots:
        parts.check_not_blank(ds=ds, hh=hh, mi=mi)
    log = read_table(spark, root, "behavior_log")
    if not all_slots:
        log = log.where((F.col("ds") == ds) & (F.col("hh") == hh) & (F.col("mi") == mi))
    routes = read_table(spark, root, "type_routes")
    wide = wide_records(typed_inputs(log, routes), ["id", *SLOT])
    table = out_dir or work_path(spark, "behavior_wide")
    parts.write_dynamic_partitions(wide.select(*OUTPUT), table, SLOT)
    schema = ("id string, win bigint, inview bigint, click bigint, land bigint, dl_start bigint, dl_finish bigint, "
              "install bigint, first_time timestamp_ntz, last_time timestamp_ntz, last_type string, ip string, "
              "device_id string, ds string, hh string, mi string")
    written = parts.read_partitioned(spark, table, schema)
    if not all_slots:
        written = written.where((F.col("ds") == ds) & (F.col("hh") == hh) & (F.col("mi") == mi))
    return written.select(*OUTPUT)


def behavior_wide_all_slots(spark: SparkSession, root: str) -> DataFrame:
    """The wide-record job over every slot of the behaviour log."""
    return behavior_wide_job(spark, root, all_slots=True)


def device_counts(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """How often each device reports, most frequent first, with its place; the top ``n`` when given."""
    log = read_table(spark, root, "behavior_log").where(F.col("device_id").isNotNull())
    counts = log.groupBy("device_id").agg(F.count("*").alias("count"))
    if n is not None:
        counts = counts.orderBy(F.desc("count"), F.asc("device_id")).limit(n)
    placed = global_positions(counts, [F.desc("count"), F.asc("device_id")])
    return placed.select((F.col("position") + 1).alias("position"), "device_id", "count")


def behaviours_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Behaviours by ad slot and type, with a total of each slot and a row of totals."""
    log = read_table(spark, root, "behavior_log").where(F.col("slot_id").isNotNull() & F.col("type").isin(BEHAVIOR_TYPES))
    counts = log.groupBy("slot_id").agg(*[F.count_if(F.col("type") == t).alias(t) for t in BEHAVIOR_TYPES], F.count("*").alias("all_types"))
    columns = [*BEHAVIOR_TYPES, "all_types"]
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    return counts.select("slot_id", F.lit(False).alias("is_total"), *columns).unionByName(
        total.select(F.lit("All").alias("slot_id"), F.lit(True).alias("is_total"), *columns)
    )


def wins_with_clicks(spark: SparkSession, root: str, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Every win of an ad request beside every click of it; columns of both sides are told apart by suffix."""
    log = read_table(spark, root, "behavior_log")
    wins = log.where(F.col("type") == "win").select("id", "log_time", "ip", "price_micros")
    clicks = log.where(F.col("type") == "click").select("id", "log_time", "ip", "duration_ms")
    return join_with_suffixes(wins, clicks, ["id"], suffixes=suffixes)


def ad_funnel_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per day and ad idea: distinct requests that reached each stage, two rates and the idea's target.

    Requests are made distinct by (day, idea, id) in one grouped pass, so a busy idea is spread
    over all tasks. The result replaces exactly the day partitions present in the log.
    """
    log = read_table(spark, root, "behavior_log").where(F.col("type").isin(BEHAVIOR_TYPES))
    reached = log.groupBy("ds", "idea_id", "id").agg(*[F.max((F.col("type") == t).cast("int")).alias(t) for t in BEHAVIOR_TYPES])
    funnel = reached.groupBy("ds", "idea_id").agg(*[F.sum(t).alias(t) for t in BEHAVIOR_TYPES])
    named = logs.enrich(funnel, logs.lookup_table(read_table(spark, root, "idea_mapping")), "idea_id", "target")
    columns = ["idea_id", "target", *BEHAVIOR_TYPES, "click_rate", "install_rate"]
    rated = named.withColumn("click_rate", F.try_divide("click", "inview")).withColumn("install_rate", F.try_divide("install", "click"))
    table = out_dir or work_path(spark, "ad_funnel")
    parts.write_dynamic_partitions(rated.select(*columns, "ds"), table, ["ds"])
    schema = f"idea_id string, target string, {', '.join(f'{t} long' for t in BEHAVIOR_TYPES)}, click_rate double, install_rate double, ds string"
    return parts.read_partitioned(spark, table, schema).select("ds", *columns)


def duration_percentile_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Median and slowest percentiles of durations per day and behaviour type, within 1% of the exact values.

    One histogram per hour and type is written; the day's figures come from those alone.
    """
    out = out_dir or work_path(spark, "duration_histograms")
    log = read_table(spark, root, "behavior_log")
    reduce_groups(log, ["ds", "hh", "type"], "duration_ms", log_histogram(), HISTOGRAM, "durations").write.parquet(out)
    days = merged_percentiles(spark.read.parquet(out), ["ds", "type"], "durations", [50, 95, 99])
    return days.select("ds", "type", "n", F.col("least").cast("int").alias("shortest"), F.col("greatest").cast("int").alias("longest"), "p50", "p95", "p99")


def install_attribution_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every app install with the last ad clicked on its device before it, and the installs credited to each idea.

    Both are written as tables, ``installs`` and ``ideas``; the installs are returned. An install without
    an earlier click keeps its row, without a click.
    """
    log = read_table(spark, root, "behavior_log").where(F.col("device_id").isNotNull()).withColumn("time", parse_timestamp(F.col("log_time"))).where(F.col("time").isNotNull())
    installs = log.where(F.col("type") == "install").select(F.col("id").alias("install_id"), "device_id", "time").distinct()
    clicks = log.where(F.col("type") == "click").select("device_id", "time", "id", "idea_id")
    click = F.col("click")
    credited = latest_before(installs, clicks, ["device_id"], "time", ["id", "idea_id"], "click").select(
        "install_id", "device_id", F.col("time").alias("install_time"), click["id"].alias("click_id"), click["time"].alias("click_time"),
        click["idea_id"].alias("idea_id"), (wall_clock_seconds(F.col("time")) - wall_clock_seconds(click["time"])).alias("seconds"),
    )
    out = out_dir or work_path(spark, "install_attribution")
    credited.write.parquet(f"{out}/installs")
    found = spark.read.schema(credited.schema).parquet(f"{out}/installs")
    found.where(F.col("click_time").isNotNull()).groupBy("idea_id").agg(F.count("*").alias("installs")).write.parquet(f"{out}/ideas")
    return found


# Reference SQL (DuckDB dialect) for the behaviour jobs.
_KNOWN_TYPES = "type IN ('win', 'inview', 'click', 'land', 'dl_start', 'dl_finish', 'install')"

DEVICE_COUNTS_SQL = """SELECT row_number() OVER (ORDER BY count DESC, device_id) AS position, device_id, count
FROM (SELECT device_id, count(*) AS count FROM behavior_log WHERE device_id IS NOT NULL GROUP BY 1)"""

BEHAVIOURS_BY_SLOT_SQL = f"""SELECT CASE WHEN grouping(slot_id) = 1 THEN 'All' ELSE slot_id END AS slot_id, grouping(slot_id) = 1 AS is_total,
  {', '.join(f"count(*) FILTER (type = '{t}') AS {t}" for t in BEHAVIOR_TYPES)}, count(*) AS all_types
FROM behavior_log WHERE slot_id IS NOT NULL AND {_KNOWN_TYPES} GROUP BY GROUPING SETS ((slot_id), ())"""

WINS_WITH_CLICKS_SQL = """SELECT w.id, w.log_time AS log_time_x, w.ip AS ip_x, w.price_micros, c.log_time AS log_time_y, c.ip AS ip_y, c.duration_ms
FROM behavior_log w JOIN behavior_log c ON w.id = c.id AND w.type = 'win' AND c.type = 'click'"""

AD_FUNNEL_SQL = f"""WITH m AS (SELECT string_split(line, chr(9)) AS f, file_path, line_no FROM idea_mapping),
lk AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS target FROM m WHERE len(f) = 2 GROUP BY 1),
n AS (SELECT ds, idea_id, {', '.join(f"count(DISTINCT CASE WHEN type = '{t}' THEN id END) AS {t}" for t in BEHAVIOR_TYPES)}
  FROM behavior_log WHERE {_KNOWN_TYPES} GROUP BY ALL)
SELECT ds, idea_id, target, {', '.join(BEHAVIOR_TYPES)}, click / nullif(inview, 0) AS click_rate, install / nullif(click, 0) AS install_rate
FROM n LEFT JOIN lk ON lk.key = n.idea_id"""

INSTALL_ATTRIBUTION_SQL = """WITH b AS (SELECT *, try_strptime(log_time, '%Y-%m-%d %H:%M:%S') AS t FROM behavior_log WHERE device_id IS NOT NULL),
i AS (SELECT DISTINCT id AS install_id, device_id, t AS install_time FROM b WHERE type = 'install' AND t IS NOT NULL),
c AS (SELECT DISTINCT device_id, t, id, idea_id FROM b WHERE type = 'click' AND t IS NOT NULL)
SELECT install_id, i.device_id, install_time, id AS click_id, t AS click_time, idea_id, date_diff('second', t, install_time) AS seconds
FROM i LEFT JOIN c ON c.device_id = i.device_id AND t <= install_time
QUALIFY row_number() OVER (PARTITION BY install_id, i.device_id, install_time ORDER BY t DESC NULLS LAST, id DESC NULLS LAST, idea_id DESC NULLS LAST) = 1"""

# The wide-record job over every slot.
BEHAVIOR_WIDE_SQL = """WITH t AS (SELECT DISTINCT b.*, r.funnel_rank, try_strptime(b.log_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM behavior_log b JOIN type_routes r USING (type)),
v AS (SELECT * FROM t WHERE ts IS NOT NULL)
SELECT id,
  count(*) FILTER (WHERE type = 'win') AS win, count(*) FILTER (WHERE type = 'inview') AS inview,
  count(*) FILTER (WHERE type = 'click') AS click, count(*) FILTER (WHERE type = 'land') AS land,
  count(*) FILTER (WHERE type = 'dl_start') AS dl_start, count(*) FILTER (WHERE type = 'dl_finish') AS dl_finish,
  count(*) FILTER (WHERE type = 'install') AS install, min(ts) AS first_time, max(ts) AS last_time,
  arg_max(type, (ts, funnel_rank)) AS last_type, ds, hh, mi
FROM v GROUP BY id, ds, hh, mi"""
