"""Streaming per-slot deduplication of behaviour records: the earliest record per (id, five-minute slot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import instant_wall_clock, parse_timestamp, wall_clock_instant
from ..session import work_path
from ..sources.tables import read_table
from . import io

BEHAVIOR_SCHEMA = (
    "id string, log_time string, ip string, type string, idea_id string, slot_id string, device_id string, "
    "app_ver string, net string, price_micros bigint, duration_ms int, ds string, hh string, mi string"
)
RESULT_SCHEMA = "id string, slot_start timestamp_ntz, log_time timestamp_ntz, type string, ip string"


def earliest_per_slot(records: DataFrame, routes: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Per (id, slot): the record with the least log_time, ties to the lowest funnel rank.

    Unknown types and unparsable times are dropped. The watermark bounds state:
    a slot is forgotten once the stream is ``lateness`` past it.
    """
    typed = records.join(routes.select("type", "funnel_rank"), "type")
    timed = typed.withColumn("ts", wall_clock_instant(parse_timestamp(F.col("log_time")))).where(F.col("ts").isNotNull())
    best = F.min(F.struct(F.col("ts"), F.col("funnel_rank"), F.col("type"), F.col("ip")))
    agg = timed.withWatermark("ts", lateness).groupBy("id", F.window("ts", "5 minutes")).agg(best.alias("_b"))
    return agg.select(
        "id", instant_wall_clock(F.col("window.start")).alias("slot_start"),
        instant_wall_clock(F.col("_b.ts")).alias("log_time"), F.col("_b.type").alias("type"), F.col("_b.ip").alias("ip"),
    )


def stream_dedup(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "stream_dedup")
    records = io.stream_table(spark, root, "behavior_log", BEHAVIOR_SCHEMA, max_files)
    best = earliest_per_slot(records, read_table(spark, root, "type_routes"))
    sink = f"{out}/changes"
    query = (
        best.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda df, batch_id: io.write_change_log(df, batch_id, sink, ["id", "slot_start"]))
        .trigger(availableNow=True).start()
    )
    io.run_to_end(query)
    return io.latest_rows(spark, sink, RESULT_SCHEMA, ["id", "slot_start"]).select("id", "slot_start", "log_time", "type", "ip")
