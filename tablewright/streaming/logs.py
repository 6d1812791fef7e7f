"""Streaming report-log routing and five-minute slot counts (event time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import instant_wall_clock, slot_parts, wall_clock_instant
from ..operators import logs
from ..session import work_path
from ..sources.tables import read_table
from . import io

LINES_SCHEMA = "file_path string, line_no bigint, line string, ds string, hh string, mi string"
ROUTED = ["table_name", "log_time", "ip", "type", "ds", "hh", "mi"]


def routed_by_event_time(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed records whose slot (ds, hh, mi) comes from their own log time, not their file."""
    p = logs.parsable(lines)
    rec = p.select(
        F.col("_ts").alias("ts"), logs.field(1).alias("log_time"), logs.field(2).alias("ip"), logs.field(3).alias("type")
    )
    routed = rec.join(routes.select("type", "table_name"), "type")
    ds, hh, mi = slot_parts(F.col("ts"))
    return routed.withColumn("ds", ds).withColumn("hh", hh).withColumn("mi", mi)


def start_route_logs(spark: SparkSession, lines: DataFrame, routes: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append routed rows into ``sink`` partitioned by (table_name, ds, hh, mi).

    The file sink commits each batch through its own log, so a restarted or
    retried batch is written exactly once.
    """
    out = routed_by_event_time(lines, routes).select(*ROUTED).repartition("table_name", "ds", "hh", "mi")  # a file per slot and batch
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("table_name", "ds", "hh", "mi")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def stream_route_logs(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Route every new report-log line to its type's table under its event-time slot; returns the tables read back."""
    out = out_dir or work_path(spark, "stream_route")
    lines = io.stream_table(spark, root, "report_lines", LINES_SCHEMA, max_files)
    io.run_to_end(start_route_logs(spark, lines, read_table(spark, root, "type_routes"), f"{out}/tables", f"{out}/checkpoint"))
    schema = "log_time string, ip string, type string, table_name string, ds string, hh string, mi string"
    return spark.read.schema(schema).parquet(f"{out}/tables").select(*ROUTED)


COUNTS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, type string, lines bigint"


def slot_counts(lines: DataFrame, routes: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Routed lines per type and five-minute event-time window; lines up to ``lateness`` late still count."""
    routed = routed_by_event_time(lines, routes).withColumn("ts", wall_clock_instant(F.col("ts")))
    counts = routed.withWatermark("ts", lateness).groupBy(F.window("ts", "5 minutes"), "type").agg(F.count("*").alias("lines"))
    return counts.select(
        instant_wall_clock(F.col("window.start")).alias("window_start"),
        instant_wall_clock(F.col("window.end")).alias("window_end"), "type", "lines",
    )


def stream_slot_counts(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Five-minute counts per type as lines stream in; each batch's updated counts go to a change log."""
    out = out_dir or work_path(spark, "stream_slot_counts")
    lines = io.stream_table(spark, root, "report_lines", LINES_SCHEMA, max_files)
    counts = slot_counts(lines, read_table(spark, root, "type_routes"))
    sink = f"{out}/changes"
    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda df, batch_id: io.write_change_log(df, batch_id, sink, ["window_start", "type"]))
        .trigger(availableNow=True).start()
    )
    io.run_to_end(query)
    return io.latest_rows(spark, sink, COUNTS_SCHEMA, ["window_start", "type"]).select(
        "window_start", "window_end", "type", "lines"
    )
