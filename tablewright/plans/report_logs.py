"""Report-log ingestion: scan, parse, enrich, route, compact, write and count per slot.

Slots are the five-minute partitions (ds, hh, mi) of the raw log files. A job
for one slot takes them as arguments; run without a slot it processes every
slot present, writing each slot's partitions as the per-slot job would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp
from ..operators import logs
from ..session import work_path
from ..sources import partitions as parts
from ..sources.tables import read_table

SLOT = ["ds", "hh", "mi"]
ROUTED_COLUMNS = ["table_name", "log_time", "ip", "type", "ds", "hh", "mi"]


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw report-log lines."""
    return read_table(spark, root, "report_lines")


def type_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "type_routes")


def scan_text_logs(spark: SparkSession, root: str, paths: str | list[str] | None = None) -> DataFrame:
    """Non-blank lines of the listed files (comma-separated text or a list); all files by default.

    A path listed twice is read once.
    """
    lines = report_lines(spark, root)
    if paths is not None:
        wanted = sorted({p.strip() for p in (paths.split(",") if isinstance(paths, str) else paths) if p.strip()})
        lines = lines.where(F.col("file_path").isin(wanted))
    return logs.non_blank(lines).select("file_path", "line_no", "line")


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_report_lines(report_lines(spark, root))


def idea_lookup(spark: SparkSession, root: str) -> DataFrame:
    records = logs.parse_report_lines(report_lines(spark, root))
    lookup = logs.lookup_table(read_table(spark, root, "idea_mapping"))
    return logs.enrich(records, lookup, "idea_id", "target").select("file_path", "line_no", "idea_id", "target")


def route_counters(spark: SparkSession, root: str) -> DataFrame:
    """Parsable lines per slot and type, with the type's table (null for unknown types).

    Lines are counted first; the seven-row route table is joined to the counts.
    """
    p = logs.parsable(report_lines(spark, root))
    counts = p.groupBy(*SLOT, logs.field(3).alias("type")).agg(F.count("*").alias("lines"))
    routes = type_routes(spark, root).select("type", "table_name")
    return counts.join(routes, "type", "left").select(*SLOT, "table_name", "type", "lines")


def routed_rows(lines: DataFrame, routes: DataFrame, slot: tuple[str, str, str] | None = None) -> DataFrame:
    """Routed records of the slot's lines: (table_name, log_time text, ip, type, ds, hh, mi, writers).

    With ``slot`` the slot columns are the job's arguments; otherwise each line's
    file partition.
    """
    if slot is not None:
        ds, hh, mi = slot
        lines = lines.where((F.col("ds") == ds) & (F.col("hh") == hh) & (F.col("mi") == mi))
    p = logs.parsable(lines).select(
        "file_path", "line_no", *SLOT,
        logs.field(1).alias("log_time"), logs.field(2).alias("ip"), logs.field(3).alias("type"),
    )
    if slot is not None:
        p = p.withColumn("ds", F.lit(slot[0])).withColumn("hh", F.lit(slot[1])).withColumn("mi", F.lit(slot[2]))
    return logs.route(p, routes)


def write_routed(routed: DataFrame, table_root: str) -> None:
    """Write routed rows under ``table_name/ds/hh/mi``, replacing only the slots present.

    Rows are clustered on (table, slot, writer) where the writer number is a hash
    of the line's identity modulo the type's ``writer_buckets``: the hot type is
    spread over several writers, each (table, slot) gets at most that many files,
    and a retried task rebuilds exactly the same files. The writers of a slot take
    neighbouring partitions, so no two of them can end up in one.
    """
    salted = routed.withColumn("_writer", logs.writer_salt("writer_buckets", "file_path", "line_no"))
    partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.pmod(F.xxhash64("table_name", *SLOT), F.lit(partitions))
    clustered = salted.repartitionById(partitions, ((first + F.col("_writer")) % partitions).cast("int"))
    clustered = clustered.sortWithinPartitions("table_name", *SLOT)
    (
        clustered.select(*ROUTED_COLUMNS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", *SLOT)
        .parquet(table_root)
    )


def read_routed(spark: SparkSession, table_root: str) -> DataFrame:
    schema = "log_time string, ip string, type string, table_name string, ds string, hh string, mi string"
    return parts.read_partitioned(spark, table_root, schema).select(*ROUTED_COLUMNS)


def log_ingest_job(spark: SparkSession, root: str, ds: str | None = None, hh: str | None = None, mi: str | None = None,
                   mapping_path: str | None = None, out_dir: str | None = None, all_slots: bool = False) -> DataFrame:
    """Ingest one five-minute slot (or every slot with ``all_slots``): parse, route, write, count.

    Fails before reading when a slot argument, the input or the mapping file is
    blank. Writes the routed rows into their tables' slot partitions and the line
    counters per table and type into the slot's own partition, and returns the routed rows
    read back. Other slots in ``out_dir`` stay as they are and are not read.
    """
    mapping_path = mapping_path if mapping_path is not None else root
    if not all_slots:
        parts.check_not_blank(ds=ds, hh=hh, mi=mi)
    parts.check_not_blank(input=root, mapping=mapping_path)
    out = out_dir or work_path(spark, "report_ingest")
    lines = report_lines(spark, root)
    routed = routed_rows(lines, type_routes(spark, root), None if all_slots else (ds, hh, mi))
    write_routed(routed, f"{out}/tables")
    written = read_routed(spark, f"{out}/tables")
    if not all_slots:
        written = written.where((F.col("ds") == ds) & (F.col("hh") == hh) & (F.col("mi") == mi))
    counters = written.groupBy(*SLOT, "table_name", "type").agg(F.count("*").alias("lines"))
    parts.write_dynamic_partitions(counters, f"{out}/counters", SLOT)
    return written


def log_ingest_all_slots(spark: SparkSession, root: str) -> DataFrame:
    """The ingest job over every slot of the raw logs at once."""
    return log_ingest_job(spark, root, all_slots=True)


class LineFaults:
    """A table function: the faults of each line. A partition holds the lines of one file, and so of one slot."""

    TIME = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

    def __init__(self) -> None:
        self.slot: tuple | None = None
        self.start = ""

    def eval(self, row: Row) -> Iterator[tuple]:
        if self.slot != (row.ds, row.hh, row.mi):
            self.slot = row.ds, row.hh, row.mi
            self.start = f"{row.ds} {row.hh}:{row.mi}:00"
        for fault, value in self.faults(row):
            yield row.file_path, row.line_no, fault, value

    def faults(self, row: Row) -> Iterator[tuple]:
        fields = row.line.split("\t")
        if not row.line or row.line.isspace():
            yield "blank", None
        elif len(fields) != logs.FIELD_COUNT:
            yield "fields", row.line
        else:
            if not self.is_time(fields[0]):
                yield "time", fields[0]
            elif fields[0] < self.start:
                yield "late", fields[0]
            if not row.known_type:
                yield "type", fields[2]
            if not row.known_idea:
                yield "idea", fields[4]

    def is_time(self, text: str) -> bool:
        try:
            return bool(self.TIME.fullmatch(text) and datetime.fromisoformat(text))
        except ValueError:
            return False


def log_fault_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every fault of every raw line, written to a quarantine table and read back.

    Faults are ``blank``, ``fields`` (not 20 of them), ``time``, ``late`` (before the file's slot), ``type`` and
    ``idea`` (unknown ones), with the text at fault. A line can have several.
    """
    lines = report_lines(spark, root).select("file_path", "line_no", "line", *SLOT)
    lines = logs.with_fields(lines).withColumn("type", F.get("_f", 2)).withColumn("idea", F.get("_f", 4)).drop("_f")
    types = type_routes(spark, root).select("type", F.lit(True).alias("known_type")).distinct()
    ideas = logs.lookup_table(read_table(spark, root, "idea_mapping")).select(F.col("key").alias("idea"), F.lit(True).alias("known_idea"))
    known = lines.join(types, "type", "left").join(ideas, "idea", "left").drop("type", "idea")
    function = F.udtf(LineFaults, returnType="file_path string, line_no bigint, fault string, value string")
    spark.udtf.register("line_faults", function)
    found = spark.sql("SELECT * FROM line_faults(TABLE(SELECT * FROM {lines}) PARTITION BY file_path)", lines=known)
    out = out_dir or work_path(spark, "log_faults")
    found.write.parquet(out)
    return spark.read.parquet(out)


def slot_alert_job(spark: SparkSession, root: str, before: int = 12, limit: int = 3) -> DataFrame:
    """Slots in which a type has far fewer or far more routed lines than in the ``before`` slots ahead of it.

    A slot stands out when it differs from their mean by more than ``limit`` population deviations. Every
    type is judged in every five-minute slot of the log's span, so files that never came show up as low.
    Lines are counted first; what follows handles one short row for each slot and type.
    """
    slot = parse_timestamp(F.concat(F.concat_ws(" ", "ds", F.concat_ws(":", "hh", "mi")), F.lit(":00")))
    lines = report_lines(spark, root)
    counts = logs.parsable(lines).groupBy(slot.alias("slot_start"), logs.field(3).alias("type")).agg(F.count("*").alias("lines"))
    first, last = lines.agg(F.min(slot), F.max(slot)).first()
    slots = F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("interval 5 minutes"))
    every = type_routes(spark, root).select("type").distinct().select("type", F.explode(slots).alias("slot_start"))
    series = every.join(counts, ["type", "slot_start"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    ahead = Window.partitionBy("type").orderBy("slot_start").rowsBetween(-before, -1)
    # With whole numbers, a difference of exactly the limit is told from one above it:
    # (before * lines - total)^2 > limit^2 * (before * squares - total^2).
    whole = F.col("lines").cast("decimal(18,0)")
    total, squares = F.sum(whole).over(ahead).cast("decimal(18,0)"), F.sum(whole * whole).over(ahead).cast("decimal(34,0)")
    off = (whole * before - total).cast("decimal(18,0)")
    judged = series.select(
        "slot_start", "type", "lines", F.avg("lines").over(ahead).alias("expected"), F.stddev_pop("lines").over(ahead).alias("deviation"),
        F.when(off < 0, "low").otherwise("high").alias("kind"),
        ((F.count("*").over(ahead) == before) & (off * off > (squares * before - total * total) * limit**2)).alias("_alert"),
    )
    return judged.where("_alert").drop("_alert")


def compact_routed_output(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Routed rows of every slot written with per-type writer buckets; the tables read back."""
    out = out_dir or work_path(spark, "routed_compact")
    write_routed(routed_rows(report_lines(spark, root), type_routes(spark, root)), out)
    return read_routed(spark, out)


# Reference SQL (DuckDB dialect) for the report-log jobs.
_PARSED_CTE = """WITH s AS (SELECT *, string_split(line, chr(9)) AS f FROM report_lines),
p AS (SELECT *, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts FROM s WHERE len(f) = 20),
ok AS (SELECT * FROM p WHERE ts IS NOT NULL AND f[1] = strftime(ts, '%Y-%m-%d %H:%M:%S'))"""

SCAN_TEXT_LOGS_SQL = """SELECT file_path, line_no, line FROM report_lines WHERE regexp_matches(line, '[^\\s\\x1c-\\x1f]')"""

PARSE_LOG_LINES_SQL = _PARSED_CTE + """
SELECT file_path, line_no, ts AS log_time, f[2] AS ip, f[3] AS type, f[4] AS request_id, f[5] AS idea_id,
  CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN try_cast(f[12] AS BIGINT) END AS price_micros
FROM ok"""

IDEA_LOOKUP_SQL = _PARSED_CTE + """,
m AS (SELECT string_split(line, chr(9)) AS f, file_path, line_no FROM idea_mapping),
lk AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS target FROM m WHERE len(f) = 2 GROUP BY 1)
SELECT ok.file_path, ok.line_no, ok.f[5] AS idea_id, lk.target FROM ok LEFT JOIN lk ON lk.key = ok.f[5]"""

ROUTE_COUNTERS_SQL = _PARSED_CTE + """
SELECT ds, hh, mi, r.table_name, ok.f[3] AS type, count(*) AS lines
FROM ok LEFT JOIN type_routes r ON r.type = ok.f[3] GROUP BY ALL"""

LOG_INGEST_SQL = _PARSED_CTE + """
SELECT r.table_name, ok.f[1] AS log_time, ok.f[2] AS ip, ok.f[3] AS type, ds, hh, mi
FROM ok JOIN type_routes r ON r.type = ok.f[3]"""

SLOT_ALERT_SQL = _PARSED_CTE + """,
c AS (SELECT strptime(ds || ' ' || hh || ':' || mi, '%Y-%m-%d %H:%M') AS slot_start, f[3] AS type, count(*) AS n FROM ok GROUP BY ALL),
r AS (SELECT min(strptime(ds || ' ' || hh || ':' || mi, '%Y-%m-%d %H:%M')) AS a, max(strptime(ds || ' ' || hh || ':' || mi, '%Y-%m-%d %H:%M')) AS b FROM report_lines),
g AS (SELECT type, unnest(generate_series(a, b, INTERVAL 5 MINUTE)) AS slot_start FROM type_routes, r),
w AS (SELECT slot_start, type, coalesce(n, 0) AS lines, avg(coalesce(n, 0)) OVER p AS expected, stddev_pop(coalesce(n, 0)) OVER p AS deviation, count(*) OVER p AS k,
  sum(coalesce(n, 0)) OVER p AS s, sum(coalesce(n, 0) * coalesce(n, 0)) OVER p AS q
  FROM g LEFT JOIN c USING (type, slot_start) WINDOW p AS (PARTITION BY type ORDER BY slot_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT slot_start, type, lines, expected, deviation, CASE WHEN lines < expected THEN 'low' ELSE 'high' END AS kind
FROM w WHERE k = 12 AND (12 * lines - s) * (12 * lines - s) > 9 * (12 * q - s * s)"""

LOG_FAULT_SQL = """WITH s AS (SELECT *, string_split(line, chr(9)) AS f FROM report_lines),
p AS (SELECT *, NOT regexp_matches(line, '[^\\s\\x1c-\\x1f]') AS blank, len(f) = 20 AS whole, regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS timed FROM s),
ideas AS (SELECT string_split(line, chr(9)) AS f FROM idea_mapping)
SELECT file_path, line_no, 'blank' AS fault, NULL AS value FROM p WHERE blank
UNION ALL SELECT file_path, line_no, 'fields', line FROM p WHERE NOT blank AND NOT whole
UNION ALL SELECT file_path, line_no, 'time', f[1] FROM p WHERE NOT blank AND whole AND NOT timed
UNION ALL SELECT file_path, line_no, 'late', f[1] FROM p WHERE whole AND timed AND f[1] < ds || ' ' || hh || ':' || mi || ':00'
UNION ALL SELECT file_path, line_no, 'type', f[3] FROM p WHERE NOT blank AND whole AND f[3] NOT IN (SELECT type FROM type_routes)
UNION ALL SELECT file_path, line_no, 'idea', f[5] FROM p WHERE NOT blank AND whole AND f[5] NOT IN (SELECT f[1] FROM ideas WHERE len(f) = 2)"""
