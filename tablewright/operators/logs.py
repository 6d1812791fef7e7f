"""Report-log lines: splitting, parsing, routing by type and lookup enrichment.

A good line has 20 tab-separated fields; field 1 is ``yyyy-MM-dd HH:mm:ss``,
field 2 the client address and field 3 the report type. Everything is done
with built-in expressions, so parsing stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp
from ..functions.strings import is_blank

FIELD_COUNT = 20


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_f``: the line split on TAB (trailing empty fields kept)."""
    return lines.withColumn("_f", F.split(F.col(line_col), "\t", -1))


def field(i: int):
    """1-based field ``i`` of ``_f``."""
    return F.col("_f")[i - 1]


def parsable(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with exactly 20 fields whose field 1 is a valid time; adds ``_f`` and ``_ts``."""
    split = with_fields(lines, line_col)
    good = split.where(F.size("_f") == FIELD_COUNT).withColumn("_ts", parse_timestamp(field(1)))
    return good.where(F.col("_ts").isNotNull())


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Typed records of parsable lines; other lines yield no row."""
    p = parsable(lines)
    price = field(12)
    return p.select(
        "file_path", "line_no",
        F.col("_ts").alias("log_time"),
        field(2).alias("ip"),
        field(3).alias("type"),
        field(4).alias("request_id"),
        field(5).alias("idea_id"),
        F.when(price.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(_f[11] as bigint)")).alias("price_micros"),
    )


def non_blank(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with at least one non-white-space character."""
    return lines.where(~is_blank(F.col(line_col)))


def route(parsed: DataFrame, routes: DataFrame, type_col: str = "type") -> DataFrame:
    """Attach each record's target table; records of unknown types are dropped (exact match)."""
    return parsed.join(routes.select("type", "table_name", "writer_buckets", "funnel_rank"), type_col)


def lookup_table(mapping_lines: DataFrame) -> DataFrame:
    """Key to value from two-field TSV lines; the line with the greatest (file, line number) wins."""
    two = with_fields(mapping_lines).where(F.size("_f") == 2)
    return two.groupBy(field(1).alias("key")).agg(
        F.max_by(field(2), F.struct("file_path", "line_no")).alias("value")
    )


def enrich(records: DataFrame, lookup: DataFrame, key_col: str, value_name: str) -> DataFrame:
    """Left join to the lookup; records without a value keep a null.

    The planner broadcasts the lookup when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    lk = lookup.select(F.col("key").alias(key_col), F.col("value").alias(value_name))
    return records.join(lk, key_col, "left")


def writer_salt(writer_buckets: str, *key_cols: str):
    """A writer number in [0, buckets) from a hash of the row's identity: the same on every retry."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.col(writer_buckets).cast("bigint"))
