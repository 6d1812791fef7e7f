"""Partitioned tables: range scans, static and dynamic partition overwrites.

Partition values are kept as text: reads declare the schema so that a day
folder such as ``dt=2024-03-05`` is never inferred as a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def check_day_range(from_dt: str | None, to_dt: str | None) -> None:
    """Reject blank or reversed day arguments before anything is read."""
    if not from_dt or not from_dt.strip() or not to_dt or not to_dt.strip():
        raise ValueError("day range arguments must not be blank")
    if from_dt > to_dt:
        raise ValueError(f"reversed day range: {from_dt} > {to_dt}")


def check_not_blank(**args: str | None) -> None:
    for name, value in args.items():
        if value is None or not str(value).strip():
            raise ValueError(f"argument {name} must not be blank")


def scan_range(df: DataFrame, part_col: str, from_value: str, to_value: str) -> DataFrame:
    """Rows with ``from_value <= part_col <= to_value`` compared as text.

    On a partitioned table this is a partition filter and prunes folders; on a
    plain file it is pushed to the Parquet reader.
    """
    return df.where((F.col(part_col) >= F.lit(from_value)) & (F.col(part_col) <= F.lit(to_value)))


def write_static_partition(df: DataFrame, table_path: str, spec: dict[str, str]) -> None:
    """Replace exactly one partition (``spec``) of a path-based table with ``df``.

    The partition columns are dropped from the rows and encoded in the folder, so
    an empty input still leaves an empty partition behind.
    """
    folder = table_path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in spec.items())
    df.drop(*spec.keys()).write.mode("overwrite").parquet(folder)


def write_dynamic_partitions(df: DataFrame, table_path: str, part_cols: list[str], cluster: bool = True) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they were.

    With ``cluster`` the rows are first rebalanced on the partition columns, so
    each partition folder is written by few tasks (about one file per folder)
    while adaptive execution still splits an oversized partition into several
    files instead of one huge task.
    """
    if cluster:
        df = df.hint("rebalance", *part_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*part_cols)
        .parquet(table_path)
    )


def read_partitioned(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame:
    """Read a path-based partitioned table with a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
