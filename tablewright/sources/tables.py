"""Loading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(root, name))


def scan_tagged(inputs: list[tuple[DataFrame, object, str]], tag_col: str = "source") -> DataFrame:
    """Several inputs, each with its own filter (a Column, SQL text or None) and a tag, unioned by name."""
    from pyspark.sql import functions as F

    parts = []
    for df, cond, tag in inputs:
        part = df.where(cond) if cond is not None else df
        parts.append(part.withColumn(tag_col, F.lit(tag)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save a typed table under a new path and load it back (Parquet keeps names, types and nesting)."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def date_range(spark: SparkSession, start: str, end: str, step: str = "1 day", name: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    from pyspark.sql import functions as F

    return spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr(f"interval {step}"))).alias(name))
