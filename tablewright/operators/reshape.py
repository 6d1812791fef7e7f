"""Reshaping: wide to long, long to wide, patching one table from another, flattening arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, ids: list[str], values: list[str], name: str, value: str, dropna: bool = True) -> DataFrame:
    """Wide to long: one row per (ids, column) with the column's value; null cells dropped unless ``dropna=False``."""
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in values])
    long = cast.unpivot(ids, values, name, value)
    return long.where(F.col(value).isNotNull()) if dropna else long


def pivot_unique(df: DataFrame, ids: list[str], name: str, value: str, names: list[str]) -> DataFrame:
    """Long to wide with explicit column values; raises when a cell has more than one row.

    One grouped aggregate computes each cell and its row count; a count above one
    turns into ``raise_error`` at execution, so nothing is silently chosen.
    """
    aggs = []
    for n in names:
        hit = F.col(name) == n
        aggs += [F.max(F.when(hit, F.col(value))).alias(n), F.count(F.when(hit, 1)).alias(f"_{n}_n")]
    grouped = df.groupBy(*ids).agg(*aggs)
    dup = None
    for n in names:
        cond = F.col(f"_{n}_n") > 1
        dup = cond if dup is None else dup | cond
    checked = grouped.withColumn(
        "_check", F.when(dup, F.raise_error(F.lit("pivot_unique: a cell has more than one value")))
    )
    return checked.where(F.col("_check").isNull()).select(*ids, *names)


def combine_first(primary: DataFrame, secondary: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Full outer join on ``keys``; each column takes the primary value when non-null, else the secondary."""
    p = primary.select(*keys, *[F.col(c).alias("_p_" + c) for c in cols])
    s = secondary.select(*keys, *[F.col(c).alias("_s_" + c) for c in cols])
    joined = p.join(s, keys, "full")
    return joined.select(*keys, *[F.coalesce("_p_" + c, "_s_" + c).alias(c) for c in cols])


def flatten_array(df: DataFrame, ids: list[str], array_col: str, position: str | None = None) -> DataFrame:
    """One row per element of an array of structs, carrying ``ids``; empty or null arrays give no row."""
    if position:
        exploded = df.select(*ids, F.posexplode(array_col).alias(position, "_e"))
        return exploded.select(*ids, F.col(position).cast("int").alias(position), "_e.*")
    return df.select(*ids, F.explode(array_col).alias("_e")).select(*ids, "_e.*")


def transpose(df: DataFrame, key: str) -> DataFrame:
    """Rows and columns swapped: (column, key, value), so that each former column can be read as a row.

    The cells stay in long form, which holds a table of any length.
    """
    cols = [c for c in df.columns if c != key]
    return stack_columns(df, [key], cols, "column", "value", dropna=False).select("column", key, "value")
