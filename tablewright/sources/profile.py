"""Schema and non-null profile of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, short type name, non-null count and table rows.

    The type names come from the schema; the counts from a single aggregate.
    """
    fields = df.schema.fields
    counts = df.agg(F.count("*").alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows), F.col("_rows").alias("rows")).select(
        F.col("position").cast("int"), "name", "data_type", F.col("non_null").cast("bigint"), F.col("rows").cast("bigint")
    )
