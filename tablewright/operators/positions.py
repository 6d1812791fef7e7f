"""Distributed global row positions (0-based rank in a total order).

An unpartitioned window would pull every row into one task. Instead the rows are
range-partitioned on the order, numbered inside each partition, and shifted by
the running row counts of the partitions before them. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path


def global_positions(df: DataFrame, order: list[str | Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (add a unique tie-break) for the result to be
    reproducible. The sorted rows are written once to the shared work folder so
    that the counting pass and the numbering pass see identical partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    )
    path = work_path(spark, "positions")
    sorted_df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    counts = sorted(stored.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["_pid"], running))
        running += row["count"]
    if not offsets:
        return stored.drop("_pid", "_local").withColumn(name, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    return (
        stored.join(F.broadcast(offset_df), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
