"""Merging the small files of a partitioned table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_, or_

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import unsorted_writes
from .partitions import read_partitioned

MOST_WRITERS = 200  # up to so many, a shuffle writes rows straight to disk and holds none in memory


def packed(sizes: list[int], target: int) -> list[int]:
    """A bin for each size, largest first into the first bin with room. A size above ``target`` has its own."""
    loads: list[int] = []
    bins = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        chosen = next((k for k, load in enumerate(loads) if load + sizes[i] <= target), len(loads))
        if chosen == len(loads):
            loads.append(0)
        loads[chosen] += sizes[i]
        bins[i] = chosen
    return bins


def _files(table: DataFrame, by: list[str]) -> DataFrame:
    """Each file that has rows, with its partition and size. Only file footers are read."""
    return table.groupBy(*by, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size")).agg(F.count(F.lit(1)).alias("_rows"))


def _bins(files: DataFrame, by: list[str], target: int) -> DataFrame:
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_path")
        part["_bin"] = packed(part["_size"].tolist(), target)
        return part

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return files.groupBy(*by).applyInPandas(pack, f"{fields}, _bin int")


def _rounds(gains: list[Row]) -> Iterator[list[Row]]:
    """Partitions to merge in one go: with up to ``MOST_WRITERS`` merged files, or a single partition."""
    chosen: list[Row] = []
    for r in gains:
        if chosen and sum(c.bins for c in chosen) + r.bins > MOST_WRITERS:
            yield chosen
            chosen = []
        chosen.append(r)
    if chosen:
        yield chosen


def _merge(table: DataFrame, path: str, by: list[str], target: int, gains: list[Row]) -> None:
    """Put merged files in place of those of the partitions ``gains``. Each task writes one file as its rows come in."""
    writers, first = [], 0
    for r in gains:
        here = reduce(and_, (F.col(c).eqNullSafe(F.lit(r[c])) for c in by))
        writers.append((here, F.when(here, F.col("_bin") + first)))
        first += r.bins
    part = table.where(reduce(or_, (here for here, _ in writers)))
    plan = _bins(_files(part, by), by, target).select("_path", F.coalesce(*(writer for _, writer in writers)).alias("_writer"))
    # The paths of the files to merge are few beside the listing of the table, which Spark's driver holds anyway.
    rows = part.withColumn("_path", F.col("_metadata.file_path")).join(F.broadcast(plan), "_path").drop("_path")
    rows = rows.repartitionById(first, F.col("_writer")).drop("_writer")
    with unsorted_writes(table.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def merge_small_files(spark: SparkSession, path: str, schema: str | StructType, by: list[str], target: int = 128 << 20) -> DataFrame:
    """Merge the Parquet files within each partition of the table at ``path`` into files of up to ``target`` bytes.

    Returns one row per partition: ``by``, ``files_before``, ``files_after``, ``rows`` and ``rewritten``. Only
    partitions that end with fewer files are written again; the files of the others stay. Merged files are
    complete before Spark puts them in place of a partition's old ones, so a failed task changes nothing.
    Files without rows are not counted. Nothing else may write to the table meanwhile.
    """
    def state(name: str) -> dict[tuple, tuple]:
        found = _files(read_partitioned(spark, path, schema), by).groupBy(*by).agg(F.count(F.lit(1)).alias(name), F.sum("_rows").alias("rows"))
        return {tuple(r[:-2]): (r[-2], r[-1]) for r in found.collect()}

    before, rewritten = state("files_before"), set()
    while True:  # merged files can be smaller than their parts were, which may leave room for a further merge
        table = read_partitioned(spark, path, schema)
        plan = _bins(_files(table, by), by, target)
        gains = plan.groupBy(*by).agg(F.count(F.lit(1)).alias("files"), (F.max("_bin") + 1).alias("bins")).where("bins < files").collect()
        if not gains:
            break
        rewritten |= {tuple(r[: len(by)]) for r in gains}
        for chosen in _rounds(gains):
            _merge(table, path, by, target, chosen)
    after = state("files_after")
    report = [(*key, n, *after[key], key in rewritten) for key, (n, _) in before.items()]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read_partitioned(spark, path, schema).select(*by).schema)
    return spark.createDataFrame(report, f"{kinds}, files_before int, files_after int, rows bigint, rewritten boolean")
