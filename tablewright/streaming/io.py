"""Stream sources and sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sets import latest_per_key


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of table ``name`` under ``root`` as a stream.

    ``<root>/<name>.parquet`` may be a folder of files (each new file is new
    input) or a single file among other tables' files.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


COMPACT_EVERY = 16


def write_change_log(batch: DataFrame, batch_id: int, path: str, keys: list[str], compact_every: int = COMPACT_EVERY) -> None:
    """Write one micro-batch of changed rows, and every so often the current rows as a new base.

    Readers need the last base and the changes after it, so neither reading nor the log's
    live part grows with the number of batches, and no batch rewrites the whole table but each
    ``compact_every``-th. A replayed batch overwrites its own folder, so retries never duplicate
    rows and a later batch never erases an earlier one.
    """
    _write_part(batch, batch_id, path, base=False)
    if (batch_id + 1) % compact_every == 0:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
        _write_part(latest_rows(batch.sparkSession, path, schema, keys, until=batch_id), batch_id, path, base=True)


def _write_part(rows: DataFrame, batch_id: int, path: str, base: bool) -> None:
    rows.withColumn("base", F.lit(base)).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("base", "batch_id").parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, keys: list[str], until: int | None = None) -> DataFrame:
    """The current row of every key: its newest version in the last base and the changes after it.

    With ``until``, the rows as they were after that batch.
    """
    log = spark.read.schema(schema + ", base boolean, batch_id bigint").option("basePath", path).parquet(path)
    if until is not None:
        log = log.where(F.col("batch_id") < until).unionByName(log.where((F.col("batch_id") == until) & ~F.col("base")))
    start = log.where("base").agg(F.max("batch_id")).first()[0]
    live = log.where(~F.col("base")) if start is None else log.where((F.col("base") & (F.col("batch_id") == start)) | (~F.col("base") & (F.col("batch_id") > start)))
    fields = [c for c in live.columns if c not in keys and c not in ("base", "batch_id")]
    return latest_per_key(live, keys, ["batch_id"], fields).drop("_rows")


STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which processors with their own state need."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKS)
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
