"""Vectors of documents as means of their words' vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.strings import split_ws
from ..session import work_path
from .positions import global_positions

#: Documents whose words a task looks up together.
ROWS = 500


def number_words(docs: DataFrame, text: str) -> DataFrame:
    """Every different word with its ``number``: 0 for the most frequent one, ties in binary order."""
    words = docs.select(F.explode(split_ws(F.col(text))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return global_positions(words, [F.desc("n"), "word"], "number").select("word", "number")


def mean_vectors(docs: DataFrame, words: DataFrame, key: str, text: str, block: int = 250_000) -> DataFrame:
    """``key``, ``words`` and ``vector`` of each row of ``docs`` with a known word.

    The table ``words`` has a ``word``, its ``number`` in order of frequency and its ``vector``, all of one length.
    ``words`` counts occurrences that have a vector, and ``vector`` is the mean over them.

    Neither texts nor vectors are shuffled. Vectors go to all tasks in blocks of at most ``block`` words, the
    frequent ones first, and each block takes a pass over the words of the documents.
    """
    spark = docs.sparkSession
    size, last = words.agg(F.max(F.size("vector")), F.max("number")).first()
    kind = docs.schema[key].dataType.simpleString()
    path = work_path(spark, "document_words")
    docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), split_ws(F.col(text)).alias("_words")).where(F.size("_words") > 0).write.parquet(path)
    stored = spark.read.parquet(path)

    def add_up(part: DataFrame) -> DataFrame:
        table = part.select("word", "vector").toArrow()
        known = pc.unique(table["word"])
        if len(known) != table.num_rows:
            raise ValueError("a word has more than one vector")
        vectors = pc.list_flatten(table["vector"]).to_numpy().astype(float).reshape(-1, size)
        shared = spark.sparkContext.broadcast((table["word"].combine_chunks(), vectors))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, vectors = shared.value
            for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
                lists = batch.column("_words")
                place = pc.index_in(lists.flatten(), value_set=names)
                owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())[place.is_valid().to_numpy(zero_copy_only=False)]
                place = place.drop_null().to_numpy()
                if not len(place):
                    continue
                found, starts, counts = np.unique(owner, return_index=True, return_counts=True)
                # One row of running sums at a time would be slow, and all vectors at once large: a few thousand words together.
                sums = np.concatenate([np.add.reduceat(vectors[place[a:b]], starts[i:j] - a) for i, j, a, b in _pieces(starts, counts)])
                total = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), size).cast(pa.list_(pa.float64()))
                rows = pa.array(found)
                yield pa.RecordBatch.from_arrays([batch.column("_row").take(rows), batch.column("_key").take(rows), pa.array(counts), total], ["_row", "_key", "words", "total"])

        return stored.mapInArrow(run, f"_row long, _key {kind}, words long, total array<double>")

    if last is None:
        return spark.createDataFrame([], f"`{key}` {kind}, words bigint, vector array<double>")
    sums = None
    for first in range(0, last + 1, block):
        part = add_up(words.where(F.col("number").between(first, first + block - 1)))
        sums = part if sums is None else sums.union(part)
    if last >= block:
        totals = F.array(*[F.sum(F.get("total", i)) for i in range(size)])
        sums = sums.groupBy("_row").agg(F.first("_key").alias("_key"), F.sum("words").alias("words"), totals.alias("total"))
    return sums.select(F.col("_key").alias(key), "words", F.transform("total", lambda x: x / F.col("words")).alias("vector"))


def _pieces(starts: np.ndarray, counts: np.ndarray, most: int = 50_000) -> Iterator[tuple[int, int, int, int]]:
    """Neighbouring runs put together up to about ``most`` values: first and last run, first and last value."""
    ends = starts + counts
    cuts = [0, *(np.flatnonzero(np.diff(starts // most)) + 1).tolist(), len(starts)]
    for i, j in zip(cuts, cuts[1:]):
        yield i, j, int(starts[i]), int(ends[j - 1])
