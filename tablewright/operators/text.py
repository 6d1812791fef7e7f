"""Tokenising documents, capped vocabularies, token streams and count-based bigram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.strings import split_ws
from .positions import global_positions


def word_occurrences(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per word occurrence: (key, 0-based position, word); words are maximal non-white-space runs."""
    words = docs.select(key, F.posexplode(split_ws(F.col(text))).alias("position", "word"))
    return words.withColumn("position", F.col("position").cast("int"))


def vocabulary(words: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent words (ties by binary word order) with ids 0..size-1.

    Counting is a partial aggregate; choosing the top words is a distributed
    top-n, so only ``size`` rows are ever ordered in one place.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("_c"))
    top = counts.orderBy(F.desc("_c"), F.asc("word")).limit(size)
    return top.withColumn("token_id", (F.row_number().over(Window.orderBy(F.desc("_c"), F.asc("word"))) - 1).cast("int")).drop("_c")


def encode(words: DataFrame, vocab: DataFrame, size: int) -> DataFrame:
    """Attach token ids; words outside the vocabulary get ``size``."""
    return words.join(vocab, "word", "left").withColumn("token_id", F.coalesce(F.col("token_id"), F.lit(size)).cast("int"))


def token_stream(tokens: DataFrame, key: str) -> DataFrame:
    """Global 0-based positions of tokens concatenated in (key, position) order."""
    return global_positions(tokens.select(key, "position", "token_id"), [F.col(key), F.col("position")], "s")


def lm_windows(stream: DataFrame, lanes: int, steps_len: int) -> DataFrame:
    """Language-model windows over a positioned token stream (column ``s``, ``token_id``).

    With L = n div lanes, lane b holds s_(bL)..s_(bL+L-1); steps = (L - 1) div T.
    Input i of a lane is its i-th token and the target the (i+1)-th, paired by a
    join on position, so no lane is gathered into one task.
    """
    n = stream.count()
    L = n // lanes
    steps = (L - 1) // steps_len if L > 0 else 0
    if steps <= 0:
        return stream.sparkSession.createDataFrame([], "step int, lane int, t int, input_id int, target_id int")
    used = steps * steps_len
    s = stream.where(F.col("s") < lanes * L).select(
        F.expr(f"s div {L}").cast("int").alias("lane"), (F.col("s") % L).alias("i"), "token_id"
    )
    inputs = s.where(F.col("i") < used).select("lane", "i", F.col("token_id").alias("input_id"))
    targets = s.where((F.col("i") >= 1) & (F.col("i") <= used)).select("lane", (F.col("i") - 1).alias("i"), F.col("token_id").alias("target_id"))
    pairs = inputs.join(targets, ["lane", "i"])
    return pairs.select(
        F.expr(f"i div {steps_len}").cast("int").alias("step"), "lane", (F.col("i") % steps_len).cast("int").alias("t"),
        "input_id", "target_id",
    )


def pair_counts(docs: DataFrame, text: str, train: Column, vocab: DataFrame, size: int) -> DataFrame:
    """How often each pair of neighbouring token ids (a, b) occurs in ``train`` documents and in the others.

    The vocabulary goes to all tasks: it has at most ``size`` words. Words become ids where they
    are read, so only counts of pairs of numbers are shuffled.
    """
    known = vocab.orderBy("token_id").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((known["word"].combine_chunks(), known["token_id"].to_numpy()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids = shared.value
        for batch in batches:
            lists = batch.column("_w")
            place = pc.fill_null(pc.index_in(lists.flatten(), value_set=words), len(ids)).to_numpy()
            token = np.append(ids, size)[place].astype(np.int64)
            owner = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            side = pc.fill_null(batch.column("_t"), False).to_numpy(zero_copy_only=False)[owner]
            pair = ((side * (size + 1) + token)[:-1] * (size + 1) + token[1:])[owner[1:] == owner[:-1]]
            pair, n = np.unique(pair, return_counts=True)
            first, b = np.divmod(pair, size + 1)
            train, a = np.divmod(first, size + 1)
            yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in (a, b)), pa.array(n * train), pa.array(n * (1 - train))], ["a", "b", "train", "test"])

    pairs = docs.select(train.alias("_t"), split_ws(F.col(text)).alias("_w")).mapInArrow(count, "a int, b int, train long, test long")
    return pairs.groupBy("a", "b").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))


def bigram_perplexity(counts: DataFrame, vocab_ids: int) -> DataFrame:
    """exp(mean -ln p(b | a)) over test pairs, p = (c(a, b) + 1) / (c(a) + vocab_ids) from the training counts."""
    first = counts.groupBy("a").agg(F.sum("train").alias("_ca"))
    p = (F.col("train") + 1).cast("double") / (F.col("_ca") + vocab_ids).cast("double")
    agg = counts.where("test > 0").join(first, "a").agg(F.sum("test").alias("test_pairs"), F.sum(F.col("test") * -F.log(p)).alias("_nll"))
    return agg.select(
        F.coalesce(F.col("test_pairs"), F.lit(0)).cast("bigint").alias("test_pairs"),
        F.when(F.col("test_pairs") > 0, F.exp(F.col("_nll") / F.col("test_pairs"))).alias("perplexity"),
    )
