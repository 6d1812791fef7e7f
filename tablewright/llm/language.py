"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and codewords differ in many bits. One binary classifier
per bit tells, from the n-grams of a text, which of two sets of languages it belongs to. Decoding
adds up what each codeword would lose against all classifiers, weighted by how well each bit did in
training, and takes the codeword with the least. A few wrong bits don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt

BUCKETS = 1 << 16
UNKNOWN = "und"
#: Bytes that carry no language (ASCII but letters) all read as a space.
FOLD = np.where(bt.byte_table(bytes([*range(97, 123), *range(128, 256)])), np.arange(256), 32).astype(np.uint8)[bt.LOWER]


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the four-byte n-gram at each position; beyond the end of its text it reads spaces."""
    folded = np.concatenate([FOLD[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    n = len(data)
    gram = folded[:n].copy()
    for k in (1, 2, 3):
        ahead = folded[k : n + k].copy()
        last = (offsets[1:, None] - np.arange(1, k + 1)).ravel()  # from here, k bytes on is another text
        ahead[last[last >= 0]] = 32
        gram |= ahead << np.uint32(8 * k)
    return (gram * np.uint32(2654435761)) >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all splits for few languages, well-separated random ones for many."""
    if n <= 5:
        splits = [[1, *[1 if k >> i & 1 else -1 for i in range(n - 1)]] for k in range(2 ** max(n - 1, 0) - 1)]
        return np.array(splits, np.float32).reshape(len(splits), n).T
    rng = np.random.default_rng(7)
    length = int(np.ceil(10 * np.log2(n)))
    tries = (rng.choice(np.array([-1, 1], np.float32), (n, length)) for _ in range(50))
    return max(tries, key=lambda m: -np.max(m @ m.T - 2 * length * np.eye(n)))


@dataclass
class LanguageCodes:
    """``weights``: log-odds of each bucket for each bit; ``scale`` and ``trust``: size of margins, and weight of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The mean log-odds of each text's n-grams, for each bit."""
        total = np.zeros((len(offsets) - 1, self.code.shape[1]), np.float64)
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            buckets = gram_buckets(data, offsets)
            for bit in range(self.code.shape[1]):
                total[full, bit] = np.add.reduceat(self.weights[bit][buckets], offsets[full], dtype=np.float64)
        return total / np.maximum(np.diff(offsets), 1)[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the nearest codeword, its share against the others, and whether a second one is about as near."""
        loss = np.logaddexp(0, -2 * (margins / self.scale)[:, None, :] * self.code[None]) @ self.trust
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        best = loss.argmin(axis=1)
        top = share[np.arange(len(share)), best]
        return best, top, top < 0.6


def learn_languages(examples: DataFrame, per_language: int = 2000) -> LanguageCodes:
    """Fit the classifiers to rows (text, lang), to about ``per_language`` different texts of each language.

    The texts are chosen by a hash of the text, so the model is the same for any partitioning. A
    text with many copies counts once.
    Rows without a language or text teach nothing.
    """
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = {row.lang: row.texts for row in examples.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((0, BUCKETS)), np.ones(0), np.ones(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    sample = examples.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000).distinct()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in bt.slices(batches):
            data, offsets = bt.flat(batch.column("text"))
            row = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            np.add.at(total.reshape(-1), np.repeat(row, np.diff(offsets)) * BUCKETS + gram_buckets(data, offsets), 1)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[lang, bucket])], ["lang", "bucket", "n"])

    found = sample.mapInArrow(grams, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((len(languages), BUCKETS))
    seen[found.lang.to_numpy(int), found.bucket.to_numpy(int)] = found.n
    chance = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    sides = [((code == side).T @ chance) / np.maximum((code == side).sum(axis=0), 1)[:, None] for side in (1, -1)]
    model = LanguageCodes(languages, code, np.log(sides[0] / sides[1]).astype(np.float32), np.ones(code.shape[1]), np.ones(code.shape[1]))

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.slices(batches):
            margins = model.margins(*bt.flat(batch.column("text")))
            truth = code[[languages.index(x) for x in batch.column("lang").to_pylist()]]
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(code.shape[1], dtype=np.int32), len(margins))), pa.array(np.abs(margins).ravel()), pa.array((margins * truth > 0).ravel().astype(np.float64))], ["bit", "size", "right"])

    for row in sample.mapInArrow(trial, "bit int, size double, right double").groupBy("bit").agg(F.avg("size").alias("size"), F.avg("right").alias("right")).collect():
        model.scale[row.bit], model.trust[row.bit] = max(row.size, 1e-6), max(2 * row.right - 1, 0.01)
    return model


def identify(docs: DataFrame, model: LanguageCodes, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in bt.slices(batches):
            known = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            best, score, close = np.full(len(known), len(names) - 1), np.zeros(len(known)), np.zeros(len(known), bool)
            if model.languages:
                found = model.decode(model.margins(*bt.flat(batch.column("text"))))
                best, score, close = (np.where(known, x, rest) for x, rest in zip(found, (best, score, close)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(close)], ["id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)
