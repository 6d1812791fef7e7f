"""A factorisation machine that scores the quality of documents.

Its inputs are the distinct hashed words of a text, structure statistics such as the share of
repeated lines, and numeric columns. Each input has a weight and a short vector, and each
pair of inputs interacts by the product of its two vectors. The sum over all pairs is half of
(the squared sum of the vectors less the sum of their squares), so a text is scored in time linear
in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt
from .quality_rules import LETTERS, UPPER, Texts

WORD_BUCKETS = 1 << 14
STRUCTURE = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "letters", "capitals", "short_of_ten")


@dataclass
class Inputs:
    """Sparse rows: input ``column`` has ``value`` in the row that ``lead`` (n + 1 values) assigns it to."""

    lead: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Inputs:
        n = np.diff(self.lead)[rows]
        lead = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(lead[-1]) - np.repeat(lead[:-1] - self.lead[rows], n)
        return Inputs(lead, self.column[at], self.value[at])


def inputs(texts: pa.Array, numbers: np.ndarray) -> Inputs:
    """The inputs of each text; ``numbers`` has a row of further values for each."""
    data, offsets = bt.flat(texts)
    found = Texts(data, offsets)
    n_texts, counts = len(texts), found.counts
    words, size = np.maximum(counts["n_words"], 1), np.maximum(np.diff(offsets), 1)
    lines = bt.counts_between(data == 10, offsets) + 1
    structure = np.column_stack([
        np.log1p(counts["n_words"]) / 10, np.minimum(counts["word_chars"] / words, 20) / 10, np.minimum(counts["n_symbols"] / words, 2), counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words, bt.counts_between(LETTERS[data], offsets) / size, bt.counts_between(UPPER[data], offsets) / size, counts["n_words"] < 10, numbers, np.ones(n_texts),
    ])
    owner = bt.owners(found.starts, offsets)
    keys = np.unique(owner * WORD_BUCKETS + (found.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    owner, column = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    distinct = np.bincount(owner, minlength=n_texts)
    rows = np.concatenate([owner, np.repeat(np.arange(n_texts), structure.shape[1])])
    order = np.argsort(rows, kind="stable")
    column = np.concatenate([column, np.tile(np.arange(structure.shape[1]) + WORD_BUCKETS, n_texts)])
    value = np.concatenate([1 / np.sqrt(distinct[owner]), structure.ravel()])
    lead = np.concatenate([[0], np.cumsum(distinct + structure.shape[1])])
    return Inputs(lead, column[order], value[order].astype(np.float32))


@dataclass
class FactorisationMachine:
    """``table`` has a row for each input: its weight, then its vector."""

    table: np.ndarray

    def _sums(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.table[x.column] * x.value[:, None]
        sums = np.add.reduceat(rows, x.lead[:-1], axis=0)
        squares = np.add.reduceat(rows[:, 1:] ** 2, x.lead[:-1], axis=0)
        return rows, sums, sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)

    def score(self, x: Inputs) -> np.ndarray:
        """The chance of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2].astype(np.float64), -30, 30)))

    @classmethod
    def fit(cls, x: Inputs, labels: np.ndarray, n_inputs: int, factors: int = 8, epochs: int = 6, batch: int = 64, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
        """Logistic loss, minimised by gradient steps that shrink for inputs already moved a lot (AdaGrad)."""
        rng = np.random.default_rng(11)
        table = np.column_stack([np.zeros(n_inputs), rng.normal(0, 0.05, (n_inputs, factors))]).astype(np.float32)
        machine, moved = cls(table), np.full(table.shape, 1e-6, np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                part = x.take(rows)
                terms, sums, raw = machine._sums(part)
                error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]
                each = np.repeat(np.arange(len(rows)), np.diff(part.lead))
                slope = np.column_stack([np.ones(len(each)), sums[each, 1:] - terms[:, 1:]]) * (part.value * error[each])[:, None]
                touched, place = np.unique(part.column, return_inverse=True)
                step = np.zeros((len(touched), table.shape[1]), np.float32)
                np.add.at(step, place, slope)
                step = step / len(rows) + decay * table[touched]
                moved[touched] += step**2
                table[touched] -= rate * step / np.sqrt(moved[touched])
        return machine


def _numbers(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    values = [np.log1p(np.maximum(np.nan_to_num(batch.column(c).to_numpy(zero_copy_only=False).astype(float)), 0)) / 20 for c in columns]
    return np.column_stack(values) if values else np.zeros((batch.num_rows, 0))


def _narrow(docs: DataFrame, numbers: tuple[str, ...], *more: F.Column) -> DataFrame:
    return docs.select("text", *[F.col(c).cast("double").alias(f"number_{i}") for i, c in enumerate(numbers)], *more)


def learn_quality(docs: DataFrame, label: str, numbers: tuple[str, ...] = (), most: int = 4000, labels: DataFrame | None = None, id_col: str = "doc_id") -> FactorisationMachine:
    """Fit a machine to rows with ``text``, a 0/1 ``label`` and the numeric columns ``numbers``.

    The label is a column of ``docs``, or of the table ``labels``, which shares ``id_col`` with it;
    then only ids and text hashes meet the labels, and texts are fetched for the sample alone.
    At most about ``most`` texts are used, chosen by their hash, and read by one task. A
    text with many copies counts once for each label. Rows without a label teach nothing; without
    any row, every score is 0.5.
    """
    hashed = F.xxhash64("text").alias("turn")
    if labels is None:
        known = docs.select(hashed, F.col(label).alias("label"))
    else:
        known = docs.select(F.col(id_col).alias("id"), hashed).join(labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")), "id")
    texts = known.where("label is not null").groupBy("turn", "label")
    share = min(1.0, most / max(texts.count().count(), 1))
    sampled = F.pmod("turn", F.lit(1_000_000)) < share * 1_000_000
    if labels is None:
        rows = _narrow(docs, numbers, F.col(label).cast("double").alias("label"), hashed).where(sampled & F.col("label").isNotNull())
    else:
        chosen = texts.agg(F.min("id").alias("id")).where(sampled).select("id", "turn", F.col("label").cast("double"))
        rows = _narrow(docs, numbers, F.col(id_col).alias("id"), hashed).join(F.broadcast(chosen), ["id", "turn"]).drop("id")  # about ``most`` ids
    rows = rows.dropDuplicates(["turn", "label"])
    columns = [f"number_{i}" for i in range(len(numbers))]
    n_inputs = WORD_BUCKETS + len(STRUCTURE) + len(numbers) + 1

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels = [], []
        for batch in bt.slices(batches):
            parts.append(inputs(batch.column("text"), _numbers(batch, columns)))
            labels.append(batch.column("label").to_numpy(zero_copy_only=False))
        if parts:
            lead = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.lead) for p in parts]))])
            x = Inputs(lead, np.concatenate([p.column for p in parts]), np.concatenate([p.value for p in parts]))
            table = FactorisationMachine.fit(x, np.concatenate(labels), n_inputs).table
            yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], ["table"])

    fitted = rows.repartition(1).sortWithinPartitions("turn", "label").drop("turn").mapInArrow(train, "table binary").collect()
    table = np.frombuffer(fitted[0].table, np.float32).reshape(n_inputs, -1) if fitted else np.zeros((n_inputs, 2), np.float32)
    return FactorisationMachine(table)


def score_quality(docs: DataFrame, machine: FactorisationMachine, numbers: tuple[str, ...] = (), id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the chance of label 1.

    A null text is scored like an empty one, by its structure alone; a null number counts as 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    columns = [f"number_{i}" for i in range(len(numbers))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.slices(batches):
            score = shared.value.score(inputs(batch.column("text"), _numbers(batch, columns)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _narrow(docs, numbers, F.col(id_col).alias("id")).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
