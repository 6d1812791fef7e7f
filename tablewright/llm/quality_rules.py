"""Quality rules for documents, applied as a short-circuit cascade.

Every rule looks at one document alone. A first pass over a small sample measures what
each rule costs and how much it rejects; the cascade then runs the rules in descending order
of rejections per second, and a rule sees only documents that all rules before it kept. The
order changes the work, never the verdict, because a document stays only if all rules keep it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt

SYMBOLS = bt.byte_table(b"#*$%&|<>")
LETTERS = bt.byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
UPPER = bt.byte_table(bytes(range(65, 91)))
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Texts:
    """Word spans and base counts of the texts of one slice."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray = field(init=False)
    ends: np.ndarray = field(init=False)
    hashes: np.ndarray = field(init=False)
    counts: dict[str, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        data, offsets = self.data, self.offsets
        worded = ~bt.WHITE[data]
        self.starts, self.ends = bt.runs(worded, offsets)
        self.hashes = bt.span_hashes(data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets)
        owner = bt.owners(self.starts, offsets)
        salt = bt.mix(np.arange(1, len(offsets), dtype=np.uint64))
        self.counts = {
            "n_words": np.diff(self.first),
            "word_chars": bt.counts_between(worded & ~bt.CONTINUATION[data], offsets),
            "n_symbols": bt.counts_between(SYMBOLS[data], offsets),
            "n_dup_lines": self._repeated_lines(worded, salt),
            "n_repeat_words": self._repeated_words(owner, salt),
        }

    def _repeated_lines(self, worded: np.ndarray, salt: np.ndarray) -> np.ndarray:
        starts, ends = bt.runs(self.data != 10, self.offsets)
        words = np.zeros(len(worded) + 1, np.int64)
        np.cumsum(worded, out=words[1:])
        full = words[ends] > words[starts]
        starts, ends = starts[full], ends[full]
        owner = bt.owners(starts, self.offsets)
        _, later = bt.repeats(bt.span_hashes(self.data, starts, ends) ^ salt[owner])
        return np.bincount(owner[later], minlength=len(salt))

    def _repeated_words(self, owner: np.ndarray, salt: np.ndarray, width: int = 5) -> np.ndarray:
        keys = bt.window_hashes(self.hashes, width)
        inside = np.flatnonzero(owner[: len(keys)] == owner[width - 1 :]) if len(keys) else np.zeros(0, np.int64)
        shared, _ = bt.repeats(keys[inside] ^ salt[owner[inside]])
        change = np.zeros(len(owner) + 1, np.int64)
        np.add.at(change, inside[shared], 1)
        np.add.at(change, inside[shared] + width, -1)
        return bt.counts_between(np.cumsum(change[:-1]) > 0, self.first)

    def words_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word indexes of the given texts, and for each the place of its text in ``rows``."""
        n = self.counts["n_words"][rows]
        place = np.repeat(np.arange(len(rows)), n)
        return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.first[rows][place], place


Rule = Callable[[Texts, np.ndarray], np.ndarray]


def word_length(texts: Texts, rows: np.ndarray, least: float = 2.0, most: float = 15.0) -> np.ndarray:
    """Words have a plausible mean length in characters."""
    mean = texts.counts["word_chars"][rows] / np.maximum(texts.counts["n_words"][rows], 1)
    return (mean >= least) & (mean <= most)


def few_symbols(texts: Texts, rows: np.ndarray, most: float = 0.1) -> np.ndarray:
    """Markup and table symbols are rare beside words."""
    return texts.counts["n_symbols"][rows] <= most * texts.counts["n_words"][rows]


def few_repeated_lines(texts: Texts, rows: np.ndarray, most: float = 0.3) -> np.ndarray:
    """Lines that repeat an earlier line are rare beside words' lines."""
    lines = bt.counts_between(texts.data == 10, texts.offsets)[rows] + 1
    return texts.counts["n_dup_lines"][rows] <= most * lines


def mostly_letters(texts: Texts, rows: np.ndarray, least: float = 0.7) -> np.ndarray:
    """Most words hold a letter of any script."""
    words, place = texts.words_of(rows)
    total = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(LETTERS[texts.data], out=total[1:])
    lettered = total[texts.ends[words]] > total[texts.starts[words]]
    return np.bincount(place, lettered, len(rows)) >= least * texts.counts["n_words"][rows]


def not_shouting(texts: Texts, rows: np.ndarray, most: float = 0.5) -> np.ndarray:
    """Words in capitals (two at the start at least) are no majority."""
    words, place = texts.words_of(rows)
    starts, ends = texts.starts[words], texts.ends[words]
    loud = (ends - starts >= 2) & UPPER[texts.data[starts]] & UPPER[texts.data[np.minimum(starts + 1, len(texts.data) - 1)]]
    return np.bincount(place, loud, len(rows)) <= most * texts.counts["n_words"][rows]


def varied_words(texts: Texts, rows: np.ndarray, least: float = 0.2) -> np.ndarray:
    """Neighbouring words differ: a word that just repeats the last one is rare."""
    words, place = texts.words_of(rows)
    same = (texts.hashes[words[1:]] == texts.hashes[words[:-1]]) & (place[1:] == place[:-1])
    return np.bincount(place[1:], same, len(rows)) <= (1 - least) * texts.counts["n_words"][rows]


RULES: dict[str, Rule] = {f.__name__: f for f in (word_length, few_symbols, few_repeated_lines, mostly_letters, not_shouting, varied_words)}


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or over a fifth of the words stand in five-word windows that the text repeats."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def rule_order(docs: DataFrame, rules: dict[str, Rule] = RULES, sample: int = 256) -> list[str]:
    """Names of the rules by rejections per second, measured on the first ``sample`` documents.

    The order only sets how much work is done, so a rough and constant-sized sample is enough.
    """
    texts = [row.text for row in docs.select("text").take(sample)]
    rate = dict.fromkeys(rules, 0.0)
    if texts:
        measured = Texts(*bt.flat(pa.array(texts, pa.string())))
        rows = np.flatnonzero(~base_failed(measured.counts))
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = int((~rule(measured, rows)).sum())
            rate[name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda name: -rate[name])


def cascade(texts: Texts, rules: list[Rule]) -> np.ndarray:
    """Whether each text is kept; each rule sees only what the ones before it kept."""
    alive = np.flatnonzero(~base_failed(texts.counts))
    for rule in rules:
        if not len(alive):
            break
        alive = alive[rule(texts, alive)]
    kept = np.zeros(len(texts.offsets) - 1, bool)
    kept[alive] = True
    return kept


def judge_quality(docs: DataFrame, id_col: str = "doc_id", rules: dict[str, Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id, the base counts, ``base_failed`` and ``kept``.

    A null or empty text has no words, so it fails. Repeated rows are judged one by one; other
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    order = [rules[name] for name in rule_order(docs, rules)]
    id_type = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.slices(batches):
            texts = Texts(*bt.flat(batch.column("text")))
            columns = [pa.array(texts.counts[c], pa.int64()) for c in BASE_COLUMNS]
            verdict = [pa.array(base_failed(texts.counts)), pa.array(cascade(texts, order))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, *verdict], ["id", *BASE_COLUMNS, "base_failed", "kept"])

    schema = f"id {id_type}, {', '.join(f'{c} long' for c in BASE_COLUMNS)}, base_failed boolean, kept boolean"
    return docs.select(F.col(id_col).alias("id"), "text").mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged and in the same columns."""
    order = [rules[name] for name in rule_order(docs, rules)]

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.slices(batches):
            yield batch.filter(pa.array(cascade(Texts(*bt.flat(batch.column("text"))), order)))

    return docs.mapInArrow(sift, docs.schema)
