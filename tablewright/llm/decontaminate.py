"""Finding benchmark passages in documents with suffix arrays.

Each task builds suffix arrays over the words of its own documents, a few megabytes of text
at a time, and searches every suffix of the benchmark in them by bisection. Documents are
never shuffled: only the benchmark travels, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from . import bytetext as bt
from .suffixes import suffix_array

WINDOW = 10
BLOCK_BYTES = 8 << 20
#: Bytes of a word once A-Z are in lower case: digits, a-z and everything beyond ASCII.
WORD = bt.byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (n + 1 values)."""
    data, offsets = bt.flat(column)
    data = bt.LOWER[data]
    starts, ends = bt.runs(WORD[data], offsets)
    return bt.span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


@dataclass
class Benchmark:
    """The distinct windows of a block of items, as suffixes of ``symbols``, and the items that hold each."""

    symbols: np.ndarray
    start: np.ndarray
    length: np.ndarray
    items: list[str]
    lead: np.ndarray
    item_of: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list, width: int = WINDOW) -> Benchmark:
        hashes, first = word_hashes(pa.array(texts, pa.string()))
        n = np.diff(first)
        count = np.where(n >= width, n - width + 1, n > 0)
        item = np.repeat(np.arange(len(n)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[:-1][item]
        length = np.minimum(n, width)[item]
        name = length.astype(np.uint64)
        for k in range(width):
            name = bt.mix(name + np.where(k < length, hashes[np.minimum(start + k, len(hashes) - 1)], 0)) if len(start) else name
        _, one, window = np.unique(name, return_index=True, return_inverse=True)
        order = np.argsort(window, kind="stable")
        lead = np.searchsorted(window[order], np.arange(len(one) + 1))
        return cls(hashes, start[one], length[one], ["" if i is None else str(i) for i in ids], lead, item[order])


def matching_range(symbols: np.ndarray, order: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """For each window the range of ``order`` whose suffixes begin with it, bisected side by side."""
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(benchmark.start), np.int64), np.full(len(benchmark.start), len(order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            right = np.full(len(active), upper)  # where all words are equal
            tied = np.arange(len(active))
            for k in range(int(benchmark.length.max())):
                tied = tied[k < benchmark.length[active[tied]]]
                at = order[middle[tied]] + k
                ended = at >= len(symbols)
                here = symbols[np.minimum(at, len(symbols) - 1)]
                there = benchmark.symbols[benchmark.start[active[tied]] + k]
                apart = ended | (here != there)
                right[tied[apart]] = (ended | (here < there))[apart]
                tied = tied[~apart]
                if not len(tied):
                    break
            low[active[right]] = middle[right] + 1
            high[active[~right]] = middle[~right]
        bounds.append(low)
    return bounds[0], bounds[1]


def find_passages(column: pa.Array, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Index of each text's first word, which words lie in benchmark windows, and the items found in each text."""
    hashes, first = word_hashes(column)
    n_texts = len(first) - 1
    owner = np.repeat(np.arange(n_texts), np.diff(first))
    place = np.arange(len(hashes)) + owner
    symbols = np.zeros(len(hashes) + n_texts, np.uint64)  # a zero after each text keeps them apart
    symbols[place] = hashes
    order = suffix_array(symbols, int(benchmark.length.max(initial=1)))
    low, high = matching_range(symbols, order, benchmark)
    found = high - low
    window = np.repeat(np.arange(len(found)), found)
    at = order[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[window]]
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + benchmark.length[window], -1)
    hit = np.cumsum(change[:-1])[place] > 0
    items: list[set[str]] = [set() for _ in range(n_texts)]
    doc = np.searchsorted(first + np.arange(n_texts + 1), at, "right") - 1
    for text, w in np.unique(np.column_stack([doc, window]), axis=0).tolist() if len(at) else []:
        items[text].update(benchmark.items[i] for i in benchmark.item_of[benchmark.lead[w] : benchmark.lead[w + 1]])
    return first, hit, [sorted(x) for x in items]


def _blocks(benchmark: DataFrame, id_col: str, most: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``most`` bytes of text; one block at least, if only an empty one."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_col).alias("id"), "text").toLocalIterator():
        if size > most:
            yield Benchmark.build(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text or "")
    yield Benchmark.build(ids, texts)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", most: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_hit``, ``longest_run``, ``first_hit`` and ``items``.

    A window is any ten consecutive words of a benchmark item, or a shorter item as a whole. A
    word of a document is hit if it lies inside an occurrence of a window; ``longest_run`` is the
    longest verbatim passage of hit words and ``first_hit`` the index of the first (null if none).
    ``items`` lists, as sorted text, the distinct ids of items with a window found; an id that is
    null reads as empty text. Null and empty texts have no words, on either side.

    Only one block of the benchmark, at most ``most`` bytes of text and an item, is broadcast at
    a time. With several blocks the hits so far travel with the texts from pass to pass.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    state = docs.select(F.col(id_col).alias("id"), "text", F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))

    def search(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bt.slices(batches):
                first, hit, items = find_passages(batch.column("text"), shared.value)
                before = batch.column("hit").to_pylist()
                for i, seen in enumerate(before):
                    if seen is not None:
                        hit[first[i] : first[i + 1]] |= np.unpackbits(np.frombuffer(seen, np.uint8), count=first[i + 1] - first[i]).astype(bool)
                items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items)]
                if last:
                    runs, ends = bt.runs(hit, first)
                    owner, n = bt.owners(runs, first), len(items)
                    longest, opening = np.zeros(n, np.int64), np.full(n, len(hit))
                    np.maximum.at(longest, owner, ends - runs)
                    np.minimum.at(opening, owner, runs)
                    columns = [np.diff(first), bt.counts_between(hit, first), longest]
                    opening = pa.array(opening - first[:-1], pa.int64(), mask=longest == 0)
                    yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns), opening, pa.array(items, pa.list_(pa.string()))], ["id", "n_words", "n_hit", "longest_run", "first_hit", "items"])
                else:
                    bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(first, first[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), pa.array(bits, pa.binary()), pa.array(items, pa.list_(pa.string()))], ["id", "text", "hit", "items"])
        return run

    pending = None
    for block in _blocks(benchmark, item_col, most):
        if pending is not None:
            state = checkpointed(state.mapInArrow(search(pending, False), state.schema))
            pending.unpersist()
        pending = spark.sparkContext.broadcast(block)
    schema = f"id {kind}, n_words long, n_hit long, longest_run long, first_hit long, items array<string>"
    return state.mapInArrow(search(pending, True), schema).withColumnRenamed("id", id_col)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", most: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, in the same columns.

    Each row is judged by its text alone, in the pass that searches it. With several blocks of the
    benchmark, the rows left travel from pass to pass.
    """
    def sift(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bt.slices(batches):
                first, hit, _ = find_passages(batch.column("text"), shared.value)
                yield batch.filter(pa.array(bt.counts_between(hit, first) == 0))
        return run

    pending = None
    for block in _blocks(benchmark, item_col, most):
        if pending is not None:
            docs = checkpointed(docs.mapInArrow(sift(pending), docs.schema))
            pending.unpersist()
        pending = docs.sparkSession.sparkContext.broadcast(block)
    return docs.mapInArrow(sift(pending), docs.schema)
