"""Byte-level BPE encoding and decoding as a tree reduction over text halves.

A long text is cut in halves down to leaves. Leaves are encoded on their own, and neighbours
are joined by encoding a window around their border anew. The window grows until it ends at
positions that the split pattern can never cross, on both sides; the tokens beyond those
positions can't change, whatever the neighbour holds. Joining is associative, so any shape of
the tree gives the tokens of the whole text. Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bytetext as bt

#: The split pattern that belongs to the vocabulary: contractions, then runs of letters, digits, other marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places that no match of the pattern spans: the end of a run of letters or digits, and of a run of marks before white space or digits.
FIRM = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=[^\p{White_Space}\p{L}\p{N}])(?=[\p{White_Space}\p{N}])")
LEAF = 4096


class BytePairs:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.words = [b""] * (max(table.values()) + 1)
        for word, rank in table.items():
            self.words[rank] = word
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})

    def _window(self, text: str) -> list[int]:
        if len(text) <= 4 * LEAF:
            return self.split.encode_ordinary(text)
        # The library's own matcher overflows its stack on very long runs of white space.
        return [token for match in regex.finditer(SPLIT, text) for token in self.whole.encode_ordinary(match[0])]

    def _cut(self, tokens: np.ndarray, n_bytes: int, from_end: bool) -> int:
        """How many tokens at one end make up ``n_bytes``."""
        n = 0
        while n_bytes > 0:
            n += 1
            n_bytes -= len(self.words[tokens[-n if from_end else n - 1]])
        if n_bytes:
            raise ValueError("a token spans a firm place")
        return n

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 32
        while True:
            low, high = max(start, middle - reach), min(end, middle + reach)
            firm = [m.start() + low for m in FIRM.finditer(text[low:high]) if low < m.start() + low < high]
            a = max((p for p in firm if p <= middle), default=start if low == start else None)
            b = min((p for p in firm if p >= middle), default=end if high == end else None)
            if a is not None and b is not None:
                break
            reach *= 4
        drop_left = self._cut(left, len(text[a:middle].encode()), True)
        drop_right = self._cut(right, len(text[middle:b].encode()), False)
        return np.concatenate([left[: len(left) - drop_left], np.array(self._window(text[a:b]), np.int32), right[drop_right:]])

    def encode(self, text: str, start: int = 0, end: int | None = None) -> np.ndarray:
        """The tokens of ``text``, as if it were encoded in one go."""
        end = len(text) if end is None else end
        if end - start <= LEAF:
            return np.array(self.split.encode_ordinary(text[start:end]), np.int32)
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self.encode(text, start, middle), self.encode(text, middle, end))

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= LEAF:
            words = self.words
            return b"".join([words[t] for t in tokens.tolist()])
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``tokens`` (array of int) in place of ``text``; a null text has no tokens.

    ``ranks`` is the content of a vocabulary file, read once by the caller with ``read_file``.
    Other columns pass through; one that is already called ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in bt.slices(batches):
            tokens = [coder.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
            names = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], column], [*names, "tokens"])

    docs = docs.drop("tokens")
    return docs.mapInArrow(run, docs.drop("text").withColumn("tokens", F.array().cast("array<int>")).schema)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``tokens`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            lists = batch.column("tokens")
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            decoded = pa.array([coder.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)
