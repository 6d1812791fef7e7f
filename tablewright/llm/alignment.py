"""How the tokens of two tokenizers lie over each other, and which of them usually go together.

Both tokenizers cut the same bytes, so each token overlaps a run of tokens of the other. Where a token of
either ends at one byte, the text falls into groups that share nothing. To find them, every token
points to the token that overlaps it and reaches farthest to the right. Doubling all pointers at once
leads each token to the last one of its group after a few steps, however long the group is.

Texts are encoded once. The pairs of overlapping tokens are stored with their documents, counted over
the whole corpus, and looked up again from the stored table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from . import bytetext as bt
from .byte_pairs import BytePairs

#: Links that a task holds before it counts them.
HELD = 1 << 22


class Pieces:
    """SentencePiece tokens, and the bytes of each id; a word's leading mark is a space."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.coder.is_byte(i) and re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def _numbers(column: pa.Array) -> np.ndarray:
    """The 32-bit numbers in all values of a binary column, one after another."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(np.uint32) if data is not None and data.size else np.zeros(0, np.uint32)


def last_of_group(ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the last A token of its group.

    ``a`` and ``b`` are the tokens over each stretch between two cuts, and ``ends`` tells which
    tokenizer cuts at its end: 1 for A, 2 for B, 3 for both.
    """
    n = int(a[-1]) + 1 if len(a) else 0
    points = np.empty(n + (int(b[-1]) + 1 if len(b) else 0), np.int64)
    points[a[ends == 1]] = n + b[ends == 1]  # B goes on beyond the end of this A token
    points[a[ends == 3]] = a[ends == 3]
    points[n + b[ends >= 2]] = a[ends >= 2]
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points[:n], points[n:]
        points = further


def aligned(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From the sizes of tokens over the same bytes: the positions of the A and the B token of each link, and the group number of each A and each B token."""
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    cut = np.zeros(int(a_end[-1]) + 1 if len(a_end) else 0, np.uint8)
    cut[a_end] = 1
    cut[b_end] |= 2
    ends = cut[cut > 0].astype(np.int64)
    a, b = (np.cumsum(flag, dtype=np.int64) - flag for flag in (ends & 1, ends >> 1))
    last_a, last_b = last_of_group(ends, a, b)
    number = np.cumsum(last_a == np.arange(len(last_a))) - 1
    return a, b, number[last_a], number[last_b]


def overlap_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and ``links``.

    A is the byte-level BPE of a space and the text, by the tiktoken rank file ``ranks``. B is the
    SentencePiece ``model`` on the text, to which it adds the space itself. ``links`` holds the pairs of
    overlapping tokens, in order, as 32-bit numbers (A's id times B's vocabulary size plus B's id).
    The digest is that of ``a1,a2|b1;a3|b2,b3``, the ids of each group. Null and empty texts,
    and those that B doesn't give back unchanged, have no tokens: zeros, and '' as the digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = BytePairs(ranks), Pieces(model)
        a_size, b_size = (np.array([len(p) for p in pieces], np.int64) for pieces in (one.words, two.pieces))
        width = len(b_size)
        if len(a_size) * width > 1 << 32:
            raise ValueError("the two vocabularies have too many pairs for 32-bit numbers")
        # Each id as text with the separator that may follow it.
        names = [f"{i}{mark}" for marks, size in ((",|", a_size), (",;", b_size)) for mark in marks for i in range(len(size))]
        starts = np.cumsum([0, len(a_size), len(a_size), width])
        for batch in bt.slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            a_lists, b_lists = [one.encode(" " + t) for t in texts], two.encode(texts)
            for i, (text, ids) in enumerate(zip(texts, b_lists)):
                if not text or b"".join(map(two.pieces.__getitem__, ids)) != b" " + text.encode():
                    a_lists[i], b_lists[i] = [], []
            n_a, n_b = (np.array([len(x) for x in lists], np.int64) for lists in (a_lists, b_lists))
            a_ids, b_ids = (np.concatenate([np.asarray(x, np.int64) for x in lists]) for lists in (a_lists, b_lists))
            a, b, a_group, b_group = aligned(a_size[a_ids], b_size[b_ids])
            a_to, b_to = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
            owner = np.searchsorted(a_to, a, "right") - 1
            n_links = np.bincount(owner, minlength=len(texts))
            links = (a_ids[a] * width + b_ids[b]).astype(np.uint32)

            n_groups = int(a_group[-1]) + 1 if len(a_group) else 0
            before_a, before_b = (np.searchsorted(g, np.arange(n_groups + 1)) for g in (a_group, b_group))
            spelt = np.empty(len(a_ids) + len(b_ids), np.int64)
            closes_a, closes_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
            spelt[np.arange(len(a_ids)) + before_b[a_group]] = a_ids + starts[closes_a.astype(int)]
            spelt[np.arange(len(b_ids)) + before_a[b_group + 1]] = b_ids + starts[2 + closes_b.astype(int)]
            digests, to = [], (a_to + b_to).tolist()
            for start, end in zip(to, to[1:]):
                line = "".join(map(names.__getitem__, spelt[start:end].tolist()))
                digests.append(hashlib.sha256(line[:-1].encode()).hexdigest() if line else "")
            group_to = np.append(a_group, n_groups)[a_to]
            offsets = np.concatenate([[0], np.cumsum(n_links * 4)]).astype(np.int64)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(links)]).cast(pa.binary())
            columns = [batch.column("id"), *map(pa.array, (n_a, n_b, np.diff(group_to), n_links, digests)), packed]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), "text").mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")
    return out.withColumnRenamed("id", id_col)


def count_pairs(links: DataFrame, vocabulary: int) -> DataFrame:
    """How many links hold each pair: ``pair``, ``n``, and ``best``, true where no other pair of its B id has more."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, held, size = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *held]), return_counts=True)
            both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            return both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)

        for batch in batches:
            held.append(_numbers(batch.column("links")))
            size += len(held[-1])
            if size > HELD:
                pairs, counts = merged()
                held, size = [], 0
                if len(pairs) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        pairs, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    counted = links.select("links").mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair") % vocabulary
    highest = counted.groupBy(second.alias("second")).agg(F.max("n").alias("most"))  # one row for each id of B at most
    return counted.join(highest, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", block: int = 4_000_000) -> DataFrame:
    """The columns of ``overlap_tokens`` without ``links``, plus ``n_best`` and ``count_sum``.

    A pair of ids counts as often as the corpus holds it linked. ``count_sum`` adds up these counts over
    the document's links, and ``n_best`` is how many links have the highest count of their B id.

    The counts go to all tasks in blocks of at most about ``block`` pairs (64 MB), each with a pass
    over the stored links; two vocabularies have a limited number of pairs, whatever the corpus.
    """
    spark = docs.sparkSession
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    path = work_path(spark, "alignment")
    overlap_tokens(docs, ranks, model, id_col).withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    counts_path = work_path(spark, "pairs")
    count_pairs(stored, width).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    blocks = max(1, -(-counts.count() // block))

    def look_up(table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n, best = table.value
            for batch in batches:
                sizes = np.concatenate([[0], np.cumsum(batch.column("n_links").to_numpy())])
                links = _numbers(batch.column("links"))
                place = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
                known = pairs[place] == links if len(pairs) else np.zeros(len(links), bool)
                sums = [np.concatenate([[0], np.cumsum(np.where(known, x[place] if len(pairs) else 0, 0), dtype=np.int64)]) for x in (best, n)]
                yield pa.RecordBatch.from_arrays([batch.column("_row"), *(pa.array(x[sizes[1:]] - x[sizes[:-1]]) for x in sums)], ["_row", "n_best", "count_sum"])

        return stored.select("_row", "n_links", "links").mapInArrow(run, "_row long, n_best long, count_sum long")

    found = None
    for k in range(blocks):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k).toArrow().sort_by("pair")
        table = part["pair"].to_numpy().astype(np.uint32), part["n"].to_numpy(), part["best"].to_numpy()
        sums = look_up(spark.sparkContext.broadcast(table))
        found = sums if found is None else found.unionByName(sums)
    if blocks > 1:
        found = found.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.join(found, "_row").select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
