"""SimHash fingerprints of word shingles, and groups of documents with close fingerprints.

Two fingerprints are linked if they differ in at most ``radius`` bits. Fingerprints are dealt
into buckets by some of their bands of bits, chosen in every way that leaves ``radius`` bands
out: two linked fingerprints agree in all bands but ``radius`` at most, so they meet in a
bucket. Each bucket is searched with BK-trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from . import bytetext as bt
from .components import smallest_reachable
from .pieces import meet_in_buckets
from .places import unused_name, with_places

# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261,
))
SEED = 42


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of byte spans, all at once for spans under 32 bytes and one by one for longer ones."""
    size = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = size.astype(np.uint64) + np.uint64(seed) + P5
    at = starts.copy()
    for k in (8, 16, 24):
        rows = np.flatnonzero(size >= k)
        if not len(rows):
            break
        lane = _rotate(eights[at[rows]] * P2, 31) * P1
        h[rows] = _rotate(h[rows] ^ lane, 27) * P1 + P4
        at[rows] += 8
    rows = np.flatnonzero(size & 4)
    h[rows] = _rotate(h[rows] ^ ((eights[at[rows]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at[rows] += 4
    for k in (1, 2, 3):
        rows = np.flatnonzero((size & 3) >= k)
        h[rows] = _rotate(h[rows] ^ (padded[at[rows]].astype(np.uint64) * P5), 11) * P1
        at[rows] += 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    h ^= h >> np.uint64(32)
    whole = data.tobytes() if (size >= 32).any() else b""
    for i in np.flatnonzero(size >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(whole[starts[i] : ends[i]], seed)
    return h


def _majority(h: np.ndarray, first: np.ndarray, n: np.ndarray, block: int = 65535) -> np.ndarray:
    """For each text with ``n`` > 0 values from ``first`` on: the bits that over half of them set.

    Four 16-bit counters share a word, so values are added in blocks that can't overflow them.
    """
    pieces = -(-n // block)
    lead = np.cumsum(pieces) - pieces
    cuts = np.repeat(first, pieces) + (np.arange(pieces.sum()) - np.repeat(lead, pieces)) * block
    out = np.zeros(len(n), np.uint64)
    for shift in range(16):
        sums = np.add.reduceat((h >> np.uint64(shift)) & np.uint64(0x0001000100010001), cuts)
        for q in range(4):
            ones = np.add.reduceat((sums >> np.uint64(16 * q)) & np.uint64(0xFFFF), lead)
            out |= (2 * ones > n.astype(np.uint64)).astype(np.uint64) << np.uint64(16 * q + shift)
    return out


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """SimHash of each text over its lower-cased word shingles; zero for a text without a word."""
    data, offsets = bt.flat(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    white = bt.WHITE[data]
    keep = ~white
    keep[1:] |= ~white[:-1]
    place = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=place[1:])
    data, offsets = bt.LOWER[np.where(white, np.uint8(32), data)[keep]], place[offsets]
    starts, ends = bt.runs(data != 32, offsets)
    first = np.searchsorted(starts, offsets)
    words = np.diff(first)
    full = np.flatnonzero(words)
    out = np.zeros(len(words), np.uint64)
    if len(full):
        n = np.maximum(words[full] - shingle + 1, 1)
        lead = np.cumsum(n) - n
        opening = np.arange(n.sum()) - np.repeat(lead - first[:-1][full], n)
        closing = opening + np.repeat(np.minimum(words[full], shingle) - 1, n)
        out[full] = _majority(xxh64(data, starts[opening], ends[closing]), lead, n)
    return out


def with_fingerprint(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) for every row of ``docs``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.slices(batches):
            prints = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), "text").mapInArrow(build, f"id {kind}, fingerprint long")
    return out.withColumnRenamed("id", id_col)


class BKTree:
    """Values of 64 bits under Hamming distance: a child hangs on its parent's edge for their distance."""

    def __init__(self) -> None:
        self.children: dict[int, dict[int, int]] = {}
        self.root: int | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value
        node = self.root
        while node != value and node in self.children:
            distance = (node ^ value).bit_count()
            step = self.children[node].get(distance)
            if step is None:
                self.children[node][distance] = value
                break
            node = step
        self.children.setdefault(value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored values at most ``radius`` bits away; by the triangle inequality other edges hold none."""
        todo = [] if self.root is None else [self.root]
        while todo:
            node = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            todo += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]


def spanning_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links between close values, only as many as are needed to connect them."""
    tree, leader = BKTree(), {}

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for value in dict.fromkeys(values):
        leader[value] = value
        for near in tree.within(value, radius):
            if (a := find(near)) != (b := find(value)):
                leader[b] = a
                yield near, value
        tree.add(value)


def _band_keys(bits: int, bands: int, radius: int) -> list[F.Column]:
    """One key for each choice of bands that may all agree; its number is part of the key."""
    width = -(-bits // bands)
    value = F.col("fingerprint")
    part = [F.shiftrightunsigned(value, k * width).bitwiseAND(F.lit((1 << min(width, bits - k * width)) - 1)) for k in range(bands)]
    return [F.struct(F.lit(i).alias("table"), F.xxhash64(*[part[k] for k in kept]).alias("bits")) for i, kept in enumerate(combinations(range(bands), bands - radius))]


def close_pairs(prints: DataFrame, radius: int = 3, bands: int = 5, piece: int = 20_000) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values at most ``radius`` bits apart.

    A bucket with more than ``piece`` values is cut into pieces, and every two pieces meet in a
    task of their own, so that no task holds a whole large bucket and no link is lost.
    """
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*_band_keys(64, bands, radius))).alias("key")).select("fingerprint", "key.*")
    met = meet_in_buckets(keyed, ["table", "bits"], F.xxhash64(F.lit("piece"), "fingerprint"), piece).select("fingerprint", "bucket")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_keys, left_values = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            pairs = [pair for i in np.flatnonzero(np.diff(cuts) > 1) for pair in spanning_links(values[cuts[i] : cuts[i + 1]].view(np.uint64).tolist(), radius)]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(ends[:, k])) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([left_keys, batch.column("bucket").to_numpy()])
            values = np.concatenate([left_values, batch.column("fingerprint").to_numpy()])
            if len(keys):
                last = np.searchsorted(keys, keys[-1])  # the last bucket may go on in the next batch
                yield links(keys[:last], values[:last])
                left_keys, left_values = keys[last:], values[last:]
        if len(left_keys):
            yield links(left_keys, left_values)

    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints at
    most ``radius`` bits apart, the row's own included. Texts without a word (null, empty, white
    space) share the fingerprint zero and are linked like any others. Ids that are null never
    name a component.
    """
    prints = checkpointed(with_fingerprint(docs, shingle, id_col).select(F.col(id_col).alias("id"), "fingerprint"))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = close_pairs(prints, radius).distinct()
    for end in ("a", "b"):
        links = links.join(first.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_id")), end)
    groups = smallest_reachable(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).na.drop())
    named = first.join(groups.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id") -> DataFrame:
    """One row of each group of near copies, in the same columns: the one with the smallest id.

    Rows that share an id or have none are told apart by their places, so each group keeps exactly one.
    """
    place = unused_name(docs, "_place")
    placed = with_places(docs, id_col, place)
    groups = near_copies(placed, shingle, radius, place)
    gone = groups.where(F.col(place) != F.col("component_id")).select(place)
    return placed.join(gone, place, "left_anti").select(*docs.columns)
