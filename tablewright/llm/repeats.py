"""Removing long passages that stand earlier in the corpus, byte by byte.

A byte goes if it lies in a string of ``width`` bytes that also starts earlier: in a document with
a smaller id, or further up in the same one. Documents that share an id follow one another too.

1. Each such string has an anchor, its 32 bytes with the smallest hash. Neighbouring strings with
   one anchor form a fragment. Equal strings have equal anchors, so only fragments with equal
   anchors can share one.
2. Fragments that are equal as a whole are settled by their hashes: all but the first go.
3. What is left of an anchor are fragments that differ, as at the edges of a copied passage. Their
   texts meet in run-length indexes, whose matching statistics show the strings they share.
4. The settled spans return to their documents, which drop them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from . import bytetext as bt
from .pieces import meet_in_buckets
from .places import with_places
from .suffixes import END, RunLengthIndex

ANCHOR = 32
INDEX_BYTES = 2 << 20
PLACE_BITS = 24


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _fragments(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash of the whole fragment, first start and number of starts of each run of strings with one anchor."""
    n = len(data) - width + 1
    lasts = offsets[1:] - width + 1
    texts = np.flatnonzero(lasts > offsets[:-1])
    if n <= 0 or not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = bt.rolling_hashes(data, ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    place = (_sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), width - ANCHOR + 1) & low).astype(np.int64)
    change = np.zeros(n + 1, np.int64)
    change[offsets[texts]] += 1
    np.add.at(change, lasts[texts], -1)
    inside = np.cumsum(change[:-1]) > 0
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    new[offsets[texts]] = True
    starts = np.flatnonzero(inside & new)
    final = np.ones(n, bool)
    final[:-1] = new[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & final) + 1
    return grams[place[starts]], bt.span_hashes(data, starts, ends - 1 + width), starts, ends - starts


def _anchored(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The fragments of each document. Copies inside one slice are settled here, so that a passage of most documents stays light.

    A span travels as one number: its start times twice the width, plus the number of starts in it
    (negative for a settled copy), which is always below the width.
    """
    for batch in bt.slices(batches):
        data, offsets = bt.flat(batch.column("text"))
        step = (1 << PLACE_BITS) - width
        ids, rows = batch.column("id").to_numpy(), []
        for lead in range(0, max(len(data), 1), step):  # more than one round only for a text beyond 16 MB
            part = np.clip(offsets - lead, 0, step + width - 1)
            anchor, body, start, n = _fragments(data[lead : lead + step + width - 1], part, width)
            owner = np.searchsorted(part, start, "right") - 1
            rows.append((anchor, body, ids[owner], start + lead - offsets[owner], n))
        anchor, body, doc, start, n = (np.concatenate(x) for x in zip(*rows))
        order = np.lexsort((start, doc, body))
        again = np.zeros(len(order), bool)
        again[order[1:]] = body[order[1:]] == body[order[:-1]]
        anchor = np.where(again, bt.mix(body + start.astype(np.uint64)), anchor)  # settled rows need no company
        columns = [anchor.view(np.int64), body.view(np.int64), doc, start * 2 * width + np.where(again, -n, n)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "body", "id", "span"])


def _settle(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """From rows in order of anchor, body, id and start: later copies, and first copies whose anchor has other bodies too."""
    names = ["anchor", "id", "start", "n", "copy"]
    held: list[np.ndarray] | None = None  # the last first copy; what follows decides whether it has company
    company = False

    def rows(columns: list[np.ndarray], chosen: np.ndarray, copy: bool) -> pa.RecordBatch:
        anchor, _, doc, start, n = (c[chosen] for c in columns)
        return pa.RecordBatch.from_arrays([*map(pa.array, (anchor, doc, start, np.abs(n))), pa.array(np.full(len(n), copy))], names)

    for batch in batches:
        anchor, body, doc, span = (batch.column(c).to_numpy() for c in ("anchor", "body", "id", "span"))
        start = (span + width) // (2 * width)
        columns = [anchor, body, doc, start, (span - start * 2 * width).astype(np.int32)]
        done = columns[4] < 0
        yield rows(columns, done, True)
        columns = [c[~done] for c in columns]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        if not len(columns[0]):
            continue
        anchor, body = columns[:2]
        first = np.ones(len(anchor), bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1])
        yield rows(columns, ~first, True)
        columns = [c[first] for c in columns]
        with_next = columns[0][1:] == columns[0][:-1]
        accompanied = np.concatenate([[company], with_next]) | np.concatenate([with_next, [False]])
        held, company = [c[-1:] for c in columns], bool(accompanied[-1])
        accompanied[-1] = False
        yield rows(columns, accompanied, False)
    if held is not None and company:
        yield rows(held, np.ones(1, bool), False)


def _compare(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """From rows in order of their bucket: the strings that some earlier fragment of the bucket has too."""
    def index(table: pa.Table) -> pa.RecordBatch:
        ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
        order = np.lexsort((starts, ids))
        order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(starts[order]) != 0))]
        data, offsets = bt.flat(table["piece"].combine_chunks().take(pa.array(order)).cast(pa.large_binary()).view(pa.large_string()))
        length = np.diff(offsets)
        text = np.insert(data, offsets[1:], END)
        again = RunLengthIndex(text).repeated(width)
        lead = offsets[:-1] + np.arange(len(length))
        inside = np.zeros(len(text) + 1, np.int64)
        inside[lead] += 1
        np.add.at(inside, lead + np.maximum(length - width + 1, 0), -1)
        again &= np.cumsum(inside[:-1]) > 0
        begins, ends = bt.runs(again, np.append(lead, len(text)))
        owner = np.searchsorted(lead, begins, "right") - 1
        columns = [ids[order][owner], starts[order][owner] + begins - lead[owner], (ends - begins).astype(np.int32)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "start", "n"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.column("piece").nbytes
        if size > INDEX_BYTES:
            table = pa.Table.from_batches(waiting)
            buckets = table["bucket"].to_numpy()
            cut = int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1 if buckets[0] != buckets[-1] else 0
            if cut:
                yield index(table.slice(0, cut))
            waiting = table.slice(cut).to_batches()
            size = sum(b.column("piece").nbytes for b in waiting)
    if waiting:
        yield index(pa.Table.from_batches(waiting))


def drop_repeated_passages(docs: DataFrame, width: int = 100, id_col: str = "doc_id", most: int = 5000) -> DataFrame:
    """Passages of ``width`` bytes (32 at least) and more that stand earlier go.

    Returns one row per row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary, for a cut may part a character).

    Ids are whole numbers. Rows with the same id are ordered by a hash of their text, and rows
    without an id come after all others, so of equal rows one stays whole. Null texts are empty.
    Strings never reach over the end of a document, and all are judged on the text as it came.

    Documents move once, by id, and before that once more if ids repeat or are missing. Besides them
    only hashes move, for one fragment in about 35 bytes.
    """
    if width < ANCHOR:
        raise ValueError(f"width must be {ANCHOR} bytes at least")
    placed = with_places(docs.select(F.col(id_col).cast("long").alias("name"), "text"), "name", "id")
    rows = placed.select("id", "text")  # from here on, the id is the place
    found = rows.mapInArrow(lambda b: _anchored(b, width), "anchor long, body long, id long, span long")
    settled = checkpointed(
        found.repartition("anchor").sortWithinPartitions("anchor", "body", "id", "span")
        .mapInArrow(lambda b: _settle(b, width), "anchor long, id long, start long, n int, copy boolean")
    )

    texts = rows.repartition("id")  # both joins below read this one exchange
    wanted = settled.where("not copy").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("spans"))
    cut = texts.join(wanted, "id").select("id", F.col("text").cast("binary").alias("text"), F.explode("spans").alias("span")).select(
        "span.anchor", "id", "span.start", F.expr(f"substring(text, cast(span.start as int) + 1, span.n + {width - 1})").alias("piece")
    )
    met = meet_in_buckets(cut, ["anchor"], F.xxhash64("id", "start"), most)
    shared = met.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "id", "start", "piece").mapInArrow(lambda b: _compare(b, width), "id long, start long, n int")

    spans = settled.where("copy").select("id", "start", "n").unionByName(shared)
    gone = spans.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    named = placed.select("id", "name").join(gone, "id", "left")  # names come separately, so that both joins can share the exchange of texts

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.slices(batches):
            data, offsets = bt.flat(batch.column("text"))
            lists = batch.column("spans")
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            inner = lists.values.slice(lists.offsets[0].as_py(), len(owner))
            start = offsets[owner] + inner.field("start").to_numpy()
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + inner.field("n").to_numpy() + width - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            begins, _ = bt.runs(removed, offsets)
            n_removed = bt.counts_between(removed, offsets)
            size = np.diff(offsets)
            ends = np.concatenate([[0], np.cumsum(size - n_removed)])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data[~removed])]).cast(pa.binary())
            counts = [size, n_removed, np.bincount(bt.owners(begins, offsets), minlength=len(size))]
            yield pa.RecordBatch.from_arrays([batch.column("name"), *map(pa.array, counts), kept], ["name", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(named, "id").withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:long,n:int>>")))
    return joined.mapInArrow(drop, "name long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("name", id_col)
