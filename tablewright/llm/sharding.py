"""Dealing documents into shards of near-equal bytes, with equal texts kept together.

Groups of equal texts can't be divided, so the sizes are balanced by Karmarkar-Karp
differencing: partial partitions start as single groups, and the two with the largest spread are
combined again and again, the fullest shard of one with the emptiest of the other.

Small groups are first tied into bundles of about 1/65,536 of all bytes. That bounds the number of
items for the differencing, at any input size, and leaves it pieces far smaller than a shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

#: Bundles of a full size, places that tie bundles on their own, and rows in a run of slots.
BUNDLES, LANES, RUN = 65_536, 4_096, 100_000


def differencing(sizes: list[int], ways: int) -> list[int]:
    """The shard (0 to ``ways`` - 1) of each item."""
    if not sizes:
        return []
    heap = [(-size, i, (size, *[0] * (ways - 1))) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merged: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a, high = heapq.heappop(heap)
        _, b, low = heapq.heappop(heap)
        sums = [x + y for x, y in zip(high, reversed(low))]
        turn = sorted(range(ways), key=sums.__getitem__, reverse=True)
        least = sums[turn[-1]]
        heapq.heappush(heap, (least - sums[turn[0]], len(sizes) + len(merged), tuple(sums[i] - least for i in turn)))
        merged.append((a, b, turn))
    shard_of: dict[int, list[int]] = {len(sizes) + len(merged) - 1: list(range(ways))}
    for node in range(len(merged) - 1, -1, -1):
        a, b, turn = merged[node]
        above = shard_of.pop(len(sizes) + node)
        first = [0] * ways
        for place, i in enumerate(turn):
            first[i] = above[place]
        shard_of[a], shard_of[b] = first, first[::-1]
    return [shard_of[i][0] for i in range(len(sizes))]


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length plus one, for a separator. Equal texts share a shard; a null text
    counts as an empty one. ``slot`` numbers the rows of a shard from 0 without gaps, in no
    particular order. A group larger than a fair share fills its shard alone.
    """
    text = F.coalesce("text", F.lit(""))
    slim = checkpointed(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("second"), text).alias("h2"),
    ))
    groups = slim.groupBy("h1", "h2").agg(F.sum("size").alias("bytes"))
    whole = slim.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    full = max(1, (whole.bytes or 0) // BUNDLES)

    lane = Window.partitionBy("lane").orderBy("h1", "h2").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    small = F.col("bytes") < full
    tied = checkpointed(groups.withColumn("lane", F.pmod("h1", F.lit(LANES))).select(
        "h1", "h2", "bytes", "lane",
        F.when(small, F.floor((F.sum(F.when(small, F.col("bytes")).otherwise(0)).over(lane) - 1) / full)).otherwise(-F.row_number().over(lane)).cast("long").alias("bundle"),
    ))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            items = pa.Table.from_batches(parts).sort_by([("bytes", "descending"), ("lane", "ascending"), ("bundle", "ascending")]).combine_chunks()
            shard = differencing(items["bytes"].to_pylist(), shards)
            yield from items.select(["lane", "bundle"]).append_column("shard", pa.array(np.array(shard, np.int32))).to_batches()

    bundles = tied.groupBy("lane", "bundle").agg(F.sum("bytes").alias("bytes")).repartition(1)
    shard_of = bundles.mapInArrow(divide, "lane long, bundle long, shard int")
    placed = slim.join(tied.join(shard_of, ["lane", "bundle"]).select("h1", "h2", "shard"), ["h1", "h2"])
    run = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(-(-whole.rows // RUN) or 1))
    placed = checkpointed(placed.select("id", "size", "text_crc32", "shard", run.alias("run")))

    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "run").orderBy("id", "text_crc32")
    return placed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "run"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")
    )
