"""The tree of shared beginnings of conversations: what many of them start with, and what a cache would save.

A node stands for one sequence of first turns. Its digest combines hashes of the turns with their
depth, so digests follow from running sums and no task holds a whole conversation. Sums over the
subtree of a node are formed in shards: each shard enumerates the digests of its conversations, gives
each a slot by a minimal perfect hash, and adds up flat arrays from the deepest turns to the first.
A node that many shards share is the sum of what they found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.positions import global_positions
from ..session import checkpointed
from .bytetext import mix

#: Turns of one conversation that a task handles together.
STRETCH = 4096
#: Conversations with neighbouring ids that a shard holds.
SHARD = 256
KEY = ["k1", "k2"]


class SlotTable:
    """A slot from 0 to n - 1 for each of n different 64-bit keys, with the keys beside it to tell strangers apart.

    Each level hashes the keys that are left into a table twice as large; keys alone in their
    place keep it, and the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), np.uint64)
        left, used = keys, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            level = np.where(alone, np.cumsum(alone) - 1 + used, -1)
            stays = alone[place]
            self.keys[level[place[stays]]] = left[stays]
            self.levels.append(level)
            left, used = left[~stays], used + int(alone.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            slots[left] = level[self._place(keys[left], number, len(level))]
            left = left[slots[left] < 0]
        slots[slots >= 0] = np.where(self.keys[slots[slots >= 0]] == keys[slots >= 0], slots[slots >= 0], -1)
        return slots


def subtree_sums(k1: np.ndarray, k2: np.ndarray, up1: np.ndarray, up2: np.ndarray, depth: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that show each different node once, and the sums of ``values`` over all rows in the node's subtree.

    A row is a node (k1, k2) below (up1, up2). A parent that has no row here takes nothing, nor does
    the root, which is its own parent.
    """
    for seed in count(1):
        own, parent = (mix(a + mix(b + np.uint64(seed))) for a, b in ((k1, k2), (up1, up2)))
        different, row = np.unique(own, return_index=True)
        table = SlotTable(different)
        slot = table.find(own)
        first = np.empty(len(different), np.int64)
        first[table.find(different)] = row
        if np.array_equal(k1[first][slot], k1) and np.array_equal(k2[first][slot], k2):
            break  # else two digests share a 64-bit key, and another seed parts them
    parent_slot = table.find(parent[first])
    parent_slot[parent_slot == np.arange(len(first))] = -1
    sums = [np.zeros(len(first), np.int64) for _ in values]
    for total, value in zip(sums, values):
        np.add.at(total, slot, value)
    order = np.argsort(depth[first], kind="stable")
    cuts = np.flatnonzero(np.diff(depth[first][order])) + 1
    for level in reversed(np.split(order, cuts)):
        level = level[parent_slot[level] >= 0]
        for total in sums:
            np.add.at(total, parent_slot[level], total[level])
    return first, sums


def number_turns(turns: DataFrame, *ties: str | Column) -> DataFrame:
    """``turns`` with ``depth``, 1 for the first turn of each conversation by ``turn`` (null first), then by ``ties``, and ``length``, the number of its turns.

    A conversation of any length is spread over tasks. Rows without ``conv_id`` are left out.
    """
    rows = turns.where("conv_id is not null").withColumn("_copy", F.monotonically_increasing_id())
    placed = global_positions(rows, ["conv_id", F.col("turn").asc_nulls_first(), *ties, "_copy"], "_place").drop("_copy")
    # Written once, so that the join deals out both sides by itself and can split a long conversation.
    first = checkpointed(placed.groupBy("conv_id").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("length")))
    return placed.join(first, "conv_id").withColumn("depth", F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def _paths(turns: DataFrame, ids: DataFrame | None, stretch: int) -> DataFrame:
    """A row for each conversation and depth, 0 included: the node's digest ``k1``, ``k2``, its parent's, and the length of the last text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    short = turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit("second"), role, text).alias("h2"), F.char_length(text).cast("long").alias("chars"))
    rows = number_turns(short, "role", "h1").select("conv_id", "depth", "length", F.xxhash64("depth", "h1", "h2").alias("t1"), F.xxhash64(F.lit("second"), "depth", "h2", "h1").alias("t2"), "chars")
    zero = F.lit(0).cast("long")
    known = rows.where("depth = 1").select("conv_id", "length")
    if ids is not None:
        known = known.union(ids.where("conv_id is not null").select("conv_id", zero)).groupBy("conv_id").agg(F.max("length").alias("length"))
    rows = rows.union(known.select("conv_id", zero, "length", zero, zero, zero)).withColumn("stretch", F.floor(F.col("depth") / stretch))
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    rows = checkpointed(rows.select("*", *[F.bit_xor(t).over(within).alias(k) for t, k in (("t1", "k1"), ("t2", "k2"))]))
    # What the earlier stretches of a long conversation add; for most tables this has no rows.
    earlier = Window.partitionBy("conv_id").orderBy("stretch")
    before = rows.where(F.col("depth") % stretch == stretch - 1).select("conv_id", (F.col("stretch") + 1).alias("stretch"), *[F.bit_xor(k).over(earlier).alias(f"before_{k}") for k in KEY])
    full = [F.col(k).bitwiseXOR(F.coalesce(f"before_{k}", zero)) for k in KEY]
    ups = [k.bitwiseXOR(F.col(t)) for k, t in zip(full, ("t1", "t2"))]
    return rows.join(before, ["conv_id", "stretch"], "left").select("conv_id", "depth", "length", "stretch", "chars", full[0].alias("k1"), full[1].alias("k2"), ups[0].alias("up1"), ups[1].alias("up2"))


def _list_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its ``conv_id`` values in order, joined by commas.

    The ids are written as text where the sorted rows lie, so that the last step, which has to read the
    list of a node from start to end, gets few rows and holds none of them for long.
    """

    def keys(batch: pa.RecordBatch) -> tuple[list[tuple[int, int]], list[int]]:
        k1, k2 = (batch.column(k).to_numpy() for k in KEY)
        cuts = [0, *(np.flatnonzero((np.diff(k1) != 0) | (np.diff(k2) != 0)) + 1).tolist(), len(k1)]
        return [(int(k1[i]), int(k2[i])) for i in cuts[:-1]], cuts

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, cuts = keys(batch)
                ids = batch.column("conv_id").to_pylist()
                rows = [(*key, ids[i], ",".join(map(str, ids[i:j]))) for key, i, j in zip(found, cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*KEY, "first", "part"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k1, k2, part in zip(*(batch.column(c).to_pylist() for c in (*KEY, "part"))):
                if key == (k1, k2):
                    state.update(b"," + part.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (k1, k2), hashlib.sha256(part.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], [*KEY, "ends"])

    parts = ends.select(*KEY, "conv_id").sort(*KEY, "conv_id").mapInArrow(spell, "k1 long, k2 long, first long, part string")
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digest, "k1 long, k2 long, ends string")


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so and names the node together with
    ``depth``; ``parent_conv_id`` names its parent. ``n_convs`` conversations begin so, ``n_children``
    longer sequences follow it directly, and ``n_leaves`` nodes below it, or itself, have none.
    ``saved_tokens`` adds up over the subtree what a cache of prefixes saves: the characters of a node's
    last text for each conversation but one. ``ends_sha256`` is a digest of the conversations that end here.

    Conversation ids are whole numbers. ``ids`` may name further conversations, which have no turn and
    belong to the root alone. Null roles and texts are empty. Turns with the same number are ordered
    by role and a hash of the text, and repeated rows are turns of their own; rows without an id are
    left out. Without any conversation there is no node.
    """
    paths = checkpointed(_paths(turns, ids, stretch))
    nodes = checkpointed(
        paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "length", "chars", "up1", "up2")])
    )
    # A node's own share stands once, in the path of its smallest conversation.
    own = nodes.select("conv_id", "depth", (F.col("length") == F.col("depth")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    node = [*KEY, "up1", "up2", "depth"]
    shares = paths.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]).select("conv_id", "stretch", *node, "leaves", "saved", "length")
    # The last turn of a stretch also stands for the stretches after it.
    whole = shares.where(F.col("length") >= stretch).groupBy("conv_id", "stretch").agg(F.max_by(F.struct(*node), "depth").alias("last"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("conv_id", "stretch", "last.*", F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved")).where("leaves is not null")

    def add_up(table: pa.Table) -> pa.Table:
        keys = [table[c].to_numpy().view(np.uint64) for c in node[:4]]
        first, sums = subtree_sums(*keys, table["depth"].to_numpy(), [table[c].to_numpy() for c in ("leaves", "saved")])
        return pa.table([*(pa.array(k[first].view(np.int64)) for k in keys[:2]), *map(pa.array, sums)], [*KEY, "n_leaves", "saved_tokens"])

    shards = shares.drop("length").union(carried).groupBy(F.shiftright("conv_id", SHARD.bit_length() - 1), "stretch")
    sums = shards.applyInArrow(add_up, "k1 long, k2 long, n_leaves long, saved_tokens long")
    children = nodes.where("depth > 0").select(F.col("up1").alias("k1"), F.col("up2").alias("k2"), F.lit(1).alias("n_children"))
    ends = _list_digests(paths.where("length = depth"))
    facts = sums.unionByName(children, allowMissingColumns=True).unionByName(ends, allowMissingColumns=True)
    facts = facts.groupBy(*KEY).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.coalesce(F.max("ends"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    parents = nodes.select(F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(facts, KEY).join(parents, ["up1", "up2"], "left")
    return out.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
