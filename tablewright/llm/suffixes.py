"""Suffix arrays, and a run-length index that finds repeats in repetitive texts."""

from __future__ import annotations

import numpy as np

#: A byte that UTF-8 never uses, so it can end each text.
END = 0xFF


def suffix_array(symbols: np.ndarray, depth: int, width: int = 1) -> np.ndarray:
    """Positions in the order of the ``depth`` symbols from them on, by prefix doubling.

    A suffix that ends early comes before those that go on. The rank of a position is the first
    slot of its group of equals; each round sorts only positions that still have equals. A symbol
    may stand for the ``width`` places from its own on, which saves the first rounds.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    rank, slots, keys = np.zeros(n, np.int64), np.arange(n), symbols[order]
    while n:
        head = np.ones(len(slots), bool)
        head[1:] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))] + 1
        alone = head.copy()
        alone[:-1] &= head[1:]
        slots = slots[~alone]
        if width >= depth or not len(slots):
            break
        step = min(width, depth - width)
        at = order[slots]
        after = np.where(at + step < n, rank[np.minimum(at + step, n - 1)], 0)
        keys = rank[at] * (n + 1) + after
        turn = np.argsort(keys)
        keys, order[slots] = keys[turn], at[turn]
        width += step
    return order


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes agree from each place in ``a`` and its partner in ``b`` on."""
    length, active = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(active):
        x, y = a[active] + length[active], b[active] + length[active]
        inside = np.maximum(x, y) < len(text)
        same = inside & (text[np.minimum(x, len(text) - 1)] == text[np.minimum(y, len(text) - 1)])
        active = active[same]
        length[active] += 1
    return length


class RunLengthIndex:
    """The Burrows-Wheeler transform of a text as runs of equal bytes, with a sample at each run's end.

    In a repetitive text the runs are few. A sample holds two neighbours in suffix order, the end of
    one run and the start of the next, and the length of their match. Inside a run, going on by
    one byte shortens a match by one, so the samples give every suffix's match with its neighbour.
    """

    def __init__(self, text: np.ndarray) -> None:
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)
        self.order = suffix_array(eights, len(text), 8)
        before = text[self.order - 1].astype(np.int16)
        before[self.order == 0] = -1
        self.run_starts = np.flatnonzero(np.diff(before, prepend=-2))
        ends = self.order[self.run_starts[1:] - 1]
        self.samples = self.order[self.run_starts]
        self.matches = np.concatenate([np.zeros(min(1, len(text)), np.int64), common_prefixes(text, self.samples[1:], ends)])

    def matching_statistics(self) -> np.ndarray:
        """For each place of the text, how long it matches its neighbour in suffix order."""
        at = np.full(len(self.order), -1)
        at[self.samples] = self.samples
        length = np.zeros(len(self.order), np.int64)
        length[self.samples] = self.matches
        source = np.maximum.accumulate(at)
        return length[source] - (np.arange(len(self.order)) - source)

    def repeated(self, width: int) -> np.ndarray:
        """Whether the ``width`` bytes from each place on also start at an earlier place."""
        if not len(self.order):
            return np.zeros(0, bool)
        heads = np.flatnonzero(self.matching_statistics()[self.order] < width)
        earliest = np.repeat(np.minimum.reduceat(self.order, heads), np.diff(np.append(heads, len(self.order))))
        out = np.zeros(len(self.order), bool)
        out[self.order] = earliest < self.order
        return out
