"""Numeric helpers with explicit null behaviour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def greatest_strict(*cols: Column) -> Column:
    """Element-wise maximum that is null when any input is null (Spark's greatest skips nulls)."""
    ok = None
    for c in cols:
        ok = c.isNotNull() if ok is None else ok & c.isNotNull()
    return F.when(ok, F.greatest(*cols))


def modf(c: Column) -> tuple[Column, Column]:
    """Signed fractional and whole parts: x = whole + frac, both with the sign of x."""
    frac = c % 1
    return frac, c - frac


def seeded_uniform(seed: int, *keys: str) -> Column:
    """A reproducible uniform [0, 1) draw from the row's keys (independent of partitioning)."""
    from .hashing import hash_to_int, seeded_hash

    return hash_to_int(seeded_hash(seed, *keys), 13) / float(16 ** 13)


def seeded_normal(seed: int, *keys: str) -> Column:
    """A reproducible standard normal draw (Box-Muller on two keyed uniforms)."""
    u1 = seeded_uniform(seed, *keys)
    u2 = seeded_uniform(seed + 1, *keys)
    return F.sqrt(-2 * F.log(F.lit(1.0) - u1)) * F.cos(2 * 3.141592653589793 * u2)
