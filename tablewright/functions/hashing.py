"""Seeded, partition-independent pseudo-random draws from MD5 of a key text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """Lower-case hex MD5 of ``'seed|c1|c2...'`` (values in their decimal text form)."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def hash_to_int(hex_col: Column, digits: int = 15) -> Column:
    """The first ``digits`` hex digits of a hash read as a non-negative integer."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("bigint")
