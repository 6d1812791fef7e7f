"""Joins on explicit keys: suffixes for clashing columns, differently named keys, folds over many
tables, label-aligned arithmetic, reindexing, side-by-side concatenation and membership flags.

Keys may be matched null-safely (``null_safe=True``), the way table merges in data-frame
libraries treat a null key as a value; grouping operators keep null groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_condition(a: DataFrame, b: DataFrame, left: list[str], right: list[str], null_safe: bool) -> Column:
    conds = [a[l].eqNullSafe(b[r]) if null_safe else a[l] == b[r] for l, r in zip(left, right)]
    return reduce(lambda x, y: x & y, conds)


def join_with_suffixes(a: DataFrame, b: DataFrame, on: list[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False) -> DataFrame:
    """Join on shared key columns; other columns present on both sides get the suffixes.

    The key columns appear once (coalesced for outer joins).
    """
    clash = (set(a.columns) & set(b.columns)) - set(on)
    la = a.select(*[F.col(c).alias(c + suffixes[0] if c in clash else c) for c in a.columns])
    rb = b.select(*[F.col(c).alias(f"_r_{c}" if c in on else (c + suffixes[1] if c in clash else c)) for c in b.columns])
    cond = _key_condition(la, rb, on, [f"_r_{k}" for k in on], null_safe)
    joined = la.join(rb, cond, how)
    keys = [F.coalesce(la[k], rb[f"_r_{k}"]).alias(k) if how in ("full", "outer", "right") else la[k] for k in on]
    rest = [c for c in joined.columns if c not in on and not c.startswith("_r_")]
    return joined.select(*keys, *rest)


def join_named_keys(a: DataFrame, b: DataFrame, left_on: list[str], right_on: list[str], how: str = "inner",
                    null_safe: bool = False) -> DataFrame:
    """Join where the keys have different names on each side; both key columns are kept."""
    return a.join(b, _key_condition(a, b, left_on, right_on, null_safe), how)


def join_many(base: DataFrame, others: list[DataFrame], on: list[str], how: str = "left") -> DataFrame:
    """Join a list of tables to ``base`` on the same key, one after another."""
    return reduce(lambda acc, df: acc.join(df, on, how), others, base)


def aligned_arithmetic(a: DataFrame, b: DataFrame, keys: list[str], value: str, op: str = "+",
                       fill_value: float | None = None, name: str | None = None) -> DataFrame:
    """Combine two keyed value columns by label (full outer join on ``keys``).

    A key missing on one side gives null, or uses ``fill_value`` for that side when given.
    """
    left = a.select(*keys, F.col(value).alias("_a"))
    right = b.select(*keys, F.col(value).alias("_b"))
    joined = left.join(right, keys, "full")
    x, y = F.col("_a"), F.col("_b")
    if fill_value is not None:
        x, y = F.coalesce(x, F.lit(fill_value)), F.coalesce(y, F.lit(fill_value))
    ops = {"+": x + y, "-": x - y, "*": x * y, "/": F.try_divide(x, y)}
    return joined.select(*keys, ops[op].alias(name or value))


def reindex(labels: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
    """Conform ``df`` to the rows of ``labels``: every label kept, unknown labels get nulls."""
    return labels.select(*keys).join(df, keys, "left")


def concat_columns(frames: dict[str, DataFrame], keys: list[str], how: str = "full") -> DataFrame:
    """Side by side on ``keys``: each table's other columns prefixed with its name and ``_``."""
    prefixed = [df.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c not in keys]) for name, df in frames.items()]
    return reduce(lambda acc, df: acc.join(df, keys, how), prefixed)


def join_group_stats(df: DataFrame, by: list[str], cols: list[str], stat: str = "avg", prefix: str = "mean_") -> DataFrame:
    """Attach each group's statistic of ``cols`` to every row, as prefixed columns.

    A null key is a group of its own, so the join back matches keys null-safely.
    """
    fn = getattr(F, stat)
    stats = df.groupBy(*by).agg(*[fn(c).alias(prefix + c) for c in cols])
    renamed = stats.select(*[F.col(b).alias(f"_g_{b}") for b in by], *[prefix + c for c in cols])
    cond = reduce(lambda x, y: x & y, [df[b].eqNullSafe(renamed[f"_g_{b}"]) for b in by])
    return df.join(renamed, cond, "left").drop(*[f"_g_{b}" for b in by])


def membership(df: DataFrame, col: str, other: DataFrame, other_col: str, flag: str | None = None) -> DataFrame:
    """Rows whose value is in ``other`` (a semi join), or, with ``flag``, every row with a flag column."""
    values = other.select(F.col(other_col).alias(col)).where(F.col(col).isNotNull())
    if flag is None:
        return df.join(values, col, "left_semi")
    marks = values.distinct().withColumn(flag, F.lit(True))
    return df.join(marks, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
