"""Sorting, top-n per group and seeded, reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_to_int, seeded_hash
from .positions import global_positions


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ``rank`` counts from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """Global top ``n``: per-partition top-n then a merge (no full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def with_draw_hash(df: DataFrame, seed: int, key_cols: list[str], name: str = "draw_hash") -> DataFrame:
    return df.withColumn(name, seeded_hash(seed, *key_cols))


def sample_exact(df: DataFrame, seed: int, key_cols: list[str], n: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the ``n`` smallest seeded hashes."""
    return with_draw_hash(df, seed, key_cols).orderBy("draw_hash", *key_cols).limit(n)


def sample_per_group(df: DataFrame, seed: int, by: list[str], key_cols: list[str], n: int, pick: str = "pick") -> DataFrame:
    """``n`` rows of each group with the smallest seeded hash; ``pick`` counts from 1."""
    hashed = with_draw_hash(df, seed, key_cols, "_h")
    return top_n_per_group(hashed, by, [F.col("_h"), *[F.col(c) for c in key_cols]], n, pick).drop("_h")


def shuffle_rows(df: DataFrame, seed: int, key_cols: list[str], position: str = "position") -> DataFrame:
    """A seeded random permutation: each row's 0-based rank by its seeded hash."""
    hashed = with_draw_hash(df, seed, key_cols, "_h")
    return global_positions(hashed, [F.col("_h"), *[F.col(c) for c in key_cols]], position).drop("_h")


def bootstrap_rows(df: DataFrame, seed: int, order: list[str], n: int, draw: str = "draw") -> DataFrame:
    """Exactly ``n`` draws with replacement.

    Rows are numbered 0..N-1 in ``order``; draw ``j`` takes row
    ``int(md5('seed|j')[:15], 16) mod N``. Draws are generated by ``spark.range``
    and joined to the numbered rows on position.
    """
    spark = df.sparkSession
    numbered = global_positions(df, [F.col(c) for c in order], "_pos")
    total = numbered.count()
    if total == 0 or n <= 0:
        return numbered.drop("_pos").withColumn(draw, F.lit(None).cast("int")).limit(0)
    draws = spark.range(n).select(
        F.col("id").cast("int").alias(draw),
        F.pmod(hash_to_int(seeded_hash(seed, F.col("id"))), F.lit(total)).alias("_pos"),
    )
    return draws.join(numbered, "_pos").drop("_pos")


def order_statistic(df: DataFrame, value: str, p: float) -> DataFrame:
    """One row: n, the value at 0-based position floor(p * n) (capped at n - 1) and the median.

    Both come from the distributed positions, so no group is held in memory.
    """
    # Equal values may stand in any order; a running number lets them spread over several tasks.
    vals = df.where(F.col(value).isNotNull()).select(value, F.monotonically_increasing_id().alias("_tie"))
    positioned = global_positions(vals, [F.col(value), F.col("_tie")], "_pos")
    n = positioned.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None)], "n bigint, value double, median double")
    k = min(int(p * n), n - 1)
    lo, hi = (n - 1) // 2, n // 2
    picked = positioned.where(F.col("_pos").isin(k, lo, hi))
    return picked.agg(
        F.lit(n).cast("bigint").alias("n"),
        F.max(F.when(F.col("_pos") == k, F.col(value))).cast("double").alias("value"),
        ((F.max(F.when(F.col("_pos") == lo, F.col(value))) + F.max(F.when(F.col("_pos") == hi, F.col(value)))) / 2).alias("median"),
    )
