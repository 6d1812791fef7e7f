"""Tall-matrix algebra over a table of fixed-length vectors.

The table is tall (many rows) and narrow (d columns), so each operator reduces
partitions to d x d pieces with NumPy inside the tasks and combines the pieces:
cross products are summed by (i, j) in a shuffle of d * d rows per batch, and R
factors are stacked and re-factored in a two-level tree. Only d x d matrices
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_vectors(df: DataFrame, vec: str, dim: int, label: str | None = None, classes: int | None = None) -> DataFrame:
    """Rows whose vector is non-null, exactly ``dim`` long and holds no null (and, with ``label``, a label in range)."""
    ok = F.col(vec).isNotNull() & (F.size(vec) == dim) & F.forall(vec, lambda x: x.isNotNull())
    if label is not None:
        ok = ok & F.col(label).isNotNull() & (F.col(label) >= 0) & (F.col(label) < classes)
    return df.where(ok)


def _matrix(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    parts = []
    for c in cols:
        first = pdf[c].iloc[0] if len(pdf) else None
        if isinstance(first, (list, np.ndarray)):
            parts.append(np.stack(pdf[c].to_numpy()).astype(np.float64))
        else:
            parts.append(pdf[c].to_numpy(dtype=np.float64).reshape(-1, 1))
    return np.hstack(parts) if parts else np.zeros((len(pdf), 0))


def design(df: DataFrame, vec: str, intercept: bool = False, target: str | None = None) -> tuple[DataFrame, list[str]]:
    """Columns of the design matrix: optional ones, the vector, optional target (as doubles)."""
    cols = []
    out = df
    if intercept:
        out = out.withColumn("_one", F.lit(1.0))
        cols.append("_one")
    out = out.withColumn("_x", F.col(vec).cast("array<double>"))
    cols.append("_x")
    if target is not None:
        out = out.withColumn("_y", F.col(target).cast("double"))
        cols.append("_y")
    return out.select(*cols), cols


def cross_product(df: DataFrame, cols: list[str], d: int) -> DataFrame:
    """X^T X as (i, j, value) rows: per-batch NumPy products summed by (i, j)."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((d, d))
        for pdf in batches:
            if len(pdf):
                x = _matrix(pdf, cols)
                acc += x.T @ x
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "value": acc.ravel()})

    parts = df.mapInPandas(partial, "i int, j int, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def _r_of(x: np.ndarray, d: int) -> np.ndarray:
    if x.shape[0] == 0:
        return np.zeros((0, d))
    r = np.linalg.qr(x, mode="r")
    return r


def tall_r(df: DataFrame, cols: list[str], d: int, fan_in: int = 64) -> np.ndarray:
    """R factor (d x d, upper triangular, non-negative diagonal) with R^T R = X^T X.

    Each partition factors its rows; partial R's are stacked ``fan_in`` at a time and factored
    again, level by level, until one level is left for the driver to merge.
    """

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack = np.zeros((0, d))
        for pdf in batches:
            if len(pdf):
                stack = _r_of(np.vstack([stack, _matrix(pdf, cols)]), d)
        if len(stack):  # pandas takes a column without rows for numbers, not for lists
            yield pd.DataFrame({"row": [list(map(float, r)) for r in stack]})

    partial = df.mapInPandas(local, "row array<double>")
    stacks = df.rdd.getNumPartitions()
    level = partial.withColumn("_g", F.spark_partition_id())

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.array([np.asarray(r, dtype=np.float64) for r in pdf["row"]]) if len(pdf) else np.zeros((0, d))
        r = _r_of(rows, d)
        return pd.DataFrame({"row": [list(map(float, x)) for x in r], "_g": pdf["_g"].iloc[0]})

    while stacks > fan_in:
        level = level.withColumn("_g", F.floor(F.col("_g") / fan_in).cast("int")).groupBy("_g").applyInPandas(merge, "row array<double>, _g int")
        stacks = -(-stacks // fan_in)
    merged = level.collect()
    rows = np.array([r["row"] for r in merged], dtype=np.float64) if merged else np.zeros((0, d))
    r = _r_of(rows, d)
    if r.shape[0] < d:
        r = np.vstack([r, np.zeros((d - r.shape[0], d))])
    signs = np.where(np.diag(r) < 0, -1.0, 1.0)
    return np.triu(r * signs[:, None])


def least_squares(df: DataFrame, vec: str, target: str, intercept: bool = True) -> tuple[np.ndarray, int]:
    """Least-norm least-squares coefficients of ``target`` on the vector (intercept first).

    Uses the R factor of [X, y]: with R = [[R11, r], [0, rho]], the normal
    equations become R11^T R11 b = R11^T r, solved by a pseudo-inverse so that a
    rank-deficient design still gets the solution of least norm.
    """
    dm, cols = design(df, vec, intercept, target)
    first = df.select(F.size(vec).alias("n")).first()
    width = (first["n"] if first else 0) + (1 if intercept else 0)
    rows = df.count()
    r = tall_r(dm, cols, width + 1)
    r11, rhs = r[:width, :width], r[:width, width]
    coef = np.linalg.pinv(r11) @ rhs
    return coef, rows


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse or dense product of (i, k, value) and (k, j, value) tables: join on k, sum by (i, j)."""
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("value").alias("_a"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("value").alias("_b"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("value"))


def embedding_lookup(ids: DataFrame, id_col: str, table: DataFrame, key: str, vec: str) -> DataFrame:
    """Each id with its vector from an embedding table (a join; unknown ids get null)."""
    return ids.join(table.select(F.col(key).alias(id_col), vec), id_col, "left")
