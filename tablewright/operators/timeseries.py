"""Keyed time-series operators.

Every operator takes ``by`` (series keys) and ``order`` (the time column), so one
call handles any number of series in parallel: each series is one window
partition, and the only shuffle is the one that clusters rows by ``by``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(by: list[str], order: list[str]):
    return Window.partitionBy(*by).orderBy(*order)


def returns(df: DataFrame, by: list[str], order: list[str], value: str = "close") -> DataFrame:
    """prev, diff, simple and log return, gain flag against the previous row of each series."""
    v = F.col(value)
    prev = F.lag(v).over(_w(by, order))
    out = df.withColumn("prev_" + value, prev)
    p = F.col("prev_" + value)
    diff = v - p
    ratio = F.try_divide(v, p)
    return (
        out.withColumn("diff", diff)
        .withColumn("simple_return", F.when((p != 0) & (ratio > 0), F.try_divide(F.col("diff"), p)))
        .withColumn("log_return", F.when((p != 0) & (ratio > 0), F.log(ratio)))
        .withColumn("gain", F.when(F.col("diff").isNotNull(), F.col("diff") > 0))
    )


def trailing_full_mean(df: DataFrame, by: list[str], order: list[str], value: str, n: int, name: str) -> DataFrame:
    """Mean of this row and the ``n - 1`` before it, only where all ``n`` exist and are non-null."""
    frame = _w(by, order).rowsBetween(1 - n, 0)
    return df.withColumn(name, F.when(F.count(value).over(frame) == n, F.avg(value).over(frame)))


def exp_weights(n: int) -> list[float]:
    """Weights exp(-1 + j / (n - 1)) for j = 0..n-1 (oldest first), normalised to sum 1."""
    raw = [math.exp(-1.0 + j / (n - 1)) for j in range(n)] if n > 1 else [1.0]
    total = sum(raw)
    return [r / total for r in raw]


def weighted_window(df: DataFrame, by: list[str], order: list[str], value: str, weights: list[float], name: str) -> DataFrame:
    """Finite weighted sum over the last ``len(weights)`` rows, weights oldest first.

    Null unless every row of the window exists with a non-null value.
    """
    n = len(weights)
    w = _w(by, order)
    terms = [F.lit(weights[j]) * F.lag(value, n - 1 - j).over(w) for j in range(n)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.withColumn(name, total)


def bollinger(df: DataFrame, by: list[str], order: list[str], value: str, n: int = 5, width: float = 2.0) -> DataFrame:
    """Trailing ``n``-row mean and population deviation bands; ``inside`` is strict."""
    frame = _w(by, order).rowsBetween(1 - n, 0)
    full = F.count(value).over(frame) == n
    v = F.col(value)
    out = (
        df.withColumn("middle", F.when(full, F.avg(value).over(frame)))
        .withColumn("_dev", F.when(full, F.stddev_pop(value).over(frame)))
        .withColumn("upper", F.col("middle") + width * F.col("_dev"))
        .withColumn("lower", F.col("middle") - width * F.col("_dev"))
        .withColumn("inside", F.when(F.col("middle").isNotNull(), (F.col("lower") < v) & (v < F.col("upper"))))
    )
    wg = Window.partitionBy(*by)
    share = F.try_divide(F.count(F.when(F.col("inside"), 1)).over(wg).cast("double"), F.count("middle").over(wg).cast("double"))
    return out.withColumn("inside_share", share).drop("_dev")


def true_range(df: DataFrame, by: list[str], order: list[str], high: str = "high", low: str = "low", close: str = "close", three_term: bool = True) -> DataFrame:
    """Range widened by the previous close; null without a previous close.

    ``three_term=False`` gives the two-term form max(h - l, h - pc).
    """
    pc = F.lag(close).over(_w(by, order))
    out = df.withColumn("prev_close", pc)
    h, l, p = F.col(high), F.col(low), F.col("prev_close")
    terms = [h - l, h - p] + ([p - l] if three_term else [])
    ok = h.isNotNull() & l.isNotNull() & p.isNotNull()
    return out.withColumn("true_range", F.when(ok, F.greatest(*terms)))


def average_true_range(df: DataFrame, by: list[str], order: str, tr: str = "true_range", n: int = 20) -> DataFrame:
    """ATR over each series' last ``n`` non-null values, seeded by their mean.

    The recursion a_i = ((n - 1) a_(i-1) + TR_i) / n unrolls to a fixed linear
    combination, so the whole thing is one grouped aggregate:
    a_n = mean * r^(n-1) + sum_(i>=2) TR_i r^(n-i) / n with r = (n - 1) / n.
    A series with fewer values has neither a last day nor an ATR.
    """
    r = (n - 1) / n
    recent = df.where(F.col(tr).isNotNull()).withColumn(
        "_j", F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order).desc()))
    ).where(F.col("_j") <= n)
    weight = F.when(F.col("_j") < n, F.pow(F.lit(r), F.col("_j") - 1) / n).otherwise(F.lit(0.0))
    agg = recent.groupBy(*by).agg(
        F.count("*").alias("_k"),
        F.avg(tr).alias("_mean"),
        F.sum(weight * F.col(tr)).alias("_tail"),
        F.max(order).alias("_last"),
    )
    full = F.col("_k") == n
    atr = F.when(full, F.col("_mean") * F.lit(r ** (n - 1)) + F.col("_tail"))
    return agg.select(*by, F.when(full, F.col("_last")).alias("last_" + order), atr.alias("atr"))


def running_totals(df: DataFrame, by: list[str], order: list[str], sum_col: str, factor_col: str) -> DataFrame:
    """Running sum of ``sum_col`` and running product of (1 + ``factor_col``), nulls skipped."""
    frame = _w(by, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cum_" + sum_col, F.sum(sum_col).over(frame)).withColumn(
        "growth", F.coalesce(F.product(F.lit(1.0) + F.col(factor_col)).over(frame), F.lit(1.0))
    )


def walk_stats(df: DataFrame, by: list[str], order: list[str], move: str, k: int) -> DataFrame:
    """Steps of +1 (move > 0) and -1, their running sum, its extremes and first crossing of +-k."""
    moves = df.where(F.col(move).isNotNull())
    w = _w(by, order)
    walked = (
        moves.withColumn("_step", F.when(F.col(move) > 0, 1).otherwise(-1))
        .withColumn("_walk", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.row_number().over(w) - 1)
    )
    return walked.groupBy(*by).agg(
        F.count("*").alias("steps"),
        F.min("_walk").cast("bigint").alias("walk_min"),
        F.max("_walk").cast("bigint").alias("walk_max"),
        F.max_by("_walk", "_n").cast("bigint").alias("walk_final"),
        F.min(F.when(F.abs(F.col("_walk")) >= k, F.col("_n"))).cast("bigint").alias("crossing_step"),
    )


def crossover_backtest(df: DataFrame, by: list[str], order: list[str], value: str, short: int = 5, long: int = 20) -> DataFrame:
    """Per series: what holding it only after bars with a short mean above the long mean would have earned.

    The short mean must exceed the long one by more than a billionth, so that rounding never trades.
    ``worst_fall`` is the greatest loss from an earlier peak of the strategy, as a share of that peak.
    """
    w = _w(by, order)
    v = F.col(value)
    long_mean = F.avg(v).over(w.rowsBetween(1 - long, 0))
    above = F.avg(v).over(w.rowsBetween(1 - short, 0)) - long_mean > long_mean * 1e-9
    signalled = df.withColumn("_n", F.row_number().over(w)).withColumn("_signal", ((F.col("_n") >= long) & above).cast("int"))
    held = F.lag("_signal", 1, 0).over(w)
    until = w.rowsBetween(Window.unboundedPreceding, 0)
    worth = (
        signalled.withColumn("_trade", F.col("_signal") != held)
        .withColumn("_step", F.when(held == 1, v / F.lag(v).over(w)).otherwise(1.0))
        .withColumn("_worth", F.product("_step").over(until))
        .withColumn("_peak", F.max("_worth").over(until))
    )
    return worth.groupBy(*by).agg(
        F.count("*").alias("bars"),
        F.count_if("_trade").alias("trades"),
        (F.max_by("_worth", "_n") - 1).alias("strategy_return"),
        (F.max_by(v, "_n") / F.min_by(v, "_n") - 1).alias("hold_return"),
        F.max((F.col("_peak") - F.col("_worth")) / F.col("_peak")).alias("worst_fall"),
    )


def linear_trend(df: DataFrame, by: list[str], t: str, y: str, prefix: str) -> DataFrame:
    """Per-series least-squares line y = slope * t + intercept, as window columns."""
    wg = Window.partitionBy(*by)
    return df.withColumn(prefix + "_slope", F.regr_slope(y, t).over(wg)).withColumn(
        prefix + "_intercept", F.regr_intercept(y, t).over(wg)
    )


def ar_fit(df: DataFrame, by: list[str], order: str, value: str, n_lags: int = 5) -> DataFrame:
    """Per-series least-norm fit of ``n_lags`` lag coefficients on the latest values and the next-value forecast.

    Only the last ``2 * n_lags`` non-null values of each series are needed. They are put into one
    array per series, and NumPy solves the small systems of a whole batch at once.
    """
    need = 2 * n_lags
    recent = (
        df.where(F.col(value).isNotNull())
        .withColumn("_j", F.row_number().over(Window.partitionBy(*by).orderBy(F.col(order).desc())))
        .where(F.col("_j") <= need)
        .groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_j", F.col(value).cast("double").alias("v")))).alias("_last"))
        .select(*by, F.col("_last.v").alias("_last"))  # newest first
    )
    keys = ", ".join(f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by)
    lag = np.arange(n_lags)[:, None] + np.arange(1, n_lags + 1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[by].copy()
            out["coef"], out["forecast"] = None, np.nan
            full = pdf["_last"].map(len).to_numpy() == need
            if full.any():
                values = np.stack(pdf["_last"][full].to_numpy())
                x = (np.linalg.pinv(values[:, lag], rcond=n_lags * np.finfo(float).eps) @ values[:, :n_lags, None])[:, :, 0]
                out.loc[full, "coef"] = pd.Series(list(x), index=out.index[full], dtype=object)
                out.loc[full, "forecast"] = (x * values[:, :n_lags]).sum(axis=1)
            yield out

    fitted = recent.mapInPandas(fit, f"{keys}, coef array<double>, forecast double")
    return fitted.withColumn("forecast", F.when(F.col("coef").isNotNull(), F.col("forecast")))
