"""Histograms whose bins grow with the value, for percentiles with a bounded relative error.

A bin reaches from one power of a base slightly above 1 to the next, so any value in it is close
to the bin's middle. The number of bins depends on the range of the values, not on how many
there are, and two histograms merge by adding their counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .aggregate import with_group_columns
from .udfs import Reduction


HISTOGRAM = "struct<n bigint, least double, greatest double, bins array<struct<middle double, n bigint>>>"


#: Counts by bin number (0 for zero, and one number with the value's sign for each power of the base), the least and the greatest value.
LogBins = tuple[dict[int, int], float, float]


def log_histogram(error: float = 0.009) -> Reduction:
    """Histograms of the type ``HISTOGRAM``, with bins in ascending order; a value is within the share ``error`` of its bin's middle."""
    base, origin = np.log((1 + error) / (1 - error)), 1_000_000

    def add(state: LogBins, values: np.ndarray) -> LogBins:
        size = np.abs(values.astype(float))
        power = np.ceil(np.log(np.where(size > 0, size, 1)) / base) + origin
        numbers, n = np.unique((np.sign(values) * np.where(size > 0, power, 0)).astype(np.int64), return_counts=True)
        return merge(state, (dict(zip(numbers.tolist(), n.tolist())), float(values.min()), float(values.max())))

    def merge(one: LogBins, two: LogBins) -> LogBins:
        counts = one[0]
        for number, n in two[0].items():
            counts[number] = counts.get(number, 0) + n
        return counts, min(one[1], two[1]), max(one[2], two[2])

    def middle(number: int) -> float:
        return float(np.sign(number) * np.exp((abs(number) - origin) * base) * (1 - error)) if number else 0.0

    def finish(state: LogBins) -> tuple:
        counts, least, greatest = state
        return sum(counts.values()), least, greatest, [(middle(number), counts[number]) for number in sorted(counts)]

    return Reduction(lambda: ({}, np.inf, -np.inf), add, merge, finish)


def merged_percentiles(histograms: DataFrame, by: list[str], column: str, percents: list[int]) -> DataFrame:
    """``by``, ``n``, ``least``, ``greatest`` and an estimate ``p<percent>`` of each percentile over all histograms of a group."""
    whole = histograms.groupBy(*by).agg(F.sum(f"{column}.n").alias("n"), F.min(f"{column}.least").alias("least"), F.max(f"{column}.greatest").alias("greatest"))
    bins = histograms.select(*by, F.inline(f"{column}.bins").alias("middle", "count")).groupBy(*by, "middle").agg(F.sum("count").alias("count"))
    until = F.sum("count").over(Window.partitionBy(*by).orderBy("middle"))
    found = with_group_columns(bins.withColumn("until", until), whole, by)
    place = [F.ceil(F.col("n") * p / 100) for p in percents]
    return found.groupBy(*by, "n", "least", "greatest").agg(*[F.min(F.when(F.col("until") >= at, F.col("middle"))).alias(f"p{p}") for at, p in zip(place, percents)])
