"""Grouped statistics, margins and crosstabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

#: A quantile sketch is off by at most one part in so many of its group's rows.
SKETCH_ACCURACY = 10_000


def near_quantiles(df: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """How often each value stands in its group (``by``, ``_v``, ``_n``), with values away from all ``shares`` put together.

    A sketch, which combines on all tasks, brackets each share of a large group. Values between two
    brackets count for the last value of the lower one, so running counts inside the brackets stay exact.
    """
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    margin = 4 / SKETCH_ACCURACY  # four times the sketch's largest error
    ends = [*[max(s - margin, 0.0) for s in shares], *[min(s + margin, 1.0) for s in shares]]
    sketch = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.percentile_approx("_v", ends, SKETCH_ACCURACY).alias("_ends"))
    small = F.col("_rows") <= SKETCH_ACCURACY
    low = [F.when(small, F.col("_min")).otherwise(F.get("_ends", i)) for i in range(len(shares))]
    high = [F.when(small, F.col("_max")).otherwise(F.get("_ends", len(shares) + i)) for i in range(len(shares))]
    bounds = checkpointed(sketch.select(*by, "_min", F.array(*low).alias("_low"), F.array(*high).alias("_high")))
    placed = with_group_columns(rows, bounds, by)
    v, inside, below = F.col("_v"), F.lit(False), F.col("_min")
    for i in range(len(shares)):
        inside = inside | v.between(F.get("_low", i), F.get("_high", i))
        below = F.greatest(below, F.when(F.get("_high", i) < v, F.get("_high", i)))
    return placed.select(*by, F.when(inside, v).otherwise(below).alias("_v")).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))


def grouped_quantiles(df: DataFrame, by: list[str], value: str, shares: list[float], name: str = "quantiles") -> DataFrame:
    """``by`` and an array of the exact interpolated quantiles of ``value`` at ``shares``, per group with a value.

    NaN counts as missing. Of a large group only the values near the quantiles are sorted: running
    counts over them show where each quantile lies.
    """
    counted = near_quantiles(df, by, value, shares)
    group = Window.partitionBy(*by)
    until = F.sum("_n").over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counted.withColumn("_until", until).withColumn("_last", F.sum("_n").over(group) - 1)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_until") > place) & (F.col("_until") - F.col("_n") <= place), F.col("_v")))

    found = []
    for share in shares:
        place = F.col("_last") * F.lit(float(share))
        low, high = at(F.floor(place)), at(F.ceil(place))
        found.append(low + (high - low) * F.max(place - F.floor(place)))
    return placed.groupBy(*by).agg(F.array(*found).alias(name))


def with_group_columns(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, which has one row per group; null keys match each other."""
    renamed = right.withColumnsRenamed({c: f"_of_{c}" for c in by})
    match = F.lit(True)
    for c in by:
        match = match & left[c].eqNullSafe(renamed[f"_of_{c}"])
    return left.join(renamed, match, "left").drop(*[f"_of_{c}" for c in by])


def describe(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per group."""
    v = F.col(value)
    stats = df.groupBy(*by).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = grouped_quantiles(df, by, value, [0.25, 0.5, 0.75], "_q")
    return with_group_columns(stats, quartiles, by).select(
        *by, "count", "mean", "std", "min", *[F.get("_q", i).alias(q) for i, q in enumerate(("q25", "q50", "q75"))], "max"
    )


def global_stats(df: DataFrame, value: str) -> DataFrame:
    """Sum, mean, extremes, range, mid-range, population variance and deviation, and sign tests."""
    v = F.col(value)
    agg = df.agg(
        F.count("*").alias("rows"),
        F.sum(v).alias("total"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.var_pop(v).alias("var_pop"),
        F.stddev_pop(v).alias("std_pop"),
        F.count_if(v > 0).alias("positive"),
        F.coalesce(F.bool_or(v < 0), F.lit(False)).alias("any_refund"),
        F.coalesce(F.bool_and(v > 0), F.lit(True)).alias("all_positive"),
    )
    return agg.select(
        "rows", "total", "mean", "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        ((F.col("max") + F.col("min")) / 2).alias("mid_range"),
        "var_pop", "std_pop", "positive", "any_refund", "all_positive",
    )


def count_by_with_total(df: DataFrame, row_key: str, measures: dict[str, Column], total_label: str = "All") -> DataFrame:
    """Grouped measures per ``row_key`` plus a final total row labelled ``total_label``.

    A rollup computes both in one aggregation; the total comes from the raw rows,
    not from the cells.
    """
    agg = df.rollup(row_key).agg(*[m.alias(n) for n, m in measures.items()], F.grouping(row_key).alias("_g"))
    labelled = agg.withColumn(row_key, F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col(row_key).cast("string")))
    return labelled.orderBy("_g", row_key).drop("_g")


def value_counts(df: DataFrame, col: str, n: int | None = None) -> DataFrame:
    """Frequencies of ``col`` in descending order (ties by value), nulls dropped; top ``n`` when given."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("count"))
    ordered = counts.orderBy(F.desc("count"), F.asc(col))
    return ordered.limit(n) if n else ordered


def multi_agg(df: DataFrame, by: list[str], spec: dict[str, list[str]]) -> DataFrame:
    """Several named aggregates per column, named ``<col>_<agg>`` (std and var are sample statistics)."""
    names = {"mean": "avg", "std": "stddev_samp", "var": "var_samp", "size": "count"}
    aggs = [getattr(F, names.get(a, a))(c).alias(f"{c}_{a}") for c, fns in spec.items() for a in fns]
    return df.groupBy(*by).agg(*aggs)


def weighted_mean(df: DataFrame, by: list[str], x: str, w: str, name: str = "weighted_mean") -> DataFrame:
    """sum(w * x) / sum(w) per group over rows where both are non-null; null when the weights sum to 0."""
    ok = F.col(x).isNotNull() & F.col(w).isNotNull()
    return df.groupBy(*by).agg(
        F.try_divide(F.sum(F.when(ok, F.col(w) * F.col(x))), F.sum(F.when(ok, F.col(w)))).alias(name)
    )


def extreme_rows(df: DataFrame, by: list[str], value: str, tie: str, fields: list[str], largest: bool = True) -> DataFrame:
    """Per group, the row holding the largest (or smallest) ``value``; ties go to the smallest ``tie``."""
    order = F.struct(F.col(value), (-F.col(tie)) if largest else F.col(tie))
    pick = F.max_by if largest else F.min_by
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*by).agg(*[pick(F.col(f), order).alias(f) for f in fields], (F.max if largest else F.min)(value).alias(value))


def collect_by_key(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Key to the sorted list of its values (built map-side, merged after the shuffle)."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))


def crosstab(df: DataFrame, rows: list[str], col: str, values: list, total: str = "All") -> DataFrame:
    """Row counts by ``rows`` x ``col`` (fixed column values) with an ``All`` column and an ``All`` row.

    Empty cells are 0; margins are counted from the raw rows by a rollup.
    """
    cells = [F.count_if(F.col(col) == v).alias(str(v)) for v in values]
    agg = df.rollup(*rows).agg(*cells, F.count("*").alias(total), F.grouping_id().alias("_g"))
    full = (1 << len(rows)) - 1
    kept = agg.where((F.col("_g") == 0) | (F.col("_g") == full))
    labelled = kept.select(
        *[F.when(F.col("_g") == full, F.lit(total)).otherwise(F.col(r).cast("string")).alias(r) for r in rows],
        *[str(v) for v in values], total, "_g",
    )
    return labelled.orderBy("_g", *rows).drop("_g")


def column_group_agg(df: DataFrame, keys: list[str], groups: dict[str, list[str]], how: str = "sum") -> DataFrame:
    """Per row, the sum (or count) of non-null values across each named group of columns.

    A column that the table lacks adds nothing; the sum of no value is null.
    """
    out = []
    for name, cols in groups.items():
        arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols if c in df.columns]).cast("array<double>"))
        expr = F.size(arr) if how == "count" else F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x))
        out.append(expr.alias(name))
    return df.select(*keys, *out)


def pivot_with_margins(df: DataFrame, row: str, col: str, values: list[str], value: str, agg: str = "avg",
                       total: str = "All", fill: float | None = None) -> DataFrame:
    """Aggregate ``value`` by ``row`` x ``col`` (fixed column values) with an ``All`` column and row.

    Margins are computed from the raw rows (a rollup), not from the cells; empty
    cells are null unless ``fill`` is given.
    """
    fn = getattr(F, agg)
    v = F.col(value)
    cells = [fn(F.when(F.col(col) == c, v)).alias(c) for c in values]
    agg_df = df.rollup(row).agg(*cells, fn(v).alias(total), F.grouping(row).alias("_g"))
    out = agg_df.withColumn(row, F.when(F.col("_g") == 1, F.lit(total)).otherwise(F.col(row).cast("string")))
    if fill is not None:
        out = out.fillna(fill, subset=values)
    return out.orderBy("_g", row).drop("_g")
