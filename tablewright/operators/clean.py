"""Cleaning: range checks, fills, rescaling, binning and gap interpolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .aggregate import grouped_quantiles


def null_out_of_range(c: Column, lo: float, hi: float) -> Column:
    """The value when lo <= value <= hi, else null."""
    return F.when(c.between(lo, hi), c)


def fill_by_group_mean(df: DataFrame, by: list[str], value: str, default: float) -> DataFrame:
    """``<by>_mean`` per group and ``filled_<value>``: value, else the group mean, else ``default``.

    The group means are a grouped aggregate joined back, so a large group is not one task.
    """
    from .joins import join_group_stats

    out = join_group_stats(df, by, [value], "avg", "_mean_").withColumnRenamed("_mean_" + value, "_group_mean")
    return out.withColumn("filled_" + value, F.coalesce(F.col(value), F.col("_group_mean"), F.lit(float(default))))


def column_stats(df: DataFrame, value: str) -> dict:
    """min, max, mean, sample std and max |x| over non-null values (one row reaches the driver)."""
    v = F.col(value)
    row = df.agg(F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("std"), F.max(F.abs(v)).alias("maxabs")).first()
    return row.asDict()


def rescale(df: DataFrame, value: str) -> DataFrame:
    """minmax, z-score and decimal scaling of one column from whole-table statistics."""
    import math

    s = column_stats(df, value)
    v = F.col(value)
    mn, mx, mean, std, m = s["min"], s["max"], s["mean"], s["std"], s["maxabs"]
    minmax = (v - F.lit(mn)) / F.lit(mx - mn) if mn is not None and mx != mn else F.lit(None).cast("double")
    zscore = (v - F.lit(mean)) / F.lit(std) if std else F.lit(None).cast("double")
    decimal = v / F.lit(10.0 ** math.ceil(math.log10(m))) if m else F.lit(None).cast("double")
    return df.withColumn("minmax", minmax).withColumn("zscore", zscore).withColumn("decimal", decimal)


def equal_width_bins(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Bin i holds (e_i, e_(i+1)] with e_i = lo + i * (hi - lo) / bins; bin 0 also holds lo.

    A value's bin is the number of inner edges strictly below it, so the edges are
    exactly the ones reported. Only lo and hi reach the driver.
    """
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return df.where(F.lit(False)).select(F.lit(0).alias("bin"), F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper"), value)
    w = (hi - lo) / bins
    edges = [lo + i * w for i in range(bins + 1)]
    inner = F.array(*[F.lit(e) for e in edges[1:bins]])
    v = F.col(value)
    b = F.size(F.filter(inner, lambda e: e < v)) if bins > 1 else F.lit(0)
    all_edges = F.array(*[F.lit(e) for e in edges])
    return df.withColumn("bin", b.cast("int")).withColumn("lower", F.element_at(all_edges, F.col("bin") + 1)).withColumn(
        "upper", F.element_at(all_edges, F.col("bin") + 2)
    )


LAGRANGE_SQL = """aggregate(_pts, 0D, (acc, p) -> acc + p.y * aggregate(_pts, 1D,
      (prod, q) -> IF(q.x = p.x, prod, prod * (cast(_x0 as double) - q.x) / (p.x - q.x))))"""


def interpolate_gaps(df: DataFrame, by: list[str], pos: str, value: str, observed: Column, k: int) -> DataFrame:
    """Fill each gap with the least-degree polynomial through the observed points within +-k positions.

    Uses observed values only (never earlier fills): the window gathers at most
    2k (position, value) points per row and the Lagrange form is evaluated with
    higher-order array functions, so it stays inside generated code.
    Adds ``repaired`` and ``filled``.
    """
    w = Window.partitionBy(*by).orderBy(pos).rangeBetween(-k, k)
    pts = F.collect_list(F.when(observed, F.struct(F.col(pos).cast("double").alias("x"), F.col(value).alias("y")))).over(w)
    out = df.withColumn("_obs", observed).withColumn("_pts", pts).withColumn("_x0", F.col(pos))
    interp = F.when(F.size("_pts") > 0, F.expr(LAGRANGE_SQL))
    return out.withColumn("repaired", F.when(F.col("_obs"), F.col(value)).otherwise(interp)).withColumn(
        "filled", ~F.col("_obs")
    ).drop("_obs", "_pts", "_x0")


def nested_choice(conditions: list[tuple[Column, Column]], default: Column) -> Column:
    """First matching condition wins (a nested two-way choice), else ``default``."""
    out = None
    for cond, value in conditions:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default) if out is not None else default


def outlier_rows(df: DataFrame, cols: list[str], k: float, any_col: bool = True) -> DataFrame:
    """Rows where any (or every) of ``cols`` exceeds ``k`` in magnitude."""
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    test = F.exists if any_col else F.forall
    return df.where(test(arr, lambda x: F.abs(x) > k))


def clip_magnitude(c: Column, k: float) -> Column:
    """Values beyond +-k capped at sign * k; null stays null."""
    return F.when(F.abs(c) > k, F.signum(c) * k).otherwise(c)


def columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    """Column names grouped by their short type name, from the schema only."""
    out: dict[str, list[str]] = {}
    for f in df.schema.fields:
        out.setdefault(f.dataType.simpleString(), []).append(f.name)
    return out


def map_values(c: Column, mapping: dict, unknown: str = "pass") -> Column:
    """Dictionary recode: unknown keys pass through (``pass``), become null (``null``) or fail (``raise``)."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(m, c)
    found = F.array_contains(F.map_keys(m), c)
    if unknown == "null":
        return hit
    if unknown == "raise":
        return F.when(c.isNull() | found, hit).otherwise(F.raise_error(F.concat(F.lit("unknown key: "), c.cast("string"))))
    return F.when(found, hit).otherwise(c)


def replace_values(c: Column, mapping: dict) -> Column:
    """Replace sentinel values all at once (each value is mapped from the original, not chained)."""
    out = None
    for old, new in mapping.items():
        cond = c.isNull() if old is None else c == old
        out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    return out.otherwise(c) if out is not None else c


def bin_by_edges(c: Column, edges: list[float], labels: list[str] | None = None, right: bool = True) -> Column:
    """Bin by given edges, (a, b] when ``right`` else [a, b); values outside are null.

    Returns the label when given, else the 0-based bin number.
    """
    out = None
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (c > a) & (c <= b) if right else (c >= a) & (c < b)
        value = F.lit(labels[i]) if labels else F.lit(i)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def quantile_bins(df: DataFrame, by: list[str], value: str, q: int, name: str = "bin") -> DataFrame:
    """Bins at the exact interpolated q-quantiles of each group; bin i holds (e_i, e_(i+1)], bin 0 also e_0.

    Ties never split (unlike ``ntile``); the edges table has one row per group.
    """
    ps = [i / q for i in range(q + 1)]
    edges = grouped_quantiles(df, by, value, ps, "_e")
    v = F.col(value)
    if by:
        joined = df.join(edges, by, "left")
    else:
        found = [e for e in edges.first()["_e"] if e is not None]
        joined = df.withColumn("_e", F.array(*[F.lit(e) for e in found]) if found else F.lit(None).cast("array<double>"))
    return joined.withColumn(name, F.when(v.isNotNull(), F.size(F.filter(F.slice("_e", 2, q - 1), lambda e: e < v)))).drop("_e")
