"""Quantiles and caller's aggregates where one group holds most rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.aggregate import grouped_quantiles, near_quantiles
from tablewright.operators.udfs import Reduction, reduce_groups
from tablewright.plans import behavior
from tablewright.sources.tables import read_table


@pytest.fixture(scope="module")
def uneven(spark):
    """A group of 120,000 different values, one of 30,000 with few, small ones, and one without a key."""
    rng = np.random.default_rng(3)
    sizes = {"large": 120_000, "flat": 30_000, "two": 2, "one": 1, None: 50}
    frame = pd.DataFrame({"g": np.repeat(np.array(list(sizes), object), list(sizes.values())), "v": rng.normal(size=sum(sizes.values()))})
    frame.loc[frame.g == "flat", "v"] = (frame.v * 2).round()
    df = spark.createDataFrame(frame.sample(frac=1, random_state=1), "g string, v double").repartition(6)
    return frame, df.union(spark.createDataFrame([("large", None), ("empty", None), ("one", float("nan"))], "g string, v double")).cache()


def test_quantiles_are_exact(uneven):
    frame, df = uneven
    shares = [0.0, 0.1, 0.5, 0.9999, 1.0]
    got = {r.g: r.quantiles for r in grouped_quantiles(df, ["g"], "v", shares).collect()}
    expected = {None if pd.isna(g) else g: np.quantile(part.v, shares) for g, part in frame.groupby("g", dropna=False)}
    assert got.keys() == expected.keys()
    assert all(np.allclose(got[g], expected[g], rtol=1e-12) for g in got)
    whole = grouped_quantiles(df, [], "v", shares).first().quantiles
    assert np.allclose(whole, np.quantile(frame.v, shares), rtol=1e-12)


def test_few_values_of_a_large_group_are_sorted(uneven):
    _, df = uneven
    kept = near_quantiles(df.where("g = 'large'"), ["g"], "v", [0.25, 0.5, 0.75])
    total, rows = kept.agg(F.sum("_n"), F.count("*")).first()
    assert total == 120_000 and rows < 1_000


@pytest.mark.parametrize("held", [1, 10_000])
def test_peak_to_peak(uneven, held):
    frame, df = uneven
    spread = Reduction(
        start=lambda: (np.inf, -np.inf), add=lambda s, v: (min(s[0], v.min()), max(s[1], v.max())),
        merge=lambda a, b: (min(a[0], b[0]), max(a[1], b[1])), finish=lambda s: float(s[1] - s[0]),
    )
    got = {r.g: r.spread for r in reduce_groups(df.where("not isnan(v)"), ["g"], "v", spread, "double", "spread", held).collect()}
    assert got == {None if pd.isna(g) else g: np.ptp(part.v) for g, part in frame.groupby("g", dropna=False)}


def test_duration_percentiles(spark, root):
    rows = read_table(spark, root, "behavior_log").where("duration_ms is not null").select("ds", "type", "duration_ms").toPandas()
    got = {(r.ds, r.type): r for r in behavior.duration_percentile_job(spark, root).collect()}
    groups = {key: np.sort(part.to_numpy()) for key, part in rows.groupby(["ds", "type"]).duration_ms}
    assert got.keys() == groups.keys()
    for key, v in groups.items():
        r = got[key]
        assert (r.n, r.shortest, r.longest) == (len(v), v[0], v[-1])
        for p in (50, 95, 99):
            exact = v[-(-p * len(v) // 100) - 1]
            assert abs(r[f"p{p}"] - exact) <= 0.01 * abs(exact)
