"""Generic operators on small tables built here, with nulls, ties and repeated keys."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import aggregate, clean, joins, matrix, ordering, reshape, sets, udfs
from tablewright.sources import tables


@pytest.fixture(scope="module")
def pairs(spark):
    left = spark.createDataFrame([("a", 1, 10), ("b", 2, 20), ("b", 3, 30), (None, 4, 40)], "key string, v int, w int")
    right = spark.createDataFrame([("b", 5, 50), ("b", 6, 60), ("c", 7, 70), (None, 8, 80)], "key string, v int, z int")
    return left, right


def test_join_suffixes_and_many_to_many(spark, pairs):
    a, b = pairs
    got = joins.join_with_suffixes(a, b, ["key"], "inner")
    assert got.columns == ["key", "v_x", "w", "v_y", "z"]
    assert sorted(tuple(r) for r in got.collect()) == [("b", 2, 20, 5, 50), ("b", 2, 20, 6, 60), ("b", 3, 30, 5, 50), ("b", 3, 30, 6, 60)]


def test_null_safe_merge_matches_null_keys(spark, pairs):
    a, b = pairs
    got = joins.join_with_suffixes(a, b, ["key"], "inner", null_safe=True).where("key is null").collect()
    assert [(r.v_x, r.v_y) for r in got] == [(4, 8)]


def test_full_join_keeps_both_sides(spark, pairs):
    a, b = pairs
    got = joins.join_with_suffixes(a, b, ["key"], "full")
    keys = sorted(str(r.key) for r in got.collect())
    assert keys.count("a") == 1 and keys.count("c") == 1 and keys.count("b") == 4


def test_named_keys_keep_both(spark, pairs):
    a, b = pairs
    got = joins.join_named_keys(a, b.withColumnRenamed("key", "rkey"), ["key"], ["rkey"])
    assert "key" in got.columns and "rkey" in got.columns and got.count() == 4


def test_aligned_arithmetic(spark):
    a = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "k string, v double")
    b = spark.createDataFrame([("y", 10.0), ("z", 5.0)], "k string, v double")
    plain = {r.k: r.v for r in joins.aligned_arithmetic(a, b, ["k"], "v").collect()}
    filled = {r.k: r.v for r in joins.aligned_arithmetic(a, b, ["k"], "v", fill_value=0.0).collect()}
    assert plain == {"x": None, "y": 12.0, "z": None} and filled == {"x": 1.0, "y": 12.0, "z": 5.0}


def test_reindex_membership_concat(spark, pairs):
    a, b = pairs
    labels = spark.createDataFrame([("a",), ("c",), ("q",)], "key string")
    got = {r.key: r.v for r in joins.reindex(labels, a, ["key"]).collect()}
    assert got == {"a": 1, "c": None, "q": None}
    flagged = {r.v: r.seen for r in joins.membership(a, "key", b, "key", "seen").collect()}
    assert flagged == {1: False, 2: True, 3: True, 4: False}
    assert sorted(r.v for r in joins.membership(a, "key", b, "key").collect()) == [2, 3]
    side = joins.concat_columns({"l": a.dropDuplicates(["key"]), "r": b.dropDuplicates(["key"])}, ["key"])
    assert {"l_v", "r_v", "l_w", "r_z"} <= set(side.columns)


def test_join_group_stats(spark, pairs):
    a, _ = pairs
    got = {r.v: r.mean_w for r in joins.join_group_stats(a, ["key"], ["w"]).collect()}
    assert got == {1: 10.0, 2: 25.0, 3: 25.0, 4: 40.0}


def test_value_counts_and_multi_agg(spark):
    df = spark.createDataFrame([("x", 1.0), ("y", 2.0), ("y", 4.0), (None, 3.0), ("z", None)], "g string, v double")
    assert [tuple(r) for r in aggregate.value_counts(df, "g").collect()] == [("y", 2), ("x", 1), ("z", 1)]
    assert [tuple(r) for r in aggregate.value_counts(df, "g", 1).collect()] == [("y", 2)]
    m = {r.g: r for r in aggregate.multi_agg(df, ["g"], {"v": ["mean", "std", "min"]}).collect()}
    assert m["y"].v_mean == 3.0 and math.isclose(m["y"].v_std, math.sqrt(2)) and m["x"].v_std is None


def test_weighted_mean_and_extremes(spark):
    df = spark.createDataFrame([("a", 1, 2.0, 1.0), ("a", 2, 4.0, 3.0), ("a", 3, 4.0, None), ("b", 4, 1.0, 0.0)], "g string, id int, x double, w double")
    wm = {r.g: r.weighted_mean for r in aggregate.weighted_mean(df, ["g"], "x", "w").collect()}
    assert wm == {"a": 3.5, "b": None}
    top = {r.g: r.id for r in aggregate.extreme_rows(df, ["g"], "x", "id", ["id"]).collect()}
    assert top == {"a": 2, "b": 4}


def test_crosstab_margins_from_raw_rows(spark):
    # made-up questionnaire rows for the test
    df = spark.createDataFrame([("M", "R"), ("M", "L"), ("F", "R"), ("F", "R"), ("M", "R")], "gender string, hand string")
    got = [tuple(r) for r in aggregate.crosstab(df, ["gender"], "hand", ["L", "R"]).collect()]
    assert got == [("F", 0, 2, 2), ("M", 1, 2, 3), ("All", 1, 4, 5)]


def test_column_group_agg_skips_nulls(spark):
    df = spark.createDataFrame([(1, 1.0, None, 3.0), (2, None, None, None)], "id int, a double, b double, c double")
    got = {r.id: (r.ab, r.c) for r in aggregate.column_group_agg(df, ["id"], {"ab": ["a", "b"], "c": ["c"]}).collect()}
    cnt = {r.id: r.ab for r in aggregate.column_group_agg(df, ["id"], {"ab": ["a", "b"]}, "count").collect()}
    assert got == {1: (1.0, 3.0), 2: (None, None)} and cnt == {1: 1, 2: 0}


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(1, -5.0, 0.5), (2, 1.0, 4.0), (3, None, 2.0), (4, 3.0, -3.5)], "id int, a double, b double")
    assert sorted(r.id for r in clean.outlier_rows(df, ["a", "b"], 3).collect()) == [1, 2, 4]
    assert sorted(r.id for r in clean.outlier_rows(df, ["a", "b"], 0.4, any_col=False).collect()) == [1, 2, 4]
    clipped = {r.id: r.c for r in df.select("id", clean.clip_magnitude(F.col("a"), 3).alias("c")).collect()}
    assert clipped == {1: -3.0, 2: 1.0, 3: None, 4: 3.0}
    assert clean.columns_by_type(df) == {"int": ["id"], "double": ["a", "b"]}
    choice = clean.nested_choice([(F.col("a") > 2, F.lit("big")), (F.col("a") > 0, F.lit("small"))], F.lit("neg"))
    assert {r.id: r.c for r in df.select("id", choice.alias("c")).collect()} == {1: "neg", 2: "small", 3: "neg", 4: "big"}


def test_map_and_replace(spark):
    df = spark.createDataFrame([("oslo",), ("Bergen",), ("lund",), (None,)], "city string")
    mapping = {"oslo": "east", "bergen": "west"}
    passed = [r[0] for r in df.select(clean.map_values(F.lower("city"), mapping)).collect()]
    nulled = [r[0] for r in df.select(clean.map_values(F.lower("city"), mapping, "null")).collect()]
    assert passed == ["east", "west", "lund", None] and nulled == ["east", "west", None, None]
    with pytest.raises(Exception):
        df.select(clean.map_values(F.col("city"), mapping, "raise")).collect()
    nums = spark.createDataFrame([(7.5,), (8.5,), (2.0,)], "x double")
    assert [r[0] for r in nums.select(clean.replace_values(F.col("x"), {7.5: None, 8.5: 0.0})).collect()] == [None, 0.0, 2.0]


def test_bins(spark):
    weights = spark.createDataFrame([(2,), (3,), (8,), (9,), (40,), (41,), (None,)], "kg int")
    edges = [2, 8, 20, 40]
    right = [r[0] for r in weights.select(clean.bin_by_edges(F.col("kg"), edges)).collect()]
    left = [r[0] for r in weights.select(clean.bin_by_edges(F.col("kg"), edges, right=False)).collect()]
    assert right == [None, 0, 0, 1, 2, None, None] and left == [0, 0, 1, 1, None, None, None]
    q = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 2, 3, 4, 5, 6]], "v double")
    bins = [r.bin for r in clean.quantile_bins(q, [], "v", 4).orderBy("v").collect()]
    assert bins == [0, 0, 0, 0, 2, 2, 3, 3]  # edges 1, 2, 2.5, 4.25, 6


def test_transpose_and_round_trip(spark):
    df = spark.createDataFrame([("r1", 1.0, 2.0), ("r2", 3.0, 4.0)], "k string, a double, b double")
    t = reshape.transpose(df, "k")
    assert sorted(tuple(r) for r in t.collect()) == [("a", "r1", 1.0), ("a", "r2", 3.0), ("b", "r1", 2.0), ("b", "r2", 4.0)]
    long = reshape.stack_columns(df, ["k"], ["a", "b"], "field", "value")
    back = reshape.pivot_unique(long, ["k"], "field", "value", ["a", "b"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_udfs(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("b", 2.0)], "g string, v double")
    double = udfs.scalar_udf(lambda x: x * 2, "double")
    assert [r[0] for r in df.select(double("v")).collect()] == [2.0, 10.0, 4.0]
    ptp = udfs.aggregate_udf(lambda s: float(s.max() - s.min()), "double")
    assert {r.g: r.p for r in df.groupBy("g").agg(ptp("v").alias("p")).collect()} == {"a": 4.0, "b": 0.0}

    def demean(key, pdf, scale):
        return pdf.assign(v=(pdf.v - pdf.v.mean()) * scale)

    got = {(r.g, r.v) for r in udfs.grouped_apply(df, ["g"], demean, "g string, v double", 10).collect()}
    assert got == {("a", -20.0), ("a", 20.0), ("b", 0.0)}

    def explode_words(pdf, ctx):
        rows = [(w, ctx) for t in pdf.t for w in t.split()]
        return pd.DataFrame(rows, columns=["w", "tag"])

    text = spark.createDataFrame([("a b",), ("",), ("c",)], "t string")
    out = udfs.flat_map(text, explode_words, "w string, tag string", setup=lambda: "x")
    assert sorted(tuple(r) for r in out.collect()) == [("a", "x"), ("b", "x"), ("c", "x")]


def test_matrix_multiply_and_lookup(spark):
    import numpy as np

    a = np.array([[1.0, 2.0], [3.0, 4.0]])
    b = np.array([[5.0], [6.0]])
    ta = spark.createDataFrame([(i, j, float(a[i, j])) for i in range(2) for j in range(2)], "i int, j int, value double")
    tb = spark.createDataFrame([(i, 0, float(b[i, 0])) for i in range(2)], "i int, j int, value double")
    got = {(r.i, r.j): r.value for r in matrix.matrix_multiply(ta, tb).collect()}
    assert got == {(0, 0): 17.0, (1, 0): 39.0}
    ids = spark.createDataFrame([(1,), (3,)], "token_id int")
    table = spark.createDataFrame([(1, [0.5, 1.0])], "id int, vec array<double>")
    assert {r.token_id: r.vec for r in matrix.embedding_lookup(ids, "token_id", table, "id", "vec").collect()} == {1: [0.5, 1.0], 3: None}


def test_scan_tagged_snapshot_and_ranges(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, s string")
    b = spark.createDataFrame([(3, 1.5)], "id int, d double")
    got = tables.scan_tagged([(a, "id > 1", "A"), (b, None, "B")])
    assert sorted((r.id, r.source) for r in got.collect()) == [(2, "A"), (3, "B")]
    snap = tables.snapshot(a, str(tmp_path / "snap"))
    assert snap.schema == a.schema and sorted(snap.collect()) == sorted(a.collect())
    days = [str(r.day) for r in tables.date_range(spark, "2024-02-28", "2024-03-01").collect()]
    assert days == ["2024-02-28", "2024-02-29", "2024-03-01"]


def test_sets_and_ordering(spark):
    df = spark.createDataFrame([("k1", 1, 1), ("k1", 1, 2), ("k2", 1, 3), ("k2", 2, 4)], "k1 string, k2 int, v1 int")
    first = sorted(tuple(r) for r in sets.drop_duplicates(df, ["k1"], "first", [F.col("v1")]).collect())
    last = sorted(tuple(r) for r in sets.drop_duplicates(df, ["k1"], "last", [F.col("v1")]).collect())
    assert first == [("k1", 1, 1), ("k2", 1, 3)] and last == [("k1", 1, 2), ("k2", 2, 4)]
    rep = [tuple(r) for r in sets.repeated_keys(df, ["k1", "k2"]).collect()]
    assert rep == [("k1", 1, 2, 1)]
    top = [(r.k1, r.v1) for r in ordering.top_n_per_group(df, ["k1"], [F.desc("v1")], 1).collect()]
    assert sorted(top) == [("k1", 2), ("k2", 4)]


def test_global_positions_are_a_permutation(spark):
    from tablewright.operators.positions import global_positions

    df = spark.range(0, 1000).selectExpr("id", "cast(rand(7) * 100 as int) as g").repartition(7)
    pos = global_positions(df, [F.col("g"), F.col("id")], partitions=5)
    rows = sorted((r.g, r.id, r.position) for r in pos.collect())
    assert [r[2] for r in rows] == list(range(1000))
