"""Term search against str.find, merging of small files by its laws, and faults of log lines."""

import os
import random

import pytest

from tablewright.operators.terms import find_terms
from tablewright.plans import report_logs
from tablewright.sources import compaction
from tablewright.sources.compaction import merge_small_files, packed
from tests.oracle import compare


@pytest.mark.parametrize("block", [7, 200_000])
def test_terms(spark, block):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abé漢🙂 ", k=rng.randint(0, 200))) for _ in range(40)] + [None, "", "ananana"]
    terms = ["ana", "a", "aa", "é漢", "🙂", " ", "never there", "ananana", *{"".join(rng.choices("abé", k=4)) for _ in range(20)}]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, term string").repartition(3)
    got = find_terms(docs, spark.createDataFrame([(t,) for t in [*terms, None, "", "a"]], "term string"), "doc_id", "text", block=block)
    expected = {(i, w, t.count(w), t.find(w)) for i, t in enumerate(texts) if t for w in terms if w in t}
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert find_terms(docs, spark.createDataFrame([], "term string"), "doc_id", "text").count() == 0


def test_bins():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randint(1, 60) for _ in range(rng.randint(0, 40))]
        bins = packed(sizes, 100)
        loads = [sum(s for s, b in zip(sizes, bins) if b == k) for k in range(max(bins, default=-1) + 1)]
        assert all(0 < load <= 100 for load in loads)
        assert all(a + b > 100 for i, a in enumerate(loads) for b in loads[:i])
    assert packed([500, 20, 30], 100) == [0, 1, 1]


def listing(path):
    return {day: {(f, os.stat(f"{path}/{day}/{f}").st_mtime_ns) for f in os.listdir(f"{path}/{day}") if f.endswith(".parquet")} for day in os.listdir(path) if "=" in day}


@pytest.mark.parametrize("target", [128 << 20, 40_000])
def test_small_files_become_few(spark, tmp_path, target):
    schema, path = "k long, v string, day string", str(tmp_path / "table")
    rng = random.Random(3)
    rows = [(rng.choice([None, i % 50]), rng.choice([None, str(rng.random())]), "ab"[i % 2]) for i in range(12_000)]
    table = spark.createDataFrame([*rows, (1, "x", "c")], schema)
    table.where("day = 'a'").repartition(25).write.partitionBy("day").parquet(path)
    table.where("day <> 'a'").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    before, want = listing(path), sorted(table.collect(), key=str)
    report = {r.day: r for r in merge_small_files(spark, path, schema, ["day"], target).collect()}
    after = listing(path)
    assert {d: (r.files_before, r.files_after, r.rewritten) for d, r in report.items()} == {d: (len(before[f"day={d}"]), len(after[f"day={d}"]), d == "a") for d in "abc"}
    assert report["a"].rows == 6000 and report["a"].files_after < 25 and (target < 1 << 20 or report["a"].files_after == 1)
    assert all(os.path.getsize(f"{path}/day=a/{f}") <= 1.1 * target for f, _ in after["day=a"])
    assert all(before[f"day={d}"] == after[f"day={d}"] for d in "bc")
    assert sorted(spark.read.schema(schema).parquet(path).collect(), key=str) == want
    assert not any(r.rewritten for r in merge_small_files(spark, path, schema, ["day"], target).collect())
    assert listing(path) == after


def test_merge_in_rounds_with_a_null_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "MOST_WRITERS", 2)
    schema, path = "k long, day string, hour int", str(tmp_path / "table")
    rows = [(i, day, hour) for i in range(30) for day, hour in [("a", 1), ("a", None), (None, 1), ("b", 2), ("c", 3)]]
    spark.createDataFrame(rows, schema).repartition(3).write.partitionBy("day", "hour").parquet(path)
    report = merge_small_files(spark, path, schema, ["day", "hour"]).collect()
    assert len(report) == 5 and all((r.files_before, r.files_after, r.rows, r.rewritten) == (3, 1, 30, True) for r in report)
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect()), key=str) == sorted(rows, key=str)


def test_log_faults(spark, root):
    compare(report_logs.log_fault_job(spark, root), root, report_logs.LOG_FAULT_SQL)
