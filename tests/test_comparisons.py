"""Versions of a table compared, logs side by side, and each row with the latest one before it."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.asof import latest_before
from tablewright.operators.versions import column_drift, version_changes
from tablewright.plans import behavior, carts, donations, overview
from tests.oracle import compare


@pytest.mark.parametrize("job, sql", [
    (overview.day_overview_job, overview.DAY_OVERVIEW_SQL),
    (behavior.install_attribution_job, behavior.INSTALL_ATTRIBUTION_SQL),
    (donations.feed_drift_job, donations.FEED_DRIFT_SQL),
    (carts.open_carts_by_day_job, carts.OPEN_CARTS_BY_DAY_SQL),
])
def test_job_gives_what_sql_gives(spark, root, job, sql):
    compare(job(spark, root), root, sql)


def test_last_day_has_the_figures_of_the_current_carts(spark, root):
    last = carts.open_carts_by_day_job(spark, root).orderBy(F.desc("day")).first()
    lines = carts.current_lines(spark, root).select("user_id", (F.col("item_price") * F.col("num")).alias("cents")).toPandas()
    assert (last.carts, last.lines, last.total_cents) == (lines.user_id.nunique(), len(lines), lines.cents.sum())


CATALOGUE = "id bigint, title string, price bigint"


def test_versions_differ_by_value_and_null(spark):
    old = spark.createDataFrame([(1, "a", 5), (2, None, 5), (3, "c", 7), (None, "n", 1)], CATALOGUE)
    new = spark.createDataFrame([(1, "a", 5), (2, "", 5), (4, "d", 8), (None, "n", 2)], CATALOGUE)
    want = {(2, "title", "changed", None, ""), (3, "id", "removed", "3", None), (4, "id", "added", None, "4"), (None, "price", "changed", "1", "2")}
    assert set(map(tuple, version_changes(old, new, "id").collect())) == want
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    back = version_changes(new, old, "id").collect()
    assert {(r.id, r.column_name, turned[r.change], r.new_value, r.old_value) for r in back} == want


def test_a_version_does_not_differ_from_itself(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", None), (1, "b", None), (2, None, None)], CATALOGUE)
    assert version_changes(rows, rows.repartition(3), "id").count() == 0
    assert version_changes(rows.limit(0), rows.limit(0), "id").count() == 0


def test_drift_of_columns_of_every_kind(spark):
    rows = spark.createDataFrame(
        [(False, "x", 1, True), (False, None, 3, None), (True, "x", None, True), (True, "X", 4, True), (True, "X", 6, None)],
        "later boolean, `a text` string, size int, flag boolean")
    got = {r.column_name: tuple(r)[1:] for r in column_drift(rows, "later").collect()}
    assert got["a text"] == (0.5, 0.0, None, None, pytest.approx(2 / 3))
    assert got["size"] == (0.0, pytest.approx(1 / 3), 2.0, 5.0, None)
    assert got["flag"] == (0.5, pytest.approx(1 / 3), None, None, None)
    only_old = {r.column_name: tuple(r)[1:] for r in column_drift(rows.where("not later"), "later").collect()}
    assert only_old["a text"] == (0.5, None, None, None, None) and only_old["size"] == (0.0, None, 2.0, None, None)


def test_latest_row_before_over_days_and_ties(spark):
    """One key holds most rows; moments repeat, and some keys have no earlier row."""
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)

    def rows(n):
        return [("hot" if rng.random() < 0.7 else f"k{rng.randrange(9)}", start + dt.timedelta(hours=rng.randrange(120)), rng.choice([None, "a", "b", "é"]), i % 3) for i in range(n)]

    left, right = rows(300), rows(60)
    schema = "k string, t timestamp_ntz, a string, b int"
    found = latest_before(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"], "t", ["a", "b"]).collect()

    def best(k, t):
        before = [(r[1], r[2] is not None, r[2] or "", r[3], r) for r in right if r[0] == k and r[1] <= t]
        return max(before, key=lambda r: r[:4])[4][1:] if before else None

    want = [(*row, best(row[0], row[1])) for row in left]
    got = [(r.k, r.t, r.a, r.b, tuple(r.latest) if r.latest else None) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
