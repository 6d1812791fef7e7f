"""Results that must not depend on the session's time zone, on limits, or on how large one group is."""

import glob
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions import dates
from tablewright.operators import aggregate, timeseries
from tablewright.operators.carts import fold_cart_lines
from tablewright.plans import access, bars, behavior, carts, foods, report_logs, vectors
from tests.oracle import compare, duckdb_rows

QUERIES = [
    (behavior.device_counts, behavior.DEVICE_COUNTS_SQL), (behavior.behaviours_by_slot, behavior.BEHAVIOURS_BY_SLOT_SQL),
    (behavior.wins_with_clicks, behavior.WINS_WITH_CLICKS_SQL), (behavior.ad_funnel_job, behavior.AD_FUNNEL_SQL),
    (carts.user_word_interest, carts.USER_WORD_INTEREST_SQL), (bars.yearly_benchmark_correlation, bars.YEARLY_BENCHMARK_CORRELATION_SQL),
    (bars.walk_crossing_summary, bars.WALK_CROSSING_SUMMARY_SQL), (vectors.vector_position_sums, vectors.VECTOR_POSITION_SUMS_SQL),
    (vectors.vector_row_stats, vectors.VECTOR_ROW_STATS_SQL),
]


@pytest.mark.parametrize("job, sql", QUERIES, ids=[job.__name__ for job, _ in QUERIES])
def test_against_reference_sql(spark, root, job, sql):
    compare(job(spark, root), root, sql)


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_cart_order_across_a_skipped_hour(zoned):
    # Clocks in New York went from 02:00 to 03:00 on that day.
    rows = [(1, 5, 9, "add", None, "2024-03-10 02:40:00"), (2, 5, 9, "delete", None, "2024-03-10 03:10:00")]
    events = zoned.createDataFrame(rows, "event_id long, user_id long, item_id long, action string, num int, t string")
    assert fold_cart_lines(events.withColumn("event_ts", F.col("t").cast("timestamp_ntz"))).count() == 0


def test_slot_of_a_skipped_hour(zoned):
    row = zoned.range(1).select(*dates.slot_parts(F.lit("2024-03-10 02:34:00").cast("timestamp_ntz"))).first()
    assert tuple(row) == ("2024-03-10", "02", "30")


def test_quantiles_match_numpy_with_one_large_group(spark):
    rng = np.random.default_rng(1)
    values = {"large": rng.integers(0, 300, 5000).astype(float), "one": np.array([4.0]), None: rng.normal(size=41)}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("large", None), ("empty", None)]
    shares = [0.0, 0.1, 0.5, 0.77, 1.0]
    got = {r.g: r.quantiles for r in aggregate.grouped_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", shares).collect()}
    assert got.keys() == values.keys()
    assert all(np.allclose(got[g], np.quantile(v, shares)) for g, v in values.items())


def test_wide_closes_hold_any_number_of_symbols(spark, tmp_path):
    raw = spark.range(2500).select(F.format_string("s%05d", "id").alias("symbol"), F.lit("03-01-2022").alias("day"), *[F.col("id").cast("double").alias(f) for f in bars.FIELDS])
    raw.write.parquet(str(tmp_path / "daily_bars.parquet"))
    wide = bars.wide_closes(spark, str(tmp_path))
    assert wide.count() == 1
    assert {(r.symbol, r.close) for r in bars.long_closes(wide).collect()} == {(f"s{i:05d}", float(i)) for i in range(2500)}


def test_one_hot_holds_any_number_of_values(spark):
    df = spark.range(1500).select("id", F.format_string("g%04d", "id").alias("g")).union(spark.createDataFrame([(9999, None)], "id long, g string"))
    rows = foods.one_hot(df, "id", "g", "flags").collect()
    assert all(r.flags.size == 1501 and r.flags.values.tolist() == [1.0] for r in rows)
    assert {r.id: int(r.flags.indices[0]) for r in rows} == {**{i: i for i in range(1500)}, 9999: 1500}


def test_load_bars_without_a_valid_one(spark, tmp_path):
    rows = [("a", "03-01-2022", 1.0, 2.0, 0.5, None, 1.0)]
    spark.createDataFrame(rows, "symbol string, day string, open double, high double, low double, close double, volume double").write.parquet(str(tmp_path / "daily_bars.parquet"))
    assert [(r.symbol, r.valid) for r in bars.load_daily_bars(spark, str(tmp_path)).collect()] == [("a", False)]


def test_returns_need_a_positive_ratio(spark):
    df = spark.createDataFrame([("a", i, c) for i, c in enumerate([2.0, -1.0, 0.0, 3.0, 6.0])], "s string, t int, close double")
    rows = timeseries.returns(df, ["s"], ["t"]).orderBy("t").collect()
    assert [r.simple_return for r in rows] == [None, None, None, None, 1.0]


def test_city_reach_stays_within_its_bound(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {(d, h): n for d, h, n in duckdb_rows(root, "SELECT dt, host, count(DISTINCT city) FROM access_log WHERE host IS NOT NULL GROUP BY ALL")[1]}
    for r in access.approx_city_reach(spark, root).collect():
        n = exact[r.dt, r.host]
        assert abs(r.cities - n) <= (1 if n < 20 else round(0.05 * n)), (r, n)


def test_busy_type_takes_all_its_writers(spark, tmp_path):
    routes = {"win": 3, "click": 1}
    rows = [("f", i, "2024-03-01 00:00:00", "ip", t, "d", "00", m, t, b) for t, b in routes.items() for m in ("00", "05", "10", "15") for i in range(200)]
    schema = "file_path string, line_no long, log_time string, ip string, type string, ds string, hh string, mi string, table_name string, writer_buckets int"
    routed = spark.createDataFrame(rows, schema).repartition(7)
    for out in ("a", "b"):
        report_logs.write_routed(routed, str(tmp_path / out))
    files = defaultdict(int)
    for path in glob.glob(str(tmp_path / "a" / "**" / "*.parquet"), recursive=True):
        files[os.path.relpath(os.path.dirname(path), tmp_path / "a")] += 1
    assert len(files) == 8 and all(n == routes[slot.split("/")[0].split("=")[1]] for slot, n in files.items())
    sizes = [sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / out)).groupBy(F.input_file_name().substr(-60, 10), "mi", "type").count().select("mi", "type", "count").collect()) for out in ("a", "b")]
    assert sizes[0] == sizes[1]
