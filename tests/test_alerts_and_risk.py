"""Slots that stand out, trading rules and simulated months."""

import math

from pyspark.sql import functions as F

from tablewright.operators import timeseries
from tablewright.plans import bars, report_logs
from tests.oracle import compare


def test_alerts_and_backtest_give_what_sql_gives(spark, root):
    compare(report_logs.slot_alert_job(spark, root), root, report_logs.SLOT_ALERT_SQL)
    compare(bars.crossover_backtest_job(spark, root), root, bars.CROSSOVER_BACKTEST_SQL)


def test_a_slot_at_the_limit_gives_no_alert(spark, tmp_path):
    """Made-up log lines: type a alternates between 1 and 3 lines (mean 2, deviation 1), then has 5 and 0; type b ends after an even hour."""
    counts = {"a": [1, 3] * 6 + [5, 0], "b": [2] * 12 + [2, 0]}
    lines = []
    for kind, series in counts.items():
        for i, n in enumerate(series):
            minute = 23 * 60 + i * 5
            ds, hh, mi = ("2024-03-01", "2024-03-02")[minute >= 1440], f"{minute // 60 % 24:02}", f"{minute % 60:02}"
            fields = [f"{ds} {hh}:{mi}:00", "ip", kind, *[""] * 17]
            lines += [(f"{kind}{i}", j, "\t".join(fields), ds, hh, mi) for j in range(n)]
    lines.append(("blank", 1, " ", "2024-03-02", "00", "05"))
    spark.createDataFrame(lines, "file_path string, line_no bigint, line string, ds string, hh string, mi string").write.parquet(str(tmp_path / "report_lines.parquet"))
    spark.createDataFrame([("a",), ("b",)], "type string").write.parquet(str(tmp_path / "type_routes.parquet"))
    got = report_logs.slot_alert_job(spark, str(tmp_path)).collect()
    assert [(r.type, str(r.slot_start), r.lines, r.expected, r.deviation, r.kind) for r in got] == [("b", "2024-03-02 00:05:00", 0, 2.0, 0.0, "low")]


def test_backtest_of_rising_and_falling_prices(spark):
    prices = [100.0] * 20 + [110.0, 121.0, 60.5, 60.5]
    rows = spark.createDataFrame([("s", i, p) for i, p in enumerate(prices)] + [("one", 0, 3.0)], "s string, i int, p double")
    got = {r.s: r for r in timeseries.crossover_backtest(rows, ["s"], ["i"], "p").collect()}
    # Bought after the first rise: up by a tenth, then halved; sold once the short mean is below the long one.
    assert math.isclose(got["s"].strategy_return, 1.1 * 0.5 - 1) and math.isclose(got["s"].worst_fall, 0.5)
    assert got["s"].trades == 2 and math.isclose(got["s"].hold_return, -0.395)
    assert tuple(got["one"])[1:] == (1, 0, 0.0, 0.0, 0.0)


def test_simulated_months_follow_past_returns(spark, root):
    found = {r.symbol: r for r in bars.price_risk_simulation_job(spark, root).collect()}
    past = bars.daily_returns(spark, root).groupBy("symbol").agg(F.count("log_return").alias("n"), F.avg("log_return").alias("m"), F.stddev_pop("log_return").alias("s"))
    stats = [r for r in past.collect() if r.n >= 2]
    assert len(stats) == len(found) > 0
    for r in stats:
        d = r.s * math.sqrt(21)
        assert found[r.symbol].n == r.n
        assert abs(math.log1p(found[r.symbol].median_return) - 21 * r.m) <= 0.07 * d + 1e-12
        assert abs(math.log(1 - found[r.symbol].value_at_risk) - (21 * r.m - 1.645 * d)) <= 0.11 * d + 1e-12


def test_seed_alone_decides_the_draws(spark, root, tmp_path):
    bars.raw_bars(spark, root).repartition(7, "close").write.parquet(str(tmp_path / "daily_bars.parquet"))
    first = sorted(bars.price_risk_simulation_job(spark, root, paths=500).collect())
    assert sorted(bars.price_risk_simulation_job(spark, str(tmp_path), paths=500).collect()) == first
    other = sorted(bars.price_risk_simulation_job(spark, root, paths=500, seed=8).collect())
    assert all(a.value_at_risk != b.value_at_risk for a, b in zip(first, other))
