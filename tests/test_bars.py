import math

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import bars
from tests.oracle import compare

ORACLE = {
    "load_daily_bars": bars.LOAD_DAILY_BARS_SQL,
    "daily_returns": bars.DAILY_RETURNS_SQL,
    "volatility": bars.VOLATILITY_SQL,
    "vwap": bars.VWAP_SQL,
    "twap": bars.TWAP_SQL,
    "weekday_profile": bars.WEEKDAY_PROFILE_SQL,
    "weekly_ohlc": bars.WEEKLY_OHLC_SQL,
    "true_range": bars.TRUE_RANGE_SQL,
    "simple_moving_average": bars.SIMPLE_MOVING_AVERAGE_SQL,
    "bollinger_bands": bars.BOLLINGER_BANDS_SQL,
    "gain_day_stats": bars.GAIN_DAY_STATS_SQL,
    "demeaned_close": bars.DEMEANED_CLOSE_SQL,
    "close_range_by_year": bars.CLOSE_RANGE_BY_YEAR_SQL,
    "return_outliers": bars.RETURN_OUTLIERS_SQL,
    "stack_bar_fields": bars.STACK_BAR_FIELDS_SQL,
    "missing_trading_days": bars.MISSING_TRADING_DAYS_SQL,
    "market_correlation": bars.MARKET_CORRELATION_SQL,
    "up_down_walk": bars.UP_DOWN_WALK_SQL,
    "trend_lines": bars.TREND_LINES_SQL,
    "weighted_moving_average": bars.WEIGHTED_MOVING_AVERAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_bars_match_reference_sql(spark, root, name):
    compare(getattr(bars, name)(spark, root), root, ORACLE[name])


def _series(root):
    df = pd.read_parquet(f"{root}/daily_bars.parquet").drop_duplicates()
    df["day"] = pd.to_datetime(df["day"], format="%d-%m-%Y").dt.date
    return df.sort_values(["symbol", "day"])


def test_average_true_range_matches_loop(spark, root):
    got = {r.symbol: r.atr for r in bars.average_true_range(spark, root).collect()}
    for sym, g in _series(root).groupby("symbol"):
        pc = g["close"].shift(1)
        tr = pd.concat([g["high"] - g["low"], g["high"] - pc, pc - g["low"]], axis=1).max(axis=1, skipna=False)
        tr = tr[pc.notna() & g["high"].notna() & g["low"].notna()].dropna().to_numpy()[-20:]
        if len(tr) < 20:
            assert got[sym] is None
            continue
        a = tr.mean()
        for x in tr[1:]:
            a = (19 * a + x) / 20
        assert math.isclose(got[sym], a, rel_tol=1e-9)


def test_ar_forecast_matches_numpy(spark, root):
    got = {r.symbol: r for r in bars.ar_forecast(spark, root).collect()}
    for sym, g in _series(root).groupby("symbol"):
        c = g["close"].dropna().to_numpy()
        m, n = len(c), 5
        a = np.array([[c[m - 1 - i - j] for j in range(1, n + 1)] for i in range(n)])
        b = np.array([c[m - 1 - i] for i in range(n)])
        x = np.linalg.lstsq(a, b, rcond=None)[0]
        assert np.allclose(got[sym].coef, x, rtol=1e-6, atol=1e-9)
        assert math.isclose(got[sym].forecast, float(sum(x[j - 1] * c[m - j] for j in range(1, n + 1))), rel_tol=1e-9)


def test_cumulative_growth_is_running_product(spark, root):
    rows = bars.cumulative_growth(spark, root).collect()
    by_symbol = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r.day)):
        by_symbol.setdefault(r.symbol, []).append(r)
    for sym, rs in by_symbol.items():
        assert rs[0].growth == 1.0
    ret = {(r.symbol, r.day): r.simple_return for r in bars.daily_returns(spark, root).collect()}
    for sym, rs in by_symbol.items():
        g = 1.0
        for r in rs:
            s = ret[(sym, r.day)]
            if s is not None:
                g *= 1 + s
            assert math.isclose(r.growth, g, rel_tol=1e-9)


def test_approx_quantiles_within_rank_error(spark, root):
    got = {r.symbol: r for r in bars.approx_return_quantiles(spark, root).collect()}
    exact = {}
    for r in bars.daily_returns(spark, root).collect():
        if r.log_return is not None:
            exact.setdefault(r.symbol, []).append(r.log_return)
    for sym, vals in exact.items():
        vals.sort()
        n = len(vals)
        assert got[sym].n == n
        for p, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            est = getattr(got[sym], name)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


def test_pivot_refuses_duplicate_cells(spark):
    rows = spark.createDataFrame(
        [("A", "2024-01-02", "open", 1.0), ("A", "2024-01-02", "open", 2.0)], "symbol string, day string, field string, value double"
    )
    with pytest.raises(Exception, match="more than one value"):
        bars.pivot_bar_fields(rows).collect()


def test_stack_then_pivot_round_trips(spark, root):
    back = bars.pivot_bar_fields(bars.stack_bar_fields(spark, root))
    orig = bars.bars(spark, root).select("symbol", "day", *bars.FIELDS)
    full = orig.where(" OR ".join(f"{c} IS NOT NULL" for c in bars.FIELDS))
    assert back.exceptAll(full).count() == 0 and full.exceptAll(back).count() == 0
