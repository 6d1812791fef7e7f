"""Daily price bars: loading, returns, indicators and reshaping, per symbol.

Bars are keyed by (symbol, day). A symbol's series is bounded by the trading
calendar once exact repeats are removed, so series windows hold at most a few
hundred rows per symbol however large the table grows; the repeats themselves
are removed first by a distinct with map-side combining.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..operators import timeseries as ts
from ..operators.reshape import combine_first, pivot_unique, stack_columns
from ..operators.simulation import simulated_returns
from ..session import work_path
from ..sources.delimited import read_regex_delimited
from ..sources.tables import read_table

FIELDS = ["open", "high", "low", "close", "volume"]
BY, ORDER = ["symbol"], ["day"]


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def parse_bars(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Exact repeats once (when ``dedup``), day text dd-MM-yyyy parsed to a date."""
    base = raw.dropDuplicates() if dedup else raw
    return base.withColumn("day", parse_date(F.col("day"), "dd-MM-yyyy"))


def bars(spark: SparkSession, root: str, dedup: bool = True) -> DataFrame:
    return parse_bars(raw_bars(spark, root), dedup)


def load_daily_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed bars with a validity flag; invalid rows go to a quarantine table.

    Valid bars are written partitioned by year and invalid ones to a quarantine
    folder; the returned frame is every deduplicated row with ``valid``.
    """
    out = out_dir or work_path(spark, "daily_bars")
    b = bars(spark, root)
    o, h, l, c, v = (F.col(x) for x in FIELDS)
    valid = (
        F.col("day").isNotNull()
        & o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull() & v.isNotNull()
        & (v >= 0)
        & (l <= F.least(o, c)) & (F.least(o, c) <= F.greatest(o, c)) & (F.greatest(o, c) <= h)
    )
    typed = b.withColumn("valid", F.coalesce(valid, F.lit(False))).select("symbol", "day", *FIELDS, "valid")
    typed.where("valid").withColumn("year", F.year("day")).write.mode("overwrite").partitionBy("year").parquet(f"{out}/bars")
    typed.where("not valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    read = spark.read.schema(typed.schema)  # either folder may hold no row, and so no file
    return read.parquet(f"{out}/bars").select(*typed.columns).union(read.parquet(f"{out}/quarantine"))


def price_text_import(spark: SparkSession, path: str, sep: str = "[ \t]+", positions: tuple[int, ...] = (0, 1, 5, 6)) -> DataFrame:
    """Symbol, day, close and volume of price lines without a header, from the fields at ``positions``.

    ``sep`` is a pattern. ``-`` stands for a missing number, and a day that is no date is null.
    """
    fields = read_regex_delimited(spark, path, sep, [f"f{i}" for i in range(max(positions) + 1)])
    symbol, day, *numbers = [F.col(f"f{i}") for i in positions]
    close, volume = [F.when(n != "-", n).cast("double") for n in numbers]
    return fields.select(symbol.alias("symbol"), parse_date(day, "dd-MM-yyyy").alias("day"), close.alias("close"), volume.alias("volume"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    r = ts.returns(bars(spark, root), BY, ORDER, "close")
    return r.select("symbol", "day", "close", "prev_close", "diff", "simple_return", "log_return", "gain")


def _log_returns(spark, root) -> DataFrame:
    return ts.returns(bars(spark, root), BY, ORDER, "close").where(F.col("log_return").isNotNull())


def volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: mean and population deviation of log returns, the ratio std / mean / sqrt(1/252)
    (annual and monthly) and the usual annualised volatility std * sqrt(252)."""
    r = ts.returns(bars(spark, root), BY, ORDER, "close")
    agg = r.groupBy("symbol").agg(
        F.count("log_return").alias("n"),
        F.avg("log_return").alias("_mean"),
        F.stddev_pop("log_return").alias("_std"),
    )
    ok = F.col("n") >= 2
    ratio = F.when(ok & (F.col("_mean") != 0), F.col("_std") / F.col("_mean") / F.lit(math.sqrt(1 / 252)))
    return agg.select(
        "symbol",
        "n",
        F.when(ok, F.col("_mean")).alias("mean_log_return"),
        F.when(ok, F.col("_std")).alias("std_log_return"),
        ratio.alias("ratio_annual"),
        (ratio * F.lit(math.sqrt(1 / 12))).alias("ratio_monthly"),
        F.when(ok, F.col("_std") * F.lit(math.sqrt(252))).alias("annual_vol"),
    )


def vwap(spark: SparkSession, root: str) -> DataFrame:
    b = bars(spark, root)
    used = F.col("close").isNotNull() & F.col("volume").isNotNull()
    return b.groupBy("symbol").agg(
        F.count(F.when(used, 1)).alias("bars"),
        F.try_divide(F.sum(F.when(used, F.col("close") * F.col("volume"))), F.sum(F.when(used, F.col("volume")))).alias("vwap"),
    ).select("symbol", "bars", F.when(F.col("bars") > 0, F.col("vwap")).alias("vwap"))


def twap(spark: SparkSession, root: str) -> DataFrame:
    """Mean close weighted by 0-based position: the first bar has weight 0."""
    b = bars(spark, root).where(F.col("close").isNotNull())
    i = F.row_number().over(Window.partitionBy("symbol").orderBy("day")) - 1
    b = b.withColumn("_i", i.cast("double"))
    return b.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.try_divide(F.sum(F.col("_i") * F.col("close")), F.sum("_i")).alias("twap"),
    ).select("symbol", "bars", F.when(F.col("bars") > 1, F.col("twap")).alias("twap"))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    b = bars(spark, root).where(F.col("close").isNotNull()).withColumn("weekday", F.weekday("day"))
    agg = b.groupBy("symbol", "weekday").agg(F.count("*").alias("bars"), F.avg("close").alias("mean_close"))
    best = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("mean_close"), "weekday")) == 1
    worst = F.row_number().over(Window.partitionBy("symbol").orderBy(F.asc("mean_close"), "weekday")) == 1
    return agg.select("symbol", F.col("weekday").cast("int"), "bars", "mean_close", best.alias("best"), worst.alias("worst"))


def weekly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    b = bars(spark, root).withColumn("week_start", F.to_date(F.date_trunc("week", F.col("day"))))
    return b.groupBy("symbol", "week_start").agg(
        F.min_by("open", "day").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "day").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )


def true_range(spark: SparkSession, root: str) -> DataFrame:
    return ts.true_range(bars(spark, root), BY, ORDER).select("symbol", "day", "prev_close", "true_range")


def average_true_range(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    b = bars(spark, root)
    tr = ts.true_range(b, BY, ORDER)
    atr = ts.average_true_range(tr, BY, "day", "true_range", n)
    symbols = b.select("symbol").distinct()
    return symbols.join(atr, "symbol", "left").select("symbol", "last_day", "atr")


def simple_moving_average(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return ts.trailing_full_mean(bars(spark, root), BY, ORDER, "close", n, "sma").select("symbol", "day", "close", "sma")


def weighted_moving_average(spark: SparkSession, root: str, n: int = 5, newest_heaviest: bool = True) -> DataFrame:
    """Finite exponentially weighted mean of the last ``n`` closes.

    ``newest_heaviest=False`` reverses the weights (the literal convolution order).
    """
    w = ts.exp_weights(n)
    if not newest_heaviest:
        w = w[::-1]
    return ts.weighted_window(bars(spark, root), BY, ORDER, "close", w, "ewma").select("symbol", "day", "close", "ewma")


def bollinger_bands(spark: SparkSession, root: str, n: int = 5, width: float = 2.0) -> DataFrame:
    out = ts.bollinger(bars(spark, root), BY, ORDER, "close", n, width)
    return out.select("symbol", "day", "close", "middle", "upper", "lower", "inside", "inside_share")


def trend_lines(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares support and resistance lines through pivot -/+ (high - low)."""
    b = bars(spark, root).where(F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull())
    b = b.withColumn("t", (F.row_number().over(Window.partitionBy("symbol").orderBy("day")) - 1).cast("double"))
    pivot = (F.col("high") + F.col("low") + F.col("close")) / 3
    spread = F.col("high") - F.col("low")
    b = b.withColumn("_sup", pivot - spread).withColumn("_res", pivot + spread)
    b = ts.linear_trend(b, BY, "t", "_sup", "support")
    b = ts.linear_trend(b, BY, "t", "_res", "resistance")
    sup_t = F.col("support_slope") * F.col("t") + F.col("support_intercept")
    res_t = F.col("resistance_slope") * F.col("t") + F.col("resistance_intercept")
    inside = ((sup_t < F.col("close")) & (F.col("close") < res_t)).cast("double")
    agg = b.groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.first("support_slope").alias("support_slope"),
        F.first("support_intercept").alias("support_intercept"),
        F.first("resistance_slope").alias("resistance_slope"),
        F.first("resistance_intercept").alias("resistance_intercept"),
        F.avg(inside).alias("inside_share"),
    )
    ok = F.col("n") >= 2
    cols = ["support_slope", "support_intercept", "resistance_slope", "resistance_intercept", "inside_share"]
    out = agg.select("symbol", "n", *[F.when(ok, F.col(c)).alias(c) for c in cols])
    return out.withColumn("next_support", F.col("support_slope") * F.col("n") + F.col("support_intercept")).withColumn(
        "next_resistance", F.col("resistance_slope") * F.col("n") + F.col("resistance_intercept")
    )


def ar_forecast(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    b = bars(spark, root)
    fitted = ts.ar_fit(b, BY, "day", "close", n)
    return b.select("symbol").distinct().join(fitted, "symbol", "left").select("symbol", "coef", "forecast")


def cumulative_growth(spark: SparkSession, root: str) -> DataFrame:
    r = ts.returns(bars(spark, root), BY, ORDER, "close")
    out = ts.running_totals(r, BY, ORDER, "volume", "simple_return")
    return out.select("symbol", "day", "cum_volume", "growth")


def up_down_walk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    r = ts.returns(bars(spark, root), BY, ORDER, "close")
    return ts.walk_stats(r, BY, ORDER, "diff", k)


def market_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Yearly Pearson correlation of each symbol's simple returns with the day's mean return.

    The market series has one row per trading day, so the join back is against
    a calendar-sized table.
    """
    r = ts.returns(bars(spark, root), BY, ORDER, "close").where(F.col("simple_return").isNotNull())
    market = r.groupBy("day").agg(F.avg("simple_return").alias("market_return"))
    pairs = r.join(market, "day").withColumn("year", F.year("day"))
    agg = pairs.groupBy("symbol", "year").agg(
        F.count("*").alias("pairs"),
        F.corr("simple_return", "market_return").alias("_corr"),
        F.var_pop("simple_return").alias("_vx"),
        F.var_pop("market_return").alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("symbol", F.col("year").cast("int"), "pairs", F.when(ok, F.col("_corr")).alias("corr"))


def yearly_benchmark_correlation(spark: SparkSession, root: str, benchmark: str | None = None) -> DataFrame:
    """Per year, the Pearson correlation of each symbol's daily returns with those of one symbol.

    The benchmark is the first symbol with a return unless one is named. Its series has a row
    per trading day.
    """
    r = ts.returns(bars(spark, root), BY, ORDER, "close").where(F.col("simple_return").isNotNull())
    r = r.select("symbol", "day", F.year("day").alias("year"), F.col("simple_return").alias("x"))
    name = benchmark if benchmark is not None else r.agg(F.min("symbol")).first()[0]
    base = r.where(F.col("symbol") == F.lit(name)).select("day", F.col("x").alias("y"))
    both = r.join(base, "day", "left")
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    agg = both.groupBy("year", "symbol").agg(
        F.count("y").alias("pairs"), F.corr(x, F.col("y")).alias("_corr"),
        (F.min(x) < F.max(x)).alias("_x_moves"), (F.min("y") < F.max("y")).alias("_y_moves"),
    )
    corr = F.when((F.col("pairs") >= 2) & F.col("_x_moves") & F.col("_y_moves"), F.col("_corr"))
    return agg.select("year", "symbol", F.lit(name).cast("string").alias("benchmark"), "pairs", corr.alias("corr"))


def walk_crossing_summary(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """One row over all symbols' walks: how far they go, how many reach ``k``, and after how many steps on average."""
    return up_down_walk(spark, root, k).agg(
        F.count("*").alias("walks"), F.min("walk_min").alias("lowest"), F.max("walk_max").alias("highest"),
        F.count("crossing_step").alias("crossed"), F.avg("crossing_step").alias("mean_crossing"),
    )


def return_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    r = _log_returns(spark, root)
    stats = r.groupBy("symbol").agg(F.avg("log_return").alias("_m"), F.stddev_samp("log_return").alias("_s"))
    z = (F.col("log_return") - F.col("_m")) / F.col("_s")
    out = r.join(stats, "symbol").where(F.col("_s").isNotNull() & (F.col("_s") != 0)).withColumn("z", z)
    return out.where(F.abs("z") > k).select("symbol", "day", "log_return", "z", (F.signum("z") * k).alias("clipped"))


def approx_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of log returns (bounded memory per symbol, rank error about n / accuracy)."""
    r = _log_returns(spark, root)
    ps = [0.01, 0.05, 0.5, 0.95, 0.99]
    agg = r.groupBy("symbol").agg(F.count("*").alias("n"), F.percentile_approx("log_return", ps, accuracy).alias("_q"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.select("symbol", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def gain_day_stats(spark: SparkSession, root: str) -> DataFrame:
    r = ts.returns(bars(spark, root), BY, ORDER, "close").where(F.col("gain").isNotNull())
    agg = r.groupBy("symbol").agg(F.count("*").alias("days"), F.count_if("gain").alias("up_days"))
    return agg.select(
        "symbol", "days", "up_days",
        (F.col("up_days") > 0).alias("any_gain"),
        (F.col("up_days") == F.col("days")).alias("all_gain"),
        (F.col("up_days") / F.col("days")).alias("up_share"),
    )


def demeaned_close(spark: SparkSession, root: str) -> DataFrame:
    b = bars(spark, root)
    means = b.groupBy("symbol").agg(F.avg("close").alias("symbol_mean"))
    out = b.join(means, "symbol")
    return out.select("symbol", "day", "close", "symbol_mean", (F.col("close") - F.col("symbol_mean")).alias("demeaned"))


def close_range_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Peak-to-peak close per symbol and calendar year (repeated rows count as bars)."""
    b = bars(spark, root, dedup=False).where(F.col("close").isNotNull()).withColumn("year", F.year("day").cast("int"))
    return b.groupBy("symbol", "year").agg(
        F.count("*").alias("bars"), (F.max("close") - F.min("close")).alias("peak_to_peak")
    )


def crossover_backtest_job(spark: SparkSession, root: str, short: int = 5, long: int = 20) -> DataFrame:
    """Return, worst fall and trades of a moving-average rule on every symbol, beside buying and holding.

    Bars whose close isn't a positive number are left out.
    """
    priced = bars(spark, root).where((F.col("close") > 0) & ~F.isnan("close"))
    return ts.crossover_backtest(priced, BY, [*ORDER, "close"], "close", short, long)


def price_risk_simulation_job(spark: SparkSession, root: str, paths: int = 10_000, steps: int = 21, seed: int = 7) -> DataFrame:
    """The median return of a month per symbol, and the loss that one month in twenty exceeds.

    Months are ``steps`` random daily returns, drawn with the mean and deviation of the symbol's past ones.
    """
    stats = _log_returns(spark, root).groupBy("symbol").agg(
        F.count("*").alias("n"), F.avg("log_return").alias("mean"), F.stddev_pop("log_return").alias("deviation")
    ).where(F.col("n") >= 2)
    found = simulated_returns(stats, "symbol", "mean", "deviation", [0.5, 0.05], paths, steps, seed)
    return found.select("symbol", "n", F.get("returns", 0).alias("median_return"), (-F.get("returns", 1)).alias("value_at_risk"))


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays inside each symbol's active span without a bar; ``shared`` marks market-wide gaps.

    The calendar is generated per symbol from its span, so its size is bounded
    by the span, and the set of days with any bar is calendar-sized.
    """
    b = bars(spark, root, dedup=False).where(F.col("day").isNotNull()).select("symbol", "day")
    spans = b.groupBy("symbol").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    cal = spans.select("symbol", F.explode(F.sequence("_a", "_b", F.expr("interval 1 day"))).alias("day")).where(
        F.weekday("day") < 5
    )
    present = b.distinct()
    missing = cal.join(present, ["symbol", "day"], "left_anti")
    any_bar = b.select("day").distinct().withColumn("_any", F.lit(True))
    return missing.join(any_bar, "day", "left").select("symbol", "day", F.col("_any").isNull().alias("shared"))


def stack_bar_fields(spark: SparkSession, root: str) -> DataFrame:
    return stack_columns(bars(spark, root), ["symbol", "day"], FIELDS, "field", "value")


def pivot_bar_fields(long_rows: DataFrame) -> DataFrame:
    """Long (symbol, day, field, value) rows back to one wide bar; fails on a duplicate cell."""
    return pivot_unique(long_rows, ["symbol", "day"], "field", "value", FIELDS)


def wide_quarters(long_rows: DataFrame) -> DataFrame:
    """Long (symbol, quarter_end, item, mean, days) rows as one row per symbol and quarter.

    Both measures are null for an item that is missing; a cell with two rows is an error.
    """
    ids = ["symbol", "quarter_end"]
    means = pivot_unique(long_rows, ids, "item", "mean", FIELDS).withColumnsRenamed({f: f"mean_{f}" for f in FIELDS})
    days = pivot_unique(long_rows, ids, "item", "days", FIELDS).withColumnsRenamed({f: f"days_{f}" for f in FIELDS})
    return means.join(days, ids)


def patch_bars(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Primary values where present and non-null, else the secondary feed's; rows of either side kept."""
    return combine_first(primary, secondary, ["symbol", "day"], FIELDS)


def wide_closes(spark: SparkSession, root: str) -> DataFrame:
    """One row per day with ``closes``, a map from each symbol to its close (null where it is missing).

    A map holds any number of symbols, while a column each would make the schema grow with the data.
    """
    b = bars(spark, root).where(F.col("day").isNotNull())
    cells = F.array_sort(F.collect_list(F.struct("symbol", "close")))
    return b.groupBy("day").agg(F.map_from_entries(cells).alias("closes"))


def long_closes(wide: DataFrame) -> DataFrame:
    """The (day, symbol, close) rows that :func:`wide_closes` was made from."""
    return wide.select("day", F.explode("closes").alias("symbol", "close"))


# Reference SQL (DuckDB dialect) for the deterministic bar jobs; tables are views named as in the folder.
_BARS_CTE = """WITH b AS (
  SELECT DISTINCT symbol, try_strptime(day, '%d-%m-%Y')::DATE AS day, open, high, low, close, volume FROM daily_bars)"""
_RETURNS_CTE = _BARS_CTE + """,
r AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM b),
ret AS (SELECT *, close - prev_close AS diff,
  CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS simple_return,
  CASE WHEN prev_close <> 0 AND close / prev_close > 0 THEN ln(close / prev_close) END AS log_return,
  CASE WHEN close - prev_close IS NULL THEN NULL ELSE close - prev_close > 0 END AS gain FROM r)"""

LOAD_DAILY_BARS_SQL = """SELECT *, coalesce(day IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume >= 0 AND low <= least(open, close) AND greatest(open, close) <= high, false) AS valid
FROM (SELECT symbol, try_strptime(day, '%d-%m-%Y')::DATE AS day, open, high, low, close, volume FROM (SELECT DISTINCT * FROM daily_bars))"""
DAILY_RETURNS_SQL = _RETURNS_CTE + """
SELECT symbol, day, close, prev_close, diff, simple_return, log_return, gain FROM ret"""

VOLATILITY_SQL = _RETURNS_CTE + """,
s AS (SELECT symbol, count(log_return) AS n, avg(log_return) AS m, stddev_pop(log_return) AS sd FROM ret GROUP BY symbol)
SELECT symbol, n,
  CASE WHEN n >= 2 THEN m END AS mean_log_return,
  CASE WHEN n >= 2 THEN sd END AS std_log_return,
  CASE WHEN n >= 2 AND m <> 0 THEN sd / m / sqrt(1.0 / 252) END AS ratio_annual,
  CASE WHEN n >= 2 AND m <> 0 THEN sd / m / sqrt(1.0 / 252) * sqrt(1.0 / 12) END AS ratio_monthly,
  CASE WHEN n >= 2 THEN sd * sqrt(252) END AS annual_vol
FROM s"""

VWAP_SQL = _BARS_CTE + """
SELECT symbol, count(*) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL) AS bars,
  CASE WHEN sum(volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL) <> 0 THEN
    sum(close * volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL)
    / sum(volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL) END AS vwap
FROM b GROUP BY symbol"""

TWAP_SQL = _BARS_CTE + """,
n AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS i FROM b WHERE close IS NOT NULL)
SELECT symbol, count(*) AS bars, CASE WHEN sum(i) > 0 THEN sum(i * close) / sum(i) END AS twap FROM n GROUP BY symbol"""

WEEKDAY_PROFILE_SQL = _BARS_CTE + """,
g AS (SELECT symbol, (isodow(day) - 1)::INT AS weekday, count(*) AS bars, avg(close) AS mean_close
      FROM b WHERE close IS NOT NULL GROUP BY ALL)
SELECT symbol, weekday, bars, mean_close,
  row_number() OVER (PARTITION BY symbol ORDER BY mean_close DESC, weekday) = 1 AS best,
  row_number() OVER (PARTITION BY symbol ORDER BY mean_close ASC, weekday) = 1 AS worst
FROM g"""

WEEKLY_OHLC_SQL = _BARS_CTE + """
SELECT symbol, date_trunc('week', day)::DATE AS week_start, arg_min_null(open, day) AS open, max(high) AS high,
  min(low) AS low, arg_max_null(close, day) AS close, sum(volume) AS volume, count(*) AS bars
FROM b GROUP BY ALL"""

TRUE_RANGE_SQL = _BARS_CTE + """,
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM b)
SELECT symbol, day, prev_close,
  CASE WHEN high IS NOT NULL AND low IS NOT NULL AND prev_close IS NOT NULL
       THEN greatest(high - low, high - prev_close, prev_close - low) END AS true_range
FROM p"""

SIMPLE_MOVING_AVERAGE_SQL = _BARS_CTE + """
SELECT symbol, day, close,
  CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS sma
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

BOLLINGER_BANDS_SQL = _BARS_CTE + """,
m AS (SELECT symbol, day, close,
  CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS middle,
  CASE WHEN count(close) OVER w = 5 THEN stddev_pop(close) OVER w END AS dev
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
k AS (SELECT *, middle + 2 * dev AS upper, middle - 2 * dev AS lower,
  CASE WHEN middle IS NOT NULL THEN middle - 2 * dev < close AND close < middle + 2 * dev END AS inside FROM m)
SELECT symbol, day, close, middle, upper, lower, inside,
  (count(*) FILTER (WHERE inside) OVER (PARTITION BY symbol))::DOUBLE
    / nullif(count(middle) OVER (PARTITION BY symbol), 0) AS inside_share
FROM k"""

GAIN_DAY_STATS_SQL = _RETURNS_CTE + """
SELECT symbol, count(*) AS days, count(*) FILTER (WHERE gain) AS up_days,
  count(*) FILTER (WHERE gain) > 0 AS any_gain, count(*) FILTER (WHERE gain) = count(*) AS all_gain,
  (count(*) FILTER (WHERE gain))::DOUBLE / count(*) AS up_share
FROM ret WHERE gain IS NOT NULL GROUP BY symbol"""

DEMEANED_CLOSE_SQL = _BARS_CTE + """
SELECT symbol, day, close, avg(close) OVER (PARTITION BY symbol) AS symbol_mean,
  close - avg(close) OVER (PARTITION BY symbol) AS demeaned FROM b"""

CLOSE_RANGE_BY_YEAR_SQL = """
SELECT symbol, year(try_strptime(day, '%d-%m-%Y'))::INT AS year, count(*) AS bars, max(close) - min(close) AS peak_to_peak
FROM daily_bars WHERE close IS NOT NULL GROUP BY ALL"""

RETURN_OUTLIERS_SQL = _RETURNS_CTE + """,
z AS (SELECT symbol, day, log_return,
  (log_return - avg(log_return) OVER (PARTITION BY symbol)) / stddev_samp(log_return) OVER (PARTITION BY symbol) AS z,
  stddev_samp(log_return) OVER (PARTITION BY symbol) AS s FROM ret WHERE log_return IS NOT NULL)
SELECT symbol, day, log_return, z, sign(z) * 3.0 AS clipped FROM z WHERE s IS NOT NULL AND s <> 0 AND abs(z) > 3"""

STACK_BAR_FIELDS_SQL = _BARS_CTE + """
SELECT symbol, day, field, value FROM (UNPIVOT b ON open, high, low, close, volume INTO NAME field VALUE value)
WHERE value IS NOT NULL"""

MISSING_TRADING_DAYS_SQL = """WITH b AS (SELECT DISTINCT symbol, try_strptime(day, '%d-%m-%Y')::DATE AS day FROM daily_bars),
span AS (SELECT symbol, min(day) AS a, max(day) AS z FROM b GROUP BY symbol),
cal AS (SELECT symbol, unnest(generate_series(a, z, INTERVAL 1 DAY))::DATE AS day FROM span),
miss AS (SELECT c.symbol, c.day FROM cal c WHERE isodow(c.day) <= 5
         AND NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = c.symbol AND b.day = c.day))
SELECT symbol, day, day NOT IN (SELECT day FROM b) AS shared FROM miss"""

MARKET_CORRELATION_SQL = _RETURNS_CTE + """,
x AS (SELECT symbol, day, simple_return FROM ret WHERE simple_return IS NOT NULL),
mk AS (SELECT day, avg(simple_return) AS m FROM x GROUP BY day),
p AS (SELECT x.symbol, year(x.day)::INT AS year, x.simple_return AS r, mk.m FROM x JOIN mk USING (day)),
g AS (SELECT symbol, year, count(*) AS pairs, corr(r, m) AS c, var_pop(r) AS vr, var_pop(m) AS vm FROM p GROUP BY ALL)
SELECT symbol, year, pairs, CASE WHEN pairs >= 2 AND vr > 0 AND vm > 0 THEN c END AS corr FROM g"""

UP_DOWN_WALK_SQL = _RETURNS_CTE + """,
s AS (SELECT symbol, day, CASE WHEN diff > 0 THEN 1 ELSE -1 END AS step FROM ret WHERE diff IS NOT NULL),
w AS (SELECT symbol, day, sum(step) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS walk,
      row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS n FROM s)
SELECT symbol, count(*) AS steps, min(walk)::BIGINT AS walk_min, max(walk)::BIGINT AS walk_max,
  arg_max(walk, n)::BIGINT AS walk_final, min(n) FILTER (WHERE abs(walk) >= 10)::BIGINT AS crossing_step
FROM w GROUP BY symbol"""

TREND_LINES_SQL = _BARS_CTE + """,
t AS (SELECT symbol, close, (row_number() OVER (PARTITION BY symbol ORDER BY day) - 1)::DOUBLE AS t,
        (high + low + close) / 3 - (high - low) AS sup, (high + low + close) / 3 + (high - low) AS res
      FROM b WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
f AS (SELECT *, regr_slope(sup, t) OVER (PARTITION BY symbol) AS ss, regr_intercept(sup, t) OVER (PARTITION BY symbol) AS si,
        regr_slope(res, t) OVER (PARTITION BY symbol) AS rs, regr_intercept(res, t) OVER (PARTITION BY symbol) AS ri FROM t),
g AS (SELECT symbol, count(*) AS n, any_value(ss) AS ss, any_value(si) AS si, any_value(rs) AS rs, any_value(ri) AS ri,
        avg(CASE WHEN ss * t + si < close AND close < rs * t + ri THEN 1.0 ELSE 0.0 END) AS share FROM f GROUP BY symbol)
SELECT symbol, n,
  CASE WHEN n >= 2 THEN ss END AS support_slope, CASE WHEN n >= 2 THEN si END AS support_intercept,
  CASE WHEN n >= 2 THEN rs END AS resistance_slope, CASE WHEN n >= 2 THEN ri END AS resistance_intercept,
  CASE WHEN n >= 2 THEN share END AS inside_share,
  CASE WHEN n >= 2 THEN ss * n + si END AS next_support, CASE WHEN n >= 2 THEN rs * n + ri END AS next_resistance
FROM g"""

WEIGHTED_MOVING_AVERAGE_SQL = _BARS_CTE + """,
wt AS (SELECT j, exp(-1 + j / 4.0) / (SELECT sum(exp(-1 + k / 4.0)) FROM range(5) r(k)) AS a FROM range(5) r(j)),
l AS (SELECT symbol, day, close, lag(close, 4) OVER w AS c0, lag(close, 3) OVER w AS c1, lag(close, 2) OVER w AS c2,
        lag(close, 1) OVER w AS c3, close AS c4 FROM b WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT symbol, day, close,
  (SELECT a FROM wt WHERE j = 0) * c0 + (SELECT a FROM wt WHERE j = 1) * c1 + (SELECT a FROM wt WHERE j = 2) * c2
  + (SELECT a FROM wt WHERE j = 3) * c3 + (SELECT a FROM wt WHERE j = 4) * c4 AS ewma
FROM l"""

YEARLY_BENCHMARK_CORRELATION_SQL = _RETURNS_CTE + """,
x AS (SELECT symbol, day, simple_return AS r FROM ret WHERE simple_return IS NOT NULL),
base AS (SELECT symbol AS benchmark, day, r AS m FROM x WHERE symbol = (SELECT min(symbol) FROM x)),
g AS (SELECT year(x.day)::INT AS year, x.symbol, count(base.m) AS pairs, corr(r, m) AS c,
  min(CASE WHEN m IS NOT NULL THEN r END) < max(CASE WHEN m IS NOT NULL THEN r END) AND min(m) < max(m) AS moves
  FROM x LEFT JOIN base USING (day) GROUP BY ALL)
SELECT year, symbol, (SELECT min(symbol) FROM x) AS benchmark, pairs, CASE WHEN pairs >= 2 AND moves THEN c END AS corr FROM g"""

WALK_CROSSING_SUMMARY_SQL = _RETURNS_CTE + """,
s AS (SELECT symbol, day, CASE WHEN diff > 0 THEN 1 ELSE -1 END AS step FROM ret WHERE diff IS NOT NULL),
w AS (SELECT symbol, sum(step) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS walk,
      row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS n FROM s),
g AS (SELECT symbol, min(walk) AS lo, max(walk) AS hi, min(n) FILTER (WHERE abs(walk) >= 30) AS t FROM w GROUP BY symbol)
SELECT count(*) AS walks, min(lo)::BIGINT AS lowest, max(hi)::BIGINT AS highest, count(t) AS crossed, avg(t) AS mean_crossing FROM g"""

CROSSOVER_BACKTEST_SQL = _BARS_CTE + """,
p AS (SELECT symbol, day, close, row_number() OVER w AS n, avg(close) OVER (w ROWS 4 PRECEDING) AS s, avg(close) OVER (w ROWS 19 PRECEDING) AS l
  FROM b WHERE close > 0 AND NOT isnan(close) WINDOW w AS (PARTITION BY symbol ORDER BY day)),
g AS (SELECT *, CASE WHEN n >= 20 AND s - l > l * 1e-9 THEN 1 ELSE 0 END AS signal FROM p),
h AS (SELECT *, lag(signal, 1, 0) OVER w AS held, lag(close) OVER w AS prev FROM g WINDOW w AS (PARTITION BY symbol ORDER BY day)),
v AS (SELECT *, product(CASE WHEN held = 1 THEN close / prev ELSE 1 END) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS worth FROM h),
k AS (SELECT *, max(worth) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS peak FROM v)
SELECT symbol, count(*) AS bars, count(*) FILTER (signal <> held) AS trades, arg_max(worth, n) - 1 AS strategy_return,
  arg_max(close, n) / arg_min(close, n) - 1 AS hold_return, max((peak - worth) / peak) AS worst_fall FROM k GROUP BY symbol"""
