"""Column helpers and text readers on small inputs built here."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions import dates, numbers, regex, strings


def test_string_helpers(spark):
    df = spark.createDataFrame([("a,b,a",), (" , x ,y",), (None,)], "s string")
    got = df.select(strings.find_index("s", "a").alias("i"), strings.count_occurrences(F.col("s"), "a").alias("n"),
                    strings.first_token(F.col("s")).alias("f")).collect()
    assert [tuple(r) for r in got] == [(0, 2, "a"), (-1, 0, "x"), (None, 0, None)]


def test_white_space_split_matches_python(spark):
    # made-up text for the test with Unicode and ASCII separator white space
    texts = ["a b\tc", "  lead and trail  ", "x y\x1cz", "", "\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strings.split_ws(F.col("t"))).collect()]
    assert got == [t.split() for t in texts]


def test_regex_helpers(spark):
    df = spark.createDataFrame([("call 555-1234 now",), ("none",)], "t string")
    g = [r[0] for r in df.select(regex.regex_groups(F.col("t"), r"(\d{3})-(\d{4})", ["area", "num"])).collect()]
    assert (g[0].area, g[0].num) == ("555", "1234") and g[1].area is None
    m = [r[0] for r in df.select(regex.first_match(F.col("t"), r"\d+")).collect()]
    assert (m[0].match, m[0].start, m[0].end) == ("555", 5, 8) and m[1] is None
    assert [r[0] for r in df.select(regex.matches_at_start(F.col("t"), "call")).collect()] == [True, False]
    # made-up e-mail text for the test
    mails = spark.createDataFrame([("a@b.com and A.B@c.co.uk",), (None,)], "t string")
    out = mails.select(regex.redact(F.col("t"), regex.EMAIL_PATTERN, "[email]", "@"), regex.count_matches(F.col("t"), regex.EMAIL_PATTERN, "@")).collect()
    assert [tuple(r) for r in out] == [("[email] and [email]", 2), (None, 0)]


def test_dates(spark):
    df = spark.createDataFrame([(1959, 1, "2024-03-01", "23", "55", "05-01-2024"), (2000, 4, "2024-03-02", "00", "00", "32-01-2024")],
                               "y int, q int, ds string, hh string, mi string, d string")
    got = df.select(dates.quarter_end(F.col("y"), F.col("q")).cast("string"), dates.slot_timestamp(F.col("ds"), F.col("hh"), F.col("mi")).cast("string"),
                    dates.parse_date(F.col("d"), "dd-MM-yyyy").cast("string")).collect()
    assert [tuple(r) for r in got] == [("1959-03-31", "2024-03-01 23:55:00", "2024-01-05"), ("2000-12-31", "2024-03-02 00:00:00", None)]


def test_numbers(spark):
    df = spark.createDataFrame([(1.5, 2.0), (-2.25, None)], "x double, y double")
    frac, whole = numbers.modf(F.col("x"))
    got = df.select(numbers.greatest_strict(F.col("x"), F.col("y")), frac, whole).collect()
    assert [tuple(r) for r in got] == [(2.0, 0.5, 1.0), (None, -0.25, -2.0)]
    draws = spark.range(2000).select(numbers.seeded_uniform(7, "id").alias("u"), numbers.seeded_normal(7, "id").alias("z"))
    stats = draws.agg(F.min("u"), F.max("u"), F.avg("z"), F.stddev("z")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2]) < 0.1 and abs(stats[3] - 1) < 0.1
    again = spark.range(2000).repartition(5).select("id", numbers.seeded_uniform(7, "id").alias("u"))
    assert sorted(again.collect()) == sorted(spark.range(2000).select("id", numbers.seeded_uniform(7, "id").alias("u")).collect())


def test_json_or_empty(spark):
    df = spark.createDataFrame([('[{"k": 1}]',), ("{oops",), (None,)], "t string")
    got = [r[0] for r in df.select(F.size(strings.parse_json_or_empty(F.col("t"), "array<struct<k:int>>"))).collect()]
    assert got == [1, 0, 0]


def test_log_time_parsing_ignores_session_zone(spark):
    # made-up log times for the test, including one inside a daylight-saving gap
    texts = ["2024-03-10 02:30:00", "2024-02-30 00:00:00", "2024-03-01 00:04:48 ", "2024-3-01 00:04:48", "2024-03-01 23:59:59", "2024-03-01 23:59:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [None if r[0] is None else str(r[0]) for r in df.select(dates.parse_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:00", None, None, None, "2024-03-01 23:59:59", None]


def test_wall_clock_instant_round_trip_in_any_zone(spark):
    # made-up times for the test, including daylight-saving gap and overlap hours in New York
    texts = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-03-01 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ntz = dates.parse_timestamp(F.col("t"))
        got = df.select(dates.instant_wall_clock(dates.wall_clock_instant(ntz)).cast("string"), F.unix_seconds(dates.wall_clock_instant(ntz))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    import calendar
    import datetime as dt

    assert [r[0] for r in got] == texts
    assert [r[1] for r in got] == [calendar.timegm(dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").timetuple()) for t in texts]
