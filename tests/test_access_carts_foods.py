import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import carts as cart_ops
from tablewright.plans import access, carts, foods
from tests.oracle import compare

ORACLE = {
    (access, "scan_partitions"): access.SCAN_PARTITIONS_SQL,
    (access, "host_report_job"): access.HOST_REPORT_SQL,
    (access, "host_traffic_job"): access.HOST_TRAFFIC_SQL,
    (access, "write_access_partitions"): access.WRITE_ACCESS_PARTITIONS_SQL,
    (access, "top_hosts_per_day"): access.TOP_HOSTS_PER_DAY_SQL,
    (access, "hosts_on_both_days"): access.HOSTS_ON_BOTH_DAYS_SQL,
    (access, "host_name_cleanup"): access.HOST_NAME_CLEANUP_SQL,
    (carts, "cart_state_job"): carts.CART_STATE_SQL,
    (carts, "cart_listing"): carts.CART_LISTING_SQL,
    (carts, "cart_totals"): carts.CART_TOTALS_SQL,
    (carts, "drop_duplicate_events"): carts.DROP_DUPLICATE_EVENTS_SQL,
    (carts, "repeated_events"): carts.REPEATED_EVENTS_SQL,
    (carts, "latest_action_per_line"): carts.LATEST_ACTION_PER_LINE_SQL,
    (carts, "user_item_lists"): carts.USER_ITEM_LISTS_SQL,
    (carts, "unknown_cart_items"): carts.UNKNOWN_CART_ITEMS_SQL,
    (carts, "item_first_image"): carts.ITEM_FIRST_IMAGE_SQL,
    (carts, "item_catalog_report"): carts.ITEM_CATALOG_REPORT_SQL,
    (foods, "nutrient_report_job"): foods.NUTRIENT_MEDIANS_SQL,
    (foods, "richest_food_per_nutrient"): foods.RICHEST_FOOD_PER_NUTRIENT_SQL,
    (foods, "duplicate_nutrients"): foods.DUPLICATE_NUTRIENTS_SQL,
    (foods, "flatten_portions"): foods.FLATTEN_PORTIONS_SQL,
    (foods, "food_tag_flags"): foods.FOOD_TAG_FLAGS_SQL,
    (foods, "food_group_summary"): foods.FOOD_GROUP_SUMMARY_SQL,
}


@pytest.mark.parametrize("key", sorted(ORACLE, key=lambda k: k[1]), ids=lambda k: k[1])
def test_match_reference_sql(spark, root, key):
    module, name = key
    compare(getattr(module, name)(spark, root), root, ORACLE[key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_fold_equals_event_replay(spark, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ev = pd.read_parquet(f"{root}/cart_events.parquet")
    expected = _replay_cart_events(ev, set(pd.read_parquet(f"{root}/catalog_items.parquet").id))
    got = {(r.user_id, r.item_id): (r.num, pd.Timestamp(r.created), pd.Timestamp(r.updated)) for r in carts.current_lines(spark, root).collect()}
    assert got == expected


def _replay_cart_events(ev, known):
    """Current lines by applying distinct events one at a time in (time, id) order."""
    ev = ev.drop_duplicates("event_id").sort_values(["event_ts", "event_id"])
    state = {}
    for r in ev.itertuples():
        key, line = (r.user_id, r.item_id), state.get((r.user_id, r.item_id))
        if r.action == "add":
            if line:
                line.update(num=line["num"] + 1, updated=r.event_ts)
            elif r.item_id in known:
                state[key] = {"num": 1, "created": r.event_ts, "updated": r.event_ts}
        elif r.action == "set" and line:
            line.update(num=line["num"] if pd.isna(r.num) else int(r.num), updated=r.event_ts)
        elif r.action == "delete":
            state.pop(key, None)
    return {k: (v["num"], pd.Timestamp(v["created"]), pd.Timestamp(v["updated"])) for k, v in state.items()}


@pytest.mark.parametrize("units", [("second", "hour"), ("second", "minute", "hour"), ("minute",), ("second", "day")])
def test_cart_fold_random_bursts_equal_replay(spark, units):
    import numpy as np

    # made-up events for the test: a few lines with dense random histories over two hours
    rng = np.random.default_rng(7)
    n = 3000
    ev = pd.DataFrame({
        "event_id": rng.permutation(n).astype("int64"),
        "user_id": rng.integers(1, 3, n).astype("int64"),
        "item_id": rng.integers(1, 4, n).astype("int64"),
        "action": rng.choice(["add", "add", "add", "set", "delete", "view"], n),
        "num": pd.array(np.where(rng.random(n) < 0.2, None, rng.integers(-2, 9, n)), dtype="Int32"),
        "event_ts": pd.Timestamp("2024-01-01 23:10:00") + pd.to_timedelta(rng.integers(0, 7200, n), unit="s"),
    })
    expected = _replay_cart_events(ev, {1, 2, 3})
    assert len(expected) >= 2
    rows = [(int(r.event_id), int(r.user_id), int(r.item_id), r.action, None if pd.isna(r.num) else int(r.num), str(r.event_ts))
            for r in ev.itertuples()]
    schema = "event_id bigint, user_id bigint, item_id bigint, action string, num int, ts string"
    events = spark.createDataFrame(rows, schema).withColumn("event_ts", F.to_timestamp_ntz("ts")).drop("ts")
    got = {(r.user_id, r.item_id): (r.num, pd.Timestamp(r.created), pd.Timestamp(r.updated))
           for r in cart_ops.fold_cart_lines(events, slice_units=units).collect()}
    assert got == expected


def test_cart_rules_on_small_log(spark):
    # made-up events for the test: set before add, add after delete, unknown item, null set, other action text
    events = spark.createDataFrame(
        [
            (1, 1, 10, "set", 5, "2024-01-01 00:00:01"), (2, 1, 10, "add", None, "2024-01-01 00:00:02"),
            (3, 1, 10, "add", None, "2024-01-01 00:00:03"), (4, 1, 10, "set", 7, "2024-01-01 00:00:04"),
            (5, 1, 10, "add", None, "2024-01-01 00:00:05"), (6, 1, 10, "set", None, "2024-01-01 00:00:06"),
            (7, 1, 11, "add", None, "2024-01-01 00:00:01"), (8, 1, 11, "delete", None, "2024-01-01 00:00:02"),
            (9, 1, 11, "add", None, "2024-01-01 00:00:09"), (10, 1, 99, "add", None, "2024-01-01 00:00:01"),
            (11, 2, 10, "Add", None, "2024-01-01 00:00:01"), (12, 2, 10, "add", None, "2024-01-01 00:00:01"),
            (12, 2, 10, "add", None, "2024-01-01 00:00:01"), (13, 2, 10, "set", -3, "2024-01-01 00:00:01"),
        ],
        "event_id bigint, user_id bigint, item_id bigint, action string, num int, ts string",
    ).selectExpr("*", "to_timestamp_ntz(ts) as event_ts").drop("ts")
    items = spark.createDataFrame([(10, "a", 100, " , x.jpg,y.jpg"), (11, "b", 250, None)], "id bigint, title string, price bigint, image string")
    got = {(r.user_id, r.item_id): (r.num, str(r.created), str(r.updated), r.item_image) for r in cart_ops.cart_lines(events, items).collect()}
    assert got == {
        (1, 10): (8, "2024-01-01 00:00:02", "2024-01-01 00:00:06", "x.jpg"),
        (1, 11): (1, "2024-01-01 00:00:09", "2024-01-01 00:00:09", None),
        (2, 10): (-3, "2024-01-01 00:00:01", "2024-01-01 00:00:01", "x.jpg"),
    }


def test_cart_json_malformed_text_parses_to_empty(spark):
    df = spark.createDataFrame([("[{]",), ("not json",), ('[{"itemId":1,"num":null}]',)], "t string")
    got = [r[0] for r in df.select(cart_ops.parse_cart_json(df["t"]).alias("p")).selectExpr("size(p)").collect()]
    assert got == [0, 0, 1]


def test_cart_json_round_trip(spark, root):
    rows = carts.cart_json_export(spark, root).collect()
    lines = {r.user_id: r.lines for r in carts.cart_totals(spark, root).collect()}
    qty = {r.user_id: r.quantity for r in carts.cart_totals(spark, root).collect()}
    assert {r.user_id: r.parsed_lines for r in rows} == lines
    assert {r.user_id: r.quantity for r in rows} == qty


def test_host_report_rejects_bad_ranges(spark, root):
    for a, b in [("", "2024-03-02"), ("2024-03-05", "2024-03-01"), ("2024-03-01", " ")]:
        with pytest.raises(ValueError):
            access.host_report_job(spark, root, a, b, "2024-03-09")


def test_host_report_rerun_replaces_only_its_partition(spark, root, tmp_path):
    table = str(tmp_path / "hosts")
    access.host_report_job(spark, root, "2024-03-01", "2024-03-02", "2024-03-02", table)
    access.host_report_job(spark, root, "2024-03-03", "2024-03-03", "2024-03-03", table)
    again = access.host_report_job(spark, root, "2024-03-03", "2024-03-04", "2024-03-03", table)
    from tablewright.sources.partitions import read_partitioned

    allp = read_partitioned(spark, table, "name string, count int, dt string")
    log = access.access_log(spark, root)
    assert allp.where("dt = '2024-03-02'").groupBy().sum("count").first()[0] == log.where("dt between '2024-03-01' and '2024-03-02'").count()
    assert again.groupBy().sum("count").first()[0] == log.where("dt between '2024-03-03' and '2024-03-04'").count()
    empty = access.host_report_job(spark, root, "2030-01-01", "2030-01-02", "2030-01-02", table)
    assert empty.count() == 0 and (tmp_path / "hosts" / "dt=2030-01-02").is_dir()


def test_both_traffic_tables_identical(spark, root, tmp_path):
    from tablewright.sources.partitions import read_partitioned

    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    access.host_traffic_job(spark, root, "2024-03-01", "2024-03-03", "2024-03-03", (a, b))
    schema = "name string, pv bigint, citycount int, dt string"
    ta, tb = read_partitioned(spark, a, schema), read_partitioned(spark, b, schema)
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0 and ta.count() > 0


def test_write_access_partitions_replaces_present_days_only(spark, root, tmp_path):
    table = str(tmp_path / "t")
    log = access.access_log(spark, root)
    access.write_access_partitions(spark, root, table)
    day = log.where("dt = '2024-03-05'").limit(3)
    back = access.write_access_partitions(spark, root, table, day)
    assert back.where("dt = '2024-03-05'").count() == 3
    assert back.where("dt = '2024-03-06'").count() == log.where("dt = '2024-03-06'").count()
    assert dict(back.dtypes)["dt"] == "string"


def test_approx_city_reach_error_bound(spark, root):
    got = {(r.dt, r.host): (r.cities, r.views) for r in access.approx_city_reach(spark, root).collect()}
    log = pd.read_parquet(f"{root}/access_log.parquet")
    log = log[log.host.notna()]
    for (d, h), g in log.groupby(["dt", "host"]):
        exact = g.city.dropna().nunique()
        est, views = got[(d, h)]
        assert views == len(g)
        assert abs(est - exact) <= (1 if exact < 20 else round(0.05 * exact))


def test_host_name_cleanup_merges_variants(spark):
    # made-up host names for the test
    df = spark.createDataFrame([("H1 ", 1, "d"), ("h1", 2, "d"), (" h1\t", 3, "d"), ("  ", 4, "d"), (None, 5, "d")], "host string, city int, dt string")
    from tablewright.functions.strings import strip_ws
    from pyspark.sql import functions as F

    named = df.where(F.col("host").isNotNull()).withColumn("n", F.lower(strip_ws(F.col("host")))).where("n != ''")
    got = named.groupBy("dt", "n").agg(F.count("*").alias("v"), F.countDistinct("host").alias("k")).collect()
    assert [(r.n, r.v, r.k) for r in got] == [("h1", 3, 3)]


@pytest.mark.parametrize("units", [("second",), ("minute",), ("hour",), ("day",), ("week",),
                                   ("minute", "day"), ("second", "minute", "hour", "day", "week")])
def test_cart_fold_independent_of_slice_size(spark, root, units):
    ev = carts.events(spark, root).dropDuplicates()
    base = sorted(cart_ops.fold_cart_lines(ev).collect())
    assert sorted(cart_ops.fold_cart_lines(ev, slice_units=units).collect()) == base


def test_city_value_counts(spark, root):
    compare(access.city_value_counts(spark, root), root, access.CITY_VALUE_COUNTS_SQL)
