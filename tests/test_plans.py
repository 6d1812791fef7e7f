"""Physical-plan properties: pruning, pushdown, broadcasts, no Python in expression operators,
and results that do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from tablewright.plans import access, bars, carts, donations, report_logs, sales
from tablewright.sources import partitions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_prunes_partitions(spark, root, tmp_path):
    table = str(tmp_path / "by_day")
    partitions.write_dynamic_partitions(access.access_log(spark, root), table, ["dt"])
    log = partitions.read_partitioned(spark, table, access.ACCESS_SCHEMA)
    scanned = partitions.scan_range(log, "dt", "2024-03-02", "2024-03-03")
    text = plan_text(scanned)
    assert "PartitionFilters: [isnotnull(dt" in text and "2024-03-02" in text
    assert scanned.count() == access.access_log(spark, root).where("dt between '2024-03-02' and '2024-03-03'").count()


def test_lookup_join_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan_text(report_logs.idea_lookup(spark, root))


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(donations.amount_describe(spark, root))
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "cand_nm" in read and "contb_receipt_amt" in read and "contbr_employer" not in read
    assert "PushedFilters: [IsNotNull(contb_receipt_amt), GreaterThan(contb_receipt_amt,0.0)]" in text


@pytest.mark.parametrize("job", [bars.daily_returns, bars.bollinger_bands, bars.weekly_ohlc, donations.party_recode,
                                 donations.amount_decile_bins, carts.cart_listing, report_logs.parse_log_lines,
                                 sales.sales_repair_job, access.host_traffic_job])
def test_expression_operators_stay_in_the_jvm(spark, root, job):
    text = plan_text(job(spark, root))
    assert not any(k in text for k in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))


def test_top_n_uses_partial_group_limit(spark, root):
    assert "WindowGroupLimit" in plan_text(access.top_hosts_per_day(spark, root))


def test_results_do_not_depend_on_partitioning(spark, root):
    from tablewright.operators import carts as cart_ops
    from tablewright.operators import timeseries as ts

    ev = carts.events(spark, root)
    items = carts.items(spark, root)
    a = sorted(cart_ops.cart_lines(ev, items).collect())
    b = sorted(cart_ops.cart_lines(ev.repartition(13, "event_id"), items.repartition(3)).collect())
    assert a == b
    b1 = bars.bars(spark, root)
    r1 = sorted(ts.returns(b1, ["symbol"], ["day"]).collect())
    r2 = sorted(ts.returns(b1.repartition(11), ["symbol"], ["day"]).collect())
    assert r1 == r2
    s1 = sorted(sales.shuffle_rows(spark, root).collect())
    assert [r.position for r in sorted(s1, key=lambda r: r.position)] == list(range(len(s1)))
    from tablewright.operators.ordering import shuffle_rows

    s2 = sorted(shuffle_rows(sales.shop_sales(spark, root).repartition(9), 42, sales.KEYS).select("position", *sales.KEYS, "sales").collect())
    assert s1 == s2
