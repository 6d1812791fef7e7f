import re

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import behavior, documents, report_logs, sales
from tests.oracle import compare

ORACLE = {
    (report_logs, "scan_text_logs"): report_logs.SCAN_TEXT_LOGS_SQL,
    (report_logs, "parse_log_lines"): report_logs.PARSE_LOG_LINES_SQL,
    (report_logs, "idea_lookup"): report_logs.IDEA_LOOKUP_SQL,
    (report_logs, "route_counters"): report_logs.ROUTE_COUNTERS_SQL,
    (sales, "fill_sales_by_shop_mean"): sales.FILL_SALES_BY_SHOP_MEAN_SQL,
    (sales, "scale_sales"): sales.SCALE_SALES_SQL,
    (sales, "top_sales_days"): sales.TOP_SALES_DAYS_SQL,
    (sales, "sample_rows"): sales.SAMPLE_ROWS_SQL,
    (sales, "sample_per_shop"): sales.SAMPLE_PER_SHOP_SQL,
    (sales, "shuffle_rows"): sales.SHUFFLE_ROWS_SQL,
    (sales, "bootstrap_rows"): sales.BOOTSTRAP_ROWS_SQL,
    (sales, "sales_order_statistic"): sales.SALES_ORDER_STATISTIC_SQL,
    (sales, "sales_bucket_stats"): sales.SALES_BUCKET_STATS_SQL,
    (sales, "weekday_sales_pivot"): sales.WEEKDAY_SALES_PIVOT_SQL,
    (documents, "redact_emails"): documents.REDACT_EMAILS_SQL,
}


@pytest.mark.parametrize("key", sorted(ORACLE, key=lambda k: k[1]), ids=lambda k: k[1])
def test_match_reference_sql(spark, root, key):
    module, name = key
    compare(getattr(module, name)(spark, root), root, ORACLE[key])


def test_ingest_all_slots(spark, root, tmp_path):
    got = report_logs.log_ingest_job(spark, root, all_slots=True, out_dir=str(tmp_path / "ingest"))
    compare(got, root, report_logs.LOG_INGEST_SQL)


def test_ingest_one_slot_rejects_blank_and_keeps_late_lines(spark, root, tmp_path):
    with pytest.raises(ValueError):
        report_logs.log_ingest_job(spark, root, "2024-03-01", "", "05")
    out = report_logs.log_ingest_job(spark, root, "2024-03-01", "10", "05", out_dir=str(tmp_path / "slot"))
    rows = out.collect()
    assert rows and all((r.ds, r.hh, r.mi) == ("2024-03-01", "10", "05") for r in rows)
    sql = report_logs.LOG_INGEST_SQL + " WHERE ds = '2024-03-01' AND hh = '10' AND mi = '05'"
    compare(out, root, sql)


def test_ingest_slots_one_by_one(spark, root, tmp_path):
    out = str(tmp_path / "slots")
    slots = [("2024-03-01", "10", "05"), ("2024-03-01", "10", "10"), ("2024-03-01", "10", "05")]
    for slot in slots:
        rows = report_logs.log_ingest_job(spark, root, *slot, out_dir=out)
        compare(rows, root, report_logs.LOG_INGEST_SQL + " WHERE (ds, hh, mi) = ({!r}, {!r}, {!r})".format(*slot))
    both = report_logs.LOG_INGEST_SQL + " WHERE ds = '2024-03-01' AND hh = '10' AND mi IN ('05', '10')"
    compare(report_logs.read_routed(spark, f"{out}/tables"), root, both)
    counters = spark.read.schema("table_name string, type string, lines long, ds string, hh string, mi string").parquet(f"{out}/counters")
    compare(counters, root, f"SELECT table_name, type, count(*) AS lines, ds, hh, mi FROM ({both}) GROUP BY ALL")


def test_compact_layout(spark, root, tmp_path):
    import os

    out = str(tmp_path / "compact")
    got = report_logs.compact_routed_output(spark, root, out)
    compare(got, root, report_logs.LOG_INGEST_SQL)
    buckets = {r.table_name: r.writer_buckets for r in report_logs.type_routes(spark, root).collect()}
    for table in os.listdir(out):
        if not table.startswith("table_name="):
            continue
        name = table.split("=", 1)[1]
        for dirpath, _dirs, files in os.walk(os.path.join(out, table)):
            parquet = [f for f in files if f.endswith(".parquet")]
            assert len(parquet) <= buckets[name]


def test_behavior_wide(spark, root, tmp_path):
    got = behavior.behavior_wide_job(spark, root, all_slots=True, out_dir=str(tmp_path / "wide"))
    compare(got.drop("ip", "device_id"), root, behavior.BEHAVIOR_WIDE_SQL)


def test_sales_repair_matches_lagrange(spark, root):
    got = {(r.shop_id, r.day_no): r for r in sales.sales_repair_job(spark, root).collect()}
    df = pd.read_parquet(f"{root}/shop_sales.parquet")
    for shop, g in df.groupby("shop_id"):
        obs = {d: s for d, s in zip(g.day_no, g.sales) if s == s and s is not None and 400 <= s <= 5000}
        for d, s in zip(g.day_no, g.sales):
            r = got[(shop, d)]
            if d in obs:
                assert not r.filled and r.repaired == s
                continue
            pts = [(x, obs[x]) for x in range(d - 5, d + 6) if x != d and x in obs]
            assert r.filled
            if not pts:
                assert r.repaired is None
                continue
            val = sum(y * np.prod([(d - q) / (x - q) for q, _ in pts if q != x]) for x, y in pts)
            assert abs(r.repaired - val) <= 1e-6 * max(1.0, abs(val))


def test_extract_emails_matches_python(spark, root):
    pat = re.compile(r"([A-Z0-9._%+-]+)@([A-Z0-9.-]+)\.([A-Z]{2,4})", re.IGNORECASE | re.ASCII)
    expected = []
    for doc_id, text in pd.read_parquet(f"{root}/documents.parquet")[["doc_id", "text"]].itertuples(index=False):
        for i, m in enumerate(pat.finditer(text or "")):
            expected.append((doc_id, i, m.start(), m.group(0), m.group(1), m.group(2), m.group(3)))
    got = [tuple(r) for r in documents.extract_emails(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def test_encode_tokens_matches_python(spark, root):
    docs = pd.read_parquet(f"{root}/documents.parquet")[["doc_id", "text"]]
    words = [(d, i, w) for d, t in docs.itertuples(index=False) for i, w in enumerate((t or "").split())]
    counts = pd.Series([w for _, _, w in words]).value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10000]
    ids = {w: i for i, (w, _) in enumerate(ranked)}
    expected = sorted((d, i, w, ids.get(w, 10000)) for d, i, w in words)
    got = sorted(tuple(r) for r in documents.encode_tokens(spark, root).collect())
    assert got == expected


def test_sequence_windows_small(spark):
    from tablewright.operators import text

    # made-up token stream for the test: 0..44 in two documents
    rows = [(1, i, i) for i in range(20)] + [(2, i, 20 + i) for i in range(25)]
    toks = spark.createDataFrame(rows, "doc_id bigint, position int, token_id int")
    got = sorted(tuple(r) for r in text.lm_windows(text.token_stream(toks, "doc_id"), lanes=3, steps_len=4).collect())
    s, L = list(range(45)), 15
    steps = (L - 1) // 4
    exp = sorted((st, b, t, s[b * L + st * 4 + t], s[b * L + st * 4 + t + 1]) for st in range(steps) for b in range(3) for t in range(4))
    assert got == exp


def test_bigram_perplexity_small(spark):
    from pyspark.sql import functions as F

    from tablewright.operators import text

    # made-up documents for the test: even ids train, odd ids test; "d" is outside the vocabulary
    docs = spark.createDataFrame([(0, "a b a"), (2, "a b  c"), (1, "a b a d"), (3, "c"), (4, None)], "doc_id long, t string")
    vocab = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "word string, token_id int")
    counts = text.pair_counts(docs, "t", F.col("doc_id") % 2 == 0, vocab, 3)
    assert {(r.a, r.b): (r.train, r.test) for r in counts.collect()} == {(0, 1): (2, 1), (1, 0): (1, 1), (1, 2): (1, 0), (0, 3): (0, 1)}
    r = text.bigram_perplexity(counts, 4).first()
    chances = [(2 + 1) / (2 + 4), (1 + 1) / (2 + 4), (0 + 1) / (2 + 4)]
    assert r.test_pairs == 3 and abs(r.perplexity - np.exp(-np.mean(np.log(chances)))) < 1e-12
