"""Campaign donations: recoding, filtering, pivots, top lists, size buckets and state shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregate import count_by_with_total, describe, global_stats, grouped_quantiles
from ..operators.ordering import top_n, top_n_per_group
from ..operators.versions import column_drift
from ..session import work_path
from ..sources.tables import read_table

# Recipients whose party is Democrat; WINSLOW-ABARA, CHIDI has no party; everyone else is Republican.
DEMOCRAT_RECIPIENTS = ["VARNEY, OSWIN", "CALDER, MIREILLE J.", "ESKANDARI, NOOR", "QUILLAN, BEATRIX"]
UNMAPPED_RECIPIENTS = ["WINSLOW-ABARA, CHIDI"]

# Placeholder texts that mean "not provided", for occupation and employer.
NOT_PROVIDED_TEXTS = ["INFORMATION REQUESTED PER BEST EFFORTS", "INFORMATION REQUESTED", "INFORMATION REQUESTED (BEST EFFORTS)"]
# Exact-text recodes of occupations and employers; other values pass through unchanged.
OCCUPATION_MAP = {**{t: "NOT PROVIDED" for t in NOT_PROVIDED_TEXTS}, "C.E.O.": "CEO"}
EMPLOYER_MAP = {**{t: "NOT PROVIDED" for t in NOT_PROVIDED_TEXTS}, "SELF": "SELF-EMPLOYED", "SELF EMPLOYED": "SELF-EMPLOYED"}

# The two recipients compared in the bucket and state reports.
COMPARED_RECIPIENTS = ["VARNEY, OSWIN", "CALDER, MIREILLE J."]
# Right-closed donation size edges for the bucket report.
SIZE_EDGES = [0, 1, 10, 100, 1000, 10000, 100000, 1000000, 10000000]


def donations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "donations")


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Exact-text dictionary recode; unknown values and nulls pass through."""
    out = None
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new))
    return out.otherwise(c) if out is not None else c


def party(cand: Column) -> Column:
    return F.when(cand.isin(DEMOCRAT_RECIPIENTS), "Democrat").when(cand.isin(UNMAPPED_RECIPIENTS), None).otherwise("Republican")


def with_recodes(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("party", party(F.col("cand_nm")))
        .withColumn("occupation", recode(F.col("contbr_occupation"), OCCUPATION_MAP))
        .withColumn("employer", recode(F.col("contbr_employer"), EMPLOYER_MAP))
    )


def party_recode(spark: SparkSession, root: str) -> DataFrame:
    d = with_recodes(donations(spark, root))
    return d.select("donation_id", "cand_nm", "party", "occupation", "employer", "contb_receipt_amt")


def occupation_party_totals(d: DataFrame, min_total: float) -> DataFrame:
    """Positive amounts with a party and an occupation, summed per occupation and party,
    keeping occupations whose total exceeds ``min_total``. The party values are fixed,
    so the pivot needs no value discovery."""
    kept = d.where((F.col("contb_receipt_amt") > 0) & F.col("party").isNotNull() & F.col("occupation").isNotNull())
    amt = F.col("contb_receipt_amt")
    agg = kept.groupBy(F.col("occupation").alias("contbr_occupation")).agg(
        F.coalesce(F.sum(F.when(F.col("party") == "Democrat", amt)), F.lit(0.0)).alias("democrat"),
        F.coalesce(F.sum(F.when(F.col("party") == "Republican", amt)), F.lit(0.0)).alias("republican"),
    )
    return agg.where(F.col("democrat") + F.col("republican") > min_total)


def donation_report_job(spark: SparkSession, root: str, min_total: float = 2_000_000, out_dir: str | None = None) -> DataFrame:
    """Recode, drop refunds and zeros, and report totals by occupation and party.

    Also writes the top occupations and employers per recipient, the size-bucket
    table and the state-share table under ``out_dir``.
    """
    out = out_dir or work_path(spark, "donation_report")
    d = with_recodes(donations(spark, root)).where(F.col("contb_receipt_amt") > 0)
    top_contributors(d).write.mode("overwrite").parquet(f"{out}/top_contributors")
    size_buckets(d).write.mode("overwrite").parquet(f"{out}/size_buckets")
    state_shares_of(d).write.mode("overwrite").parquet(f"{out}/state_shares")
    occupation_party_totals(d, min_total).write.mode("overwrite").parquet(f"{out}/occupation_party")
    return spark.read.parquet(f"{out}/occupation_party")


def top_contributors(d: DataFrame, dims: dict[str, int] | None = None) -> DataFrame:
    """Per recipient and dimension, the values with the ``n`` largest totals (ties by value)."""
    dims = dims or {"occupation": 7, "employer": 10}
    pos = d.where(F.col("contb_receipt_amt") > 0)
    parts = []
    for dim, n in dims.items():
        sums = pos.where(F.col(dim).isNotNull()).groupBy("cand_nm", F.col(dim).alias("value")).agg(
            F.sum("contb_receipt_amt").alias("total")
        )
        ranked = top_n_per_group(sums, ["cand_nm"], [F.desc("total"), F.asc("value")], n)
        parts.append(ranked.select("cand_nm", F.lit(dim).alias("dimension"), F.col("rank").cast("int"), "value", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_donor_occupations(spark: SparkSession, root: str) -> DataFrame:
    return top_contributors(with_recodes(donations(spark, root)))


def size_bucket_label(amount: Column, edges: list[float]) -> tuple[Column, Column]:
    """Right-closed (a, b] bucket label and lower edge; null outside the edges."""
    label, lower = None, None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (amount > a) & (amount <= b)
        text = f"({int(a)}, {int(b)}]"
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
        lower = F.when(cond, F.lit(float(a))) if lower is None else lower.when(cond, F.lit(float(a)))
    return label, lower


def size_buckets(d: DataFrame, recipients: list[str] | None = None, edges: list[float] | None = None) -> DataFrame:
    recipients = recipients or COMPARED_RECIPIENTS
    label, lower = size_bucket_label(F.col("contb_receipt_amt"), edges or SIZE_EDGES)
    sub = d.where(F.col("cand_nm").isin(recipients) & (F.col("contb_receipt_amt") > 0))
    sub = sub.withColumn("bucket", label).withColumn("lower", lower).where(F.col("bucket").isNotNull())
    agg = sub.groupBy("bucket", "lower", "cand_nm").agg(
        F.count("*").alias("donations"), F.sum("contb_receipt_amt").alias("total")
    )
    share = F.col("total") / F.sum("total").over(Window.partitionBy("bucket"))
    return agg.withColumn("share", share)


def donation_size_buckets(spark: SparkSession, root: str) -> DataFrame:
    return size_buckets(donations(spark, root))


def state_shares_of(d: DataFrame, recipients: list[str] | None = None, threshold: float = 100_000) -> DataFrame:
    """Each recipient's share of a state's total, for states whose total exceeds ``threshold``.

    Both recipients' totals come from one aggregation per state (a fixed two-value
    pivot), and unpivoting gives a row per recipient with 0 where it has none.
    """
    a, b = recipients or COMPARED_RECIPIENTS
    sub = d.where(F.col("cand_nm").isin(a, b) & (F.col("contb_receipt_amt") > 0) & F.col("contbr_st").isNotNull())
    amt = F.col("contb_receipt_amt")
    per_state = sub.groupBy("contbr_st").agg(
        F.coalesce(F.sum(F.when(F.col("cand_nm") == a, amt)), F.lit(0.0)).alias("_a"),
        F.coalesce(F.sum(F.when(F.col("cand_nm") == b, amt)), F.lit(0.0)).alias("_b"),
    ).withColumn("state_total", F.col("_a") + F.col("_b")).where(F.col("state_total") > threshold)
    long = per_state.select(
        "contbr_st", "state_total",
        F.explode(F.array(F.struct(F.lit(a).alias("cand_nm"), F.col("_a").alias("total")),
                          F.struct(F.lit(b).alias("cand_nm"), F.col("_b").alias("total")))).alias("_r"),
    )
    return long.select("contbr_st", "_r.cand_nm", "_r.total", "state_total", (F.col("_r.total") / F.col("state_total")).alias("share"))


def state_shares(spark: SparkSession, root: str) -> DataFrame:
    return state_shares_of(donations(spark, root))


def state_party_crosstab(spark: SparkSession, root: str) -> DataFrame:
    d = with_recodes(donations(spark, root)).where(F.col("party").isNotNull() & F.col("contbr_st").isNotNull())
    measures = {
        "democrat": F.count_if(F.col("party") == "Democrat"),
        "republican": F.count_if(F.col("party") == "Republican"),
        "all_parties": F.count("*"),
    }
    return count_by_with_total(d, "contbr_st", measures)


def amount_describe(spark: SparkSession, root: str) -> DataFrame:
    d = donations(spark, root).where(F.col("contb_receipt_amt") > 0)
    return describe(d, ["cand_nm"], "contb_receipt_amt")


def occupation_counts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    d = with_recodes(donations(spark, root)).where(F.col("occupation").isNotNull())
    counts = d.groupBy("occupation").agg(F.count("*").alias("donations"))
    ranked = top_n(counts, [F.desc("donations"), F.asc("occupation")], n)
    return ranked.select(F.col("rank").cast("int"), "occupation", "donations")


def amount_decile_bins(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Per recipient, bins at the exact interpolated quantiles of its positive amounts.

    Bin i holds (e_i, e_(i+1)] and bin 0 also holds e_0, so a value's bin is the
    number of inner edges strictly below it: ties never split and repeated edges
    leave empty bins out. The edges table has one row per recipient.
    """
    d = donations(spark, root).where(F.col("contb_receipt_amt") > 0)
    ps = [i / bins for i in range(bins + 1)]
    edges = grouped_quantiles(d, ["cand_nm"], "contb_receipt_amt", ps, "_e")
    amt = F.col("contb_receipt_amt")
    inner = F.slice("_e", 2, bins - 1)
    binned = d.join(edges, "cand_nm").withColumn("bin", F.size(F.filter(inner, lambda e: e < amt)).cast("int"))
    agg = binned.groupBy("cand_nm", "bin").agg(
        F.first("_e").alias("_e"), F.count("*").alias("donations"), F.sum("contb_receipt_amt").alias("total")
    )
    return agg.select(
        "cand_nm", "bin",
        F.element_at("_e", F.col("bin") + 1).alias("lower"),
        F.element_at("_e", F.col("bin") + 2).alias("upper"),
        "donations", "total",
    )


def refund_report(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient and month: gross receipts, refunds (negative), net and refund rows."""
    from ..functions.dates import parse_date

    d = donations(spark, root).withColumn("_d", parse_date(F.initcap(F.col("contb_receipt_dt")), "dd-MMM-yy"))
    d = d.where(F.col("_d").isNotNull()).withColumn("month", F.trunc("_d", "month"))
    amt = F.col("contb_receipt_amt")
    agg = d.groupBy("cand_nm", "month").agg(
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0.0)).alias("gross"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0.0)).alias("refunds"),
        F.count_if(amt < 0).alias("refund_rows"),
    )
    return agg.select("cand_nm", "month", "gross", "refunds", (F.col("gross") + F.col("refunds")).alias("net"), "refund_rows")


def amount_global_stats(spark: SparkSession, root: str) -> DataFrame:
    return global_stats(donations(spark, root), "contb_receipt_amt")


def donation_vs_recipient_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each donation with its recipient's mean amount (refunds included) and the ratio to it.

    The means are a grouped aggregate joined back (one row per recipient), not a
    window, so a recipient holding a large share of rows is not one task.
    """
    d = donations(spark, root)
    means = d.groupBy("cand_nm").agg(F.avg("contb_receipt_amt").alias("mean_contb_receipt_amt"))
    out = d.join(means, "cand_nm", "left")
    ratio = F.when(F.col("mean_contb_receipt_amt") != 0, F.col("contb_receipt_amt") / F.col("mean_contb_receipt_amt"))
    return out.select("donation_id", "cand_nm", "contb_receipt_amt", "mean_contb_receipt_amt", ratio.alias("ratio"))


def column_profile(spark: SparkSession, root: str, table: str = "donations") -> DataFrame:
    from ..sources.profile import column_profile as profile

    return profile(read_table(spark, root, table))


EXPORT_COLUMNS = ["donation_id", "cand_nm", "contbr_occupation", "contb_receipt_amt"]


def feed_drift_job(spark: SparkSession, root: str, old_year: str = "11", new_year: str = "12") -> DataFrame:
    """Compare the feed of one year with the year before, column by column: nulls, means and values never seen before.

    Years are the last two digits of the receipt date; other rows are left out.
    """
    date = F.col("contb_receipt_dt")
    rows = donations(spark, root).where(date.endswith(old_year) | date.endswith(new_year)).withColumn("_new", date.endswith(new_year))
    return column_drift(rows.drop("donation_id", "contb_receipt_dt"), "_new")


def export_csv(spark: SparkSession, root: str, sep: str = "|", null_text: str = "NULL", header: bool = True,
               columns: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write chosen donation columns as CSV with the given options and read them back with their types."""
    from ..sources.delimited import read_csv, write_csv

    cols = columns or EXPORT_COLUMNS
    d = donations(spark, root).select(*cols)
    out = out_dir or work_path(spark, "donations_csv")
    write_csv(d, out, sep, null_text, header)
    return read_csv(spark, out, d.schema, sep, null_text, header)


DONATION_CSV_SCHEMA = (
    "donation_id bigint, cand_nm string, contbr_occupation string, contbr_st string, "
    "contb_receipt_amt double, contb_receipt_dt string"
)


def read_donation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Donation CSV files where '' and 'NA' mean null everywhere and '-' also in contbr_st."""
    from ..sources.delimited import read_csv_null_tokens

    return read_csv_null_tokens(spark, path, DONATION_CSV_SCHEMA, ["", "NA"], {"contbr_st": ["-"]})


def csv_import_job(spark: SparkSession, path: str, skip: tuple[int, ...] = (0, 2, 3), sep: str = ";", quote: str = '"',
                   line_end: str = "\n", first: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Import donation files that carry comment lines and declare no types.

    The fields are stored as text once; their types are then found from the stored table.
    """
    from ..sources.delimited import read_csv_text, with_found_types

    out = out_dir or work_path(spark, "donations_import")
    read_csv_text(spark, path, sep, quote, line_end, skip, first).write.mode("overwrite").parquet(out)
    return with_found_types(spark.read.parquet(out))


# Reference SQL (DuckDB dialect) for the deterministic donation jobs.
_RECODED_CTE = """WITH d AS (
  SELECT *,
    CASE WHEN cand_nm IN ('VARNEY, OSWIN', 'CALDER, MIREILLE J.', 'ESKANDARI, NOOR', 'QUILLAN, BEATRIX') THEN 'Democrat'
         WHEN cand_nm = 'WINSLOW-ABARA, CHIDI' THEN NULL ELSE 'Republican' END AS party,
    CASE WHEN contbr_occupation IN ('INFORMATION REQUESTED PER BEST EFFORTS', 'INFORMATION REQUESTED',
                                    'INFORMATION REQUESTED (BEST EFFORTS)') THEN 'NOT PROVIDED'
         WHEN contbr_occupation = 'C.E.O.' THEN 'CEO' ELSE contbr_occupation END AS occupation,
    CASE WHEN contbr_employer IN ('INFORMATION REQUESTED PER BEST EFFORTS', 'INFORMATION REQUESTED',
                                  'INFORMATION REQUESTED (BEST EFFORTS)') THEN 'NOT PROVIDED'
         WHEN contbr_employer IN ('SELF', 'SELF EMPLOYED') THEN 'SELF-EMPLOYED' ELSE contbr_employer END AS employer
  FROM donations)"""

PARTY_RECODE_SQL = _RECODED_CTE + """
SELECT donation_id, cand_nm, party, occupation, employer, contb_receipt_amt FROM d"""

DONATION_REPORT_SQL = _RECODED_CTE + """,
g AS (SELECT occupation AS contbr_occupation,
        coalesce(sum(contb_receipt_amt) FILTER (WHERE party = 'Democrat'), 0) AS democrat,
        coalesce(sum(contb_receipt_amt) FILTER (WHERE party = 'Republican'), 0) AS republican
      FROM d WHERE contb_receipt_amt > 0 AND party IS NOT NULL AND occupation IS NOT NULL GROUP BY 1)
SELECT * FROM g WHERE democrat + republican > 2000000"""

TOP_DONOR_OCCUPATIONS_SQL = _RECODED_CTE + """,
o AS (SELECT cand_nm, 'occupation' AS dimension, occupation AS value, sum(contb_receipt_amt) AS total
      FROM d WHERE contb_receipt_amt > 0 AND occupation IS NOT NULL GROUP BY ALL),
e AS (SELECT cand_nm, 'employer' AS dimension, employer AS value, sum(contb_receipt_amt) AS total
      FROM d WHERE contb_receipt_amt > 0 AND employer IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cand_nm, dimension ORDER BY total DESC, value) AS rank FROM (FROM o UNION ALL FROM e))
SELECT cand_nm, dimension, rank::INT AS rank, value, total FROM r
WHERE (dimension = 'occupation' AND rank <= 7) OR (dimension = 'employer' AND rank <= 10)"""

DONATION_SIZE_BUCKETS_SQL = """WITH e(lo, hi) AS (VALUES (0, 1), (1, 10), (10, 100), (100, 1000), (1000, 10000),
    (10000, 100000), (100000, 1000000), (1000000, 10000000)),
b AS (SELECT '(' || e.lo || ', ' || e.hi || ']' AS bucket, e.lo::DOUBLE AS lower, d.cand_nm, d.contb_receipt_amt AS amt
      FROM donations d JOIN e ON d.contb_receipt_amt > e.lo AND d.contb_receipt_amt <= e.hi
      WHERE d.cand_nm IN ('VARNEY, OSWIN', 'CALDER, MIREILLE J.') AND d.contb_receipt_amt > 0),
g AS (SELECT bucket, lower, cand_nm, count(*) AS donations, sum(amt) AS total FROM b GROUP BY ALL)
SELECT *, total / sum(total) OVER (PARTITION BY bucket) AS share FROM g"""

STATE_SHARES_SQL = """WITH s AS (
  SELECT contbr_st,
    coalesce(sum(contb_receipt_amt) FILTER (WHERE cand_nm = 'VARNEY, OSWIN'), 0) AS a,
    coalesce(sum(contb_receipt_amt) FILTER (WHERE cand_nm = 'CALDER, MIREILLE J.'), 0) AS b
  FROM donations WHERE cand_nm IN ('VARNEY, OSWIN', 'CALDER, MIREILLE J.') AND contb_receipt_amt > 0 AND contbr_st IS NOT NULL
  GROUP BY contbr_st),
k AS (SELECT *, a + b AS state_total FROM s WHERE a + b > 100000)
SELECT contbr_st, 'VARNEY, OSWIN' AS cand_nm, a AS total, state_total, a / state_total AS share FROM k
UNION ALL
SELECT contbr_st, 'CALDER, MIREILLE J.', b, state_total, b / state_total FROM k"""

STATE_PARTY_CROSSTAB_SQL = _RECODED_CTE + """,
f AS (SELECT * FROM d WHERE party IS NOT NULL AND contbr_st IS NOT NULL)
SELECT contbr_st, count(*) FILTER (WHERE party = 'Democrat') AS democrat, count(*) FILTER (WHERE party = 'Republican') AS republican,
  count(*) AS all_parties FROM f GROUP BY contbr_st
UNION ALL
SELECT 'All', count(*) FILTER (WHERE party = 'Democrat'), count(*) FILTER (WHERE party = 'Republican'), count(*) FROM f"""

AMOUNT_DESCRIBE_SQL = """
SELECT cand_nm, count(contb_receipt_amt) AS count, avg(contb_receipt_amt) AS mean, stddev_samp(contb_receipt_amt) AS std,
  min(contb_receipt_amt) AS min, quantile_cont(contb_receipt_amt, 0.25) AS q25, quantile_cont(contb_receipt_amt, 0.5) AS q50,
  quantile_cont(contb_receipt_amt, 0.75) AS q75, max(contb_receipt_amt) AS max
FROM donations WHERE contb_receipt_amt > 0 GROUP BY cand_nm"""

OCCUPATION_COUNTS_SQL = _RECODED_CTE + """,
c AS (SELECT occupation, count(*) AS donations FROM d WHERE occupation IS NOT NULL GROUP BY occupation)
SELECT (row_number() OVER (ORDER BY donations DESC, occupation))::INT AS rank, occupation, donations
FROM c ORDER BY donations DESC, occupation LIMIT 10"""

AMOUNT_DECILE_BINS_SQL = """WITH p AS (SELECT * FROM donations WHERE contb_receipt_amt > 0),
e AS (SELECT cand_nm, quantile_cont(contb_receipt_amt, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e
      FROM p GROUP BY cand_nm),
b AS (SELECT p.cand_nm, p.contb_receipt_amt AS amt, e.e,
        len(list_filter(e.e[2:10], lambda x: x < p.contb_receipt_amt))::INT AS bin FROM p JOIN e USING (cand_nm))
SELECT cand_nm, bin, any_value(e)[bin + 1] AS lower, any_value(e)[bin + 2] AS upper, count(*) AS donations, sum(amt) AS total
FROM b GROUP BY cand_nm, bin"""

REFUND_REPORT_SQL = """WITH d AS (SELECT *, try_strptime(contb_receipt_dt, '%d-%b-%y')::DATE AS dd FROM donations)
SELECT cand_nm, date_trunc('month', dd)::DATE AS month,
  coalesce(sum(contb_receipt_amt) FILTER (WHERE contb_receipt_amt > 0), 0) AS gross,
  coalesce(sum(contb_receipt_amt) FILTER (WHERE contb_receipt_amt < 0), 0) AS refunds,
  coalesce(sum(contb_receipt_amt) FILTER (WHERE contb_receipt_amt > 0), 0)
    + coalesce(sum(contb_receipt_amt) FILTER (WHERE contb_receipt_amt < 0), 0) AS net,
  count(*) FILTER (WHERE contb_receipt_amt < 0) AS refund_rows
FROM d WHERE dd IS NOT NULL GROUP BY ALL"""

AMOUNT_GLOBAL_STATS_SQL = """
SELECT count(*) AS rows, sum(contb_receipt_amt) AS total, avg(contb_receipt_amt) AS mean, min(contb_receipt_amt) AS min,
  max(contb_receipt_amt) AS max, max(contb_receipt_amt) - min(contb_receipt_amt) AS range,
  (max(contb_receipt_amt) + min(contb_receipt_amt)) / 2 AS mid_range, var_pop(contb_receipt_amt) AS var_pop,
  stddev_pop(contb_receipt_amt) AS std_pop, count(*) FILTER (WHERE contb_receipt_amt > 0) AS positive,
  coalesce(bool_or(contb_receipt_amt < 0), false) AS any_refund, coalesce(bool_and(contb_receipt_amt > 0), true) AS all_positive
FROM donations"""

DONATION_VS_RECIPIENT_MEAN_SQL = """WITH m AS (SELECT cand_nm, avg(contb_receipt_amt) AS mean_contb_receipt_amt FROM donations GROUP BY cand_nm)
SELECT donation_id, cand_nm, contb_receipt_amt, mean_contb_receipt_amt,
  CASE WHEN mean_contb_receipt_amt <> 0 THEN contb_receipt_amt / mean_contb_receipt_amt END AS ratio
FROM donations LEFT JOIN m USING (cand_nm)"""

_DRIFT_TEXTS = ["cand_nm", "contbr_nm", "contbr_city", "contbr_st", "contbr_zip", "contbr_employer", "contbr_occupation", "receipt_desc"]
FEED_DRIFT_SQL = """WITH o AS (SELECT * FROM donations WHERE contb_receipt_dt LIKE '%11'), n AS (SELECT * FROM donations WHERE contb_receipt_dt LIKE '%12')
SELECT 'contb_receipt_amt' AS column_name, (SELECT avg((contb_receipt_amt IS NULL)::INT) FROM o) AS old_nulls, (SELECT avg((contb_receipt_amt IS NULL)::INT) FROM n) AS new_nulls,
  (SELECT avg(contb_receipt_amt) FROM o) AS old_mean, (SELECT avg(contb_receipt_amt) FROM n) AS new_mean, NULL AS unseen
""" + "\n".join(f"""UNION ALL SELECT '{c}', (SELECT avg(({c} IS NULL)::INT) FROM o), (SELECT avg(({c} IS NULL)::INT) FROM n), NULL, NULL,
  (SELECT avg(({c} NOT IN (SELECT {c} FROM o WHERE {c} IS NOT NULL))::INT) FROM n WHERE {c} IS NOT NULL)""" for c in _DRIFT_TEXTS)

EXPORT_CSV_SQL = "SELECT donation_id, cand_nm, contbr_occupation, contb_receipt_amt FROM donations"


def amount_by_state_party(spark: SparkSession, root: str) -> DataFrame:
    """Mean positive donation per state and party, with an 'All' column and row from the raw rows."""
    from ..operators.aggregate import pivot_with_margins

    d = with_recodes(donations(spark, root)).where(
        (F.col("contb_receipt_amt") > 0) & F.col("party").isNotNull() & F.col("contbr_st").isNotNull()
    )
    return pivot_with_margins(d, "contbr_st", "party", ["Democrat", "Republican"], "contb_receipt_amt")


AMOUNT_BY_STATE_PARTY_SQL = _RECODED_CTE + """,
f AS (SELECT * FROM d WHERE contb_receipt_amt > 0 AND party IS NOT NULL AND contbr_st IS NOT NULL)
SELECT contbr_st, avg(contb_receipt_amt) FILTER (WHERE party = 'Democrat') AS Democrat,
  avg(contb_receipt_amt) FILTER (WHERE party = 'Republican') AS Republican, avg(contb_receipt_amt) AS "All"
FROM f GROUP BY contbr_st
UNION ALL
SELECT 'All', avg(contb_receipt_amt) FILTER (WHERE party = 'Democrat'), avg(contb_receipt_amt) FILTER (WHERE party = 'Republican'),
  avg(contb_receipt_amt) FROM f"""
