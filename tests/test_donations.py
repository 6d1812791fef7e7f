import pytest

from tablewright.plans import donations
from tests.oracle import compare

ORACLE = {
    "party_recode": donations.PARTY_RECODE_SQL,
    "top_donor_occupations": donations.TOP_DONOR_OCCUPATIONS_SQL,
    "donation_size_buckets": donations.DONATION_SIZE_BUCKETS_SQL,
    "state_party_crosstab": donations.STATE_PARTY_CROSSTAB_SQL,
    "amount_describe": donations.AMOUNT_DESCRIBE_SQL,
    "occupation_counts": donations.OCCUPATION_COUNTS_SQL,
    "amount_decile_bins": donations.AMOUNT_DECILE_BINS_SQL,
    "refund_report": donations.REFUND_REPORT_SQL,
    "amount_global_stats": donations.AMOUNT_GLOBAL_STATS_SQL,
    "donation_vs_recipient_mean": donations.DONATION_VS_RECIPIENT_MEAN_SQL,
    "export_csv": donations.EXPORT_CSV_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_donations_match_reference_sql(spark, root, name):
    compare(getattr(donations, name)(spark, root), root, ORACLE[name])


def test_report_with_low_threshold(spark, root):
    sql = donations.DONATION_REPORT_SQL.replace("> 2000000", "> 5000")
    compare(donations.donation_report_job(spark, root, min_total=5000), root, sql)


def test_state_shares_with_low_threshold(spark, root):
    from tablewright.plans.donations import donations as table, state_shares_of

    sql = donations.STATE_SHARES_SQL.replace("> 100000", "> 1000")
    compare(state_shares_of(table(spark, root), threshold=1000), root, sql)


def test_amount_by_state_party(spark, root):
    compare(donations.amount_by_state_party(spark, root), root, donations.AMOUNT_BY_STATE_PARTY_SQL)
