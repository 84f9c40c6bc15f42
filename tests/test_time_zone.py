"""Results do not depend on the session time zone."""

import pytest

from crmlake.plans import contacts, deals, history, reports
from crmlake.streaming import monitors
from tests.oracle import assert_same

CASES = [
    ("deal_dates", deals.deal_dates, deals.DEAL_DATES_SQL),
    ("daily_change_counts", reports.daily_change_counts, reports.DAILY_CHANGE_COUNTS_SQL),
    ("monthly_closed_amounts", reports.monthly_closed_amounts, reports.MONTHLY_CLOSED_AMOUNTS_SQL),
    ("deal_cycle_days", reports.deal_cycle_days, reports.DEAL_CYCLE_DAYS_SQL),
    ("month_end_pipeline", history.month_end_pipeline, history.MONTH_END_PIPELINE_SQL),
    ("closedate_slips", history.closedate_slips, history.CLOSEDATE_SLIPS_SQL),
    ("deals_as_of", history.deals_as_of, history.DEALS_AS_OF_SQL),
    ("contacts_extract", contacts.contacts_extract, contacts.CONTACTS_EXTRACT_SQL),
    ("streaming_request_metrics", monitors.streaming_request_metrics,
     monitors.STREAMING_REQUEST_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_built_in_another_zone(spark, sf001, name, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = job(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(df, sql, sf001)
