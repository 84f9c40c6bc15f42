"""Table reads: scans take only the columns and rows a job asks for."""

from crmlake.sources.tables import read_deal_records


def test_reads_prune_columns_and_push_filters(spark, sf001):
    df = read_deal_records(spark, sf001).where("updated_at IS NOT NULL").select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,updated_at:timestamp>" in plan
    assert "IsNotNull(updated_at)" in plan
