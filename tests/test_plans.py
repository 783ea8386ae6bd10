"""Physical plans: pruned scans, pushed filters, no Python where built-ins suffice."""
from changeline.operators import reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark):
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/landed_changes.parquet")
    plan = plan_of(reports.hourly_wiki_changes(landed))
    assert "ReadSchema: struct<timestamp:string,bot:string,wiki:string>" in plan
    plan = plan_of(reports.wiki_day_changes(landed))
    assert "ReadSchema: struct<title:string,user:string,bot:string,wiki:string,ts:string>" in plan


def test_topic_audit_reads_no_values(spark):
    msgs = spark.read.parquet(f"{data_dir('sf0.01')}/change_messages.parquet")
    plan = plan_of(reports.topic_offset_audit(msgs))
    assert "value:binary" not in plan and "key:binary" not in plan
