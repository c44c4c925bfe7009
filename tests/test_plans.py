"""Physical plan shape of curation: one shuffle of the facts, a broadcast of
the catalogue, no Python in the hot path, and pruned scans."""

import re

from tallyspark.operators import quality
from tallyspark.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_plan(spark, data_dir):
    cur = jobs.curated_frame(spark, f"{data_dir}/sf0.01")
    plan = plan_text(cur)
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def _feed_scan_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    cols = [{c.split("#")[0] for c in s.split(",")} for s in scans]
    return [c for c in cols if "record_no" in c]


def test_report_scans_only_needed_columns(spark, data_dir):
    rep = jobs.revenue_by_channel(spark, f"{data_dir}/sf0.01")
    plan = plan_text(rep)
    scans = _feed_scan_columns(plan)
    assert len(scans) == 2
    for cols in scans:
        assert {"transaction_id", "purchase_location", "price", "quantity"} <= cols
        assert not cols & {"customer_name", "email", "phone", "product_name", "category", "city"}
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    assert "BatchEvalPython" not in plan


def test_rejected_rows_shuffle_digests(spark, data_dir):
    plan = plan_text(quality.quarantine_rejected_rows(jobs.stacked_feeds(spark, f"{data_dir}/sf0.001")))
    keys = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert keys and not any("email" in key or "customer_name" in key for key in keys)
