"""Physical plans: partition pruning, pushed filters, no Python or cartesian steps."""

import os

from touchcredit import schemas
from touchcredit.operators.periods import in_period, in_period_partitioned
from touchcredit.plans import jobs, reports
from touchcredit.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_prunes_date_partitions(spark, data_root, tmp_dir):
    stored = reports.stored_attribution(spark, os.path.join(data_root, "sf0.01"))
    jobs.build_dated_attribution(stored, tmp_dir)
    dated = tables.read_date_partitioned(spark, tmp_dir, schemas.DATED_ATTRIBUTION)
    df = in_period_partitioned(dated, "2020-11-11", "2020-11-11")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in plan and "2020-11-11" in plan
    collected = df.collect()
    assert collected and all(str(r.date) == "2020-11-11" for r in collected)


def test_timestamp_period_filter_is_pushed_to_the_scan(spark, data_root):
    stored = reports.stored_attribution(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(in_period(stored, "2020-08-31", "2020-10-01"))
    assert "PushedFilters: [IsNotNull(purchaseTime), GreaterThanOrEqual(purchaseTime" in plan


def test_default_reports_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in ("raw_top_campaigns", "raw_top_channels", "sessionize_clickstream", "session_attribution",
                 "user_attribute_set", "top_campaigns_job", "attribution_model_comparison"):
        df = getattr(reports, name)(spark, data_dir)
        plan = _plan(df)
        for step in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "AggregateInPandas",
                     "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert step not in plan, (name, step)


def test_scans_read_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.campaign_touches(spark, data_dir))
    assert "ReadSchema: struct<userId:string,attributes:string>" in plan
