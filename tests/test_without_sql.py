"""Reports without reference SQL, checked against brute force."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from touchcredit.operators import metrics
from touchcredit.operators.periods import in_period
from touchcredit.plans import reports
from tests.frames import multiset_diff, spark_rows


def test_cost_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stored = reports.stored_attribution(spark, d)
    costs = defaultdict(list)
    for r in stored.where(F.col("isConfirmed") & F.col("billingCost").isNotNull()).collect():
        costs[r.campaignId].append(r.billingCost)
    got = {r.campaignId: r for r in reports.campaign_cost_quantiles(spark, d).collect()}
    assert set(got) == set(costs)
    for campaign, values in costs.items():
        xs, n = sorted(values), len(values)
        row = got[campaign]
        assert row.rowsCount == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            k = max(1, math.ceil(q * n))
            allowed = {xs[j - 1] for j in range(1, n + 1) if abs(j - k) <= 0.01 * n + 1}
            assert value in allowed, (campaign, q, value)


def test_custom_period_metric_equals_metric_on_period_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stored = reports.stored_attribution(spark, d)
    expected = metrics.campaign_channel_revenue(in_period(stored, *reports.SEPTEMBER))
    assert multiset_diff(spark_rows(reports.period_metric(spark, d)), spark_rows(expected)) == ""
