"""Approximate distinct counts and quantiles.

Distinct counts use Theta sketches (``theta_sketch_agg``): a sketch is exact
while a group has fewer distinct values than its nominal entries (2^14 here)
and has a relative standard error of about 1/sqrt(2^14) < 1% beyond that.
Sketches merge map-side, so a hot group ships one small sketch per task
instead of its distinct values.

Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary, also merged
map-side); with accuracy 10000 the rank error is at most n/10000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.metrics import confirmed_rows

THETA_LG_NOMINAL_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Per ``group``: estimated number of distinct non-null ``value``s, as a double."""
    sketch = F.theta_sketch_agg(F.col(value), THETA_LG_NOMINAL_ENTRIES)
    return (df.groupBy(*group)
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias(name)))


def approx_unique_sessions_per_channel(attribution: DataFrame) -> DataFrame:
    """Estimated distinct sessionIds per (campaign, channel); null ids are groups."""
    return approx_distinct(attribution, ["campaignId", "channelId"], "sessionId", "estimatedSessions")


def approx_distinct_users_per_campaign(touches: DataFrame) -> DataFrame:
    """Estimated distinct touched users per campaign, from (userId, campaignId) touches."""
    return approx_distinct(touches, ["campaignId"], "userId", "estimatedUsers")


def campaign_cost_quantiles(attribution: DataFrame) -> DataFrame:
    """Per campaign, over confirmed rows with a cost: rows, approximate p50 and p90."""
    rows = confirmed_rows(attribution).where(F.col("billingCost").isNotNull())
    q = F.percentile_approx("billingCost", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("campaignId")
            .agg(F.count(F.lit(1)).alias("rowsCount"), q.alias("__q"))
            .select("campaignId", "rowsCount", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))
