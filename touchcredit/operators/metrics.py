"""Campaign and channel metrics over an attribution table.

Money is summed exactly: each cost is cast to ``decimal(18,6)`` (costs carry at
most two decimals and stay below 10^12), summed as a decimal, ranked on the
decimal and returned as a double, so the order of summation can never split a
tie.  Groups compare ids as exact text and treat a null id as one group.

Every metric aggregates before it ranks.  Aggregations combine partial results
map-side, so a hot campaign costs one partial row per task; ranks then run
over one row per group (campaigns are a fixed catalogue of a few hundred), and
the top-k filter on a literal rank lets Spark cut each partition to its top
ranks before the final single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.parsing import utc_date

MONEY = "decimal(18,6)"
COUNT_MODES = ("rows", "billed", "sessions")


def exact_sum(cost: Column | str = "billingCost") -> Column:
    """Exact decimal sum of the non-null costs; null when every cost is null."""
    c = F.col(cost) if isinstance(cost, str) else cost
    return F.sum(c.cast(MONEY))


def confirmed_rows(attribution: DataFrame) -> DataFrame:
    """Rows whose ``isConfirmed`` is true; false and null are dropped."""
    return attribution.where(F.col("isConfirmed"))


def campaign_revenue(attribution: DataFrame, confirmed_only: bool = True,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Per campaign (and the ``by`` columns): exact revenue ``revenueExact``,
    ``billingSum`` as double and ``rowsCount``."""
    rows = confirmed_rows(attribution) if confirmed_only else attribution
    return (rows.groupBy(*by, "campaignId")
            .agg(exact_sum().alias("revenueExact"), F.count(F.lit(1)).alias("rowsCount"))
            .withColumn("billingSum", F.col("revenueExact").cast("double")))


def campaign_confirmed_revenue(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue and row count for every campaign."""
    return campaign_revenue(attribution).select("campaignId", "billingSum", "rowsCount")


def _dense_rank(by: tuple[str, ...]) -> Column:
    w = Window.orderBy(F.col("revenueExact").desc_nulls_last())
    if by:
        w = Window.partitionBy(*by).orderBy(F.col("revenueExact").desc_nulls_last())
    return F.dense_rank().over(w)


def rank_campaigns(revenue: DataFrame, k: int | None = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Dense rank by exact revenue, largest first, nulls last; keep ranks <= ``k`` (all ties)."""
    ranked = revenue.withColumn("rank", _dense_rank(by))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(int(k)))
    return ranked.select(*by, "campaignId", "billingSum", "rank")


def top_campaigns(attribution: DataFrame, k: int = 10, confirmed_only: bool = True,
                  ordered: bool = True) -> DataFrame:
    """Campaigns with dense rank <= ``k`` by revenue, ties kept, largest first.

    ``confirmed_only=False`` counts every purchase, confirmed or not.
    """
    out = rank_campaigns(campaign_revenue(attribution, confirmed_only), k)
    return out.orderBy(F.col("billingSum").desc_nulls_last(), F.col("campaignId")) if ordered else out


def campaign_revenue_ranking(attribution: DataFrame) -> DataFrame:
    """Every campaign with its dense rank by confirmed revenue, no cut."""
    return rank_campaigns(campaign_revenue(attribution), k=None)


def channel_counts(attribution: DataFrame, count: str = "rows",
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Per (campaign, channel): ``sessionNum``.

    ``count='rows'`` counts rows, ``'billed'`` rows with a non-null cost (a
    pair whose costs are all null gets 0), ``'sessions'`` distinct sessionIds.
    """
    if count not in COUNT_MODES:
        raise ValueError(f"unknown count {count!r}; choose one of {COUNT_MODES}")
    measure = {"rows": F.count(F.lit(1)),
               "billed": F.count("billingCost"),
               "sessions": F.count_distinct("sessionId")}[count]
    return attribution.groupBy(*by, "campaignId", "channelId").agg(measure.alias("sessionNum"))


def keep_group_max(counts: DataFrame, group: tuple[str, ...] = ("campaignId",)) -> DataFrame:
    """Rows whose ``sessionNum`` equals the largest of their group, ties kept."""
    w = Window.partitionBy(*group)
    return (counts.withColumn("__max", F.max("sessionNum").over(w))
            .where(F.col("sessionNum") == F.col("__max")).drop("__max"))


def top_channels(attribution: DataFrame, count: str = "rows", ordered: bool = True) -> DataFrame:
    """Per campaign, the channel or channels with the largest ``sessionNum``."""
    out = keep_group_max(channel_counts(attribution, count)).select("campaignId", "channelId", "sessionNum")
    return out.orderBy("sessionNum", "campaignId", "channelId") if ordered else out


def unbeaten_channels(counts: DataFrame) -> DataFrame:
    """The same rows as :func:`keep_group_max`, as an anti-join: channels no other
    channel of the same campaign beats.  Null campaigns compare equal."""
    other = counts.select(F.col("campaignId").alias("__c"), F.col("sessionNum").alias("__n"))
    beaten = counts.join(other, (counts.campaignId.eqNullSafe(other.__c)) & (other.__n > counts.sessionNum),
                         "left_anti")
    return beaten


def daily_campaign_revenue(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue, rows and distinct purchases per UTC purchase date and campaign."""
    rows = confirmed_rows(attribution).where(F.col("purchaseTime").isNotNull())
    return (rows.groupBy(utc_date("purchaseTime").alias("date"), "campaignId")
            .agg(exact_sum().alias("revenueExact"),
                 F.count(F.lit(1)).alias("rowsCount"),
                 F.count_distinct("purchaseId").alias("purchases"))
            .withColumn("billingSum", F.col("revenueExact").cast("double")))


def daily_top_campaigns(attribution: DataFrame, k: int = 10) -> DataFrame:
    """For every purchase date, the campaigns with dense rank <= ``k``, ties kept."""
    return rank_campaigns(daily_campaign_revenue(attribution), k, by=("date",))


def daily_top_channels(attribution: DataFrame) -> DataFrame:
    """For every purchase date and campaign, the channel(s) with the most rows."""
    rows = attribution.where(F.col("purchaseTime").isNotNull()).withColumn("date", utc_date("purchaseTime"))
    counts = channel_counts(rows, by=("date",))
    return keep_group_max(counts, ("date", "campaignId")).select("date", "campaignId", "channelId", "sessionNum")


def campaign_channel_revenue(attribution: DataFrame) -> DataFrame:
    """Per (campaign, channel): confirmed revenue, all rows and distinct purchases."""
    return (attribution.groupBy("campaignId", "channelId")
            .agg(exact_sum(F.when(F.col("isConfirmed"), F.col("billingCost"))).cast("double")
                 .alias("confirmedRevenue"),
                 F.count(F.lit(1)).alias("rowsCount"),
                 F.count_distinct("purchaseId").alias("purchases")))


def channel_revenue_share(attribution: DataFrame) -> DataFrame:
    """Each channel's confirmed revenue and its share of all confirmed revenue.

    The total is summed over the per-channel rows (one per channel name), not
    over the attribution rows.
    """
    rows = confirmed_rows(attribution).where(F.col("billingCost").isNotNull())
    per_channel = rows.groupBy("channelId").agg(exact_sum().alias("__rev"))
    return (per_channel.withColumn("__total", F.sum("__rev").over(Window.partitionBy()))
            .select("channelId", F.col("__rev").cast("double").alias("revenue"),
                    F.when(F.col("__total") != 0,
                           (F.col("__rev").cast("double") / F.col("__total").cast("double")))
                    .alias("share")))
