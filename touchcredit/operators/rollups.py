"""All-touches metrics without materialising the all-touches fan-out.

All-touches attribution yields, for each user u, every pair of one of u's
matched purchase rows with one of u's touches.  A campaign metric summed over
those rows therefore factorises per user:

    revenue(c)  = sum over u of touches(u, c) * confirmed cost(u)
    rows(c, ch) = sum over u of touches(u, c, ch) * matched rows(u)

so each side is first reduced to one row per user (purchases) or per
(user, campaign, channel) (touches), and only those small aggregates are
joined.  The result is exactly the metric over the attribution rows (sums are
exact decimals), but no task ever holds the r x t pairs of a hot user, and the
shuffle carries aggregates instead of the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.attributes import is_touch, with_attribute_ids
from touchcredit.operators.attribution import matched_purchases
from touchcredit.operators.clickstream import count_where, purchase_refs
from touchcredit.operators.metrics import MONEY, keep_group_max, rank_campaigns
from touchcredit.operators.periods import in_period


def user_touch_counts(clickstream: DataFrame) -> DataFrame:
    """(userId, campaignId, channelId, touches): touch rows per user and pair, copies included."""
    ids = with_attribute_ids(clickstream.select("userId", "attributes")).where(is_touch())
    return ids.groupBy("userId", "campaignId", "channelId").agg(F.count(F.lit(1)).alias("touches"))


def user_purchase_totals(purchases: DataFrame, clickstream: DataFrame, start=None, end=None) -> DataFrame:
    """Per buyer: matched (record, reference) rows, confirmed rows, confirmed costs.

    With ``start`` and ``end`` only purchases made on those UTC dates count.
    """
    matched = matched_purchases(purchases, clickstream)
    if start is not None:
        matched = in_period(matched, start, end)
    confirmed = F.col("isConfirmed")
    return (matched.groupBy("userId")
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_where(confirmed).alias("confirmedRows"),
                 count_where(confirmed & F.col("billingCost").isNotNull()).alias("confirmedBilled"),
                 F.sum(F.when(confirmed, F.col("billingCost").cast(MONEY))).alias("confirmedCost")))


def _per_user_join(purchases: DataFrame, clickstream: DataFrame, start=None, end=None) -> DataFrame:
    return user_touch_counts(clickstream).join(user_purchase_totals(purchases, clickstream, start, end),
                                               "userId")


def all_touches_campaign_revenue(purchases: DataFrame, clickstream: DataFrame,
                                 start=None, end=None) -> DataFrame:
    """Per campaign with a confirmed all-touches row: exact revenue and ``billingSum``.

    Equals grouping the confirmed all-touches attribution rows by campaign.
    """
    j = _per_user_join(purchases, clickstream, start, end)
    n = F.col("touches")
    per_campaign = (j.groupBy("campaignId")
                    .agg(F.sum(n * F.col("confirmedRows")).alias("confirmedRows"),
                         F.sum(n * F.col("confirmedBilled")).alias("billed"),
                         F.sum(F.col("confirmedCost") * n).alias("cost")))
    return (per_campaign.where(F.col("confirmedRows") > 0)
            .select("campaignId",
                    F.when(F.col("billed") > 0, F.col("cost")).alias("revenueExact"))
            .withColumn("billingSum", F.col("revenueExact").cast("double")))


def all_touches_top_campaigns(purchases: DataFrame, clickstream: DataFrame, k: int = 10,
                              start=None, end=None) -> DataFrame:
    """Top campaigns by confirmed all-touches revenue, ranks <= ``k`` with ties."""
    ranked = rank_campaigns(all_touches_campaign_revenue(purchases, clickstream, start, end), k)
    return ranked.orderBy(F.col("billingSum").desc_nulls_last(), "campaignId")


def all_touches_channel_counts(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """All-touches attribution rows per (campaign, channel), as ``sessionNum``."""
    j = _per_user_join(purchases, clickstream)
    return (j.groupBy("campaignId", "channelId")
            .agg(F.sum(F.col("touches") * F.col("rows")).cast("long").alias("sessionNum")))


def all_touches_top_channels(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Per campaign, the channel(s) with the most all-touches attribution rows."""
    return keep_group_max(all_touches_channel_counts(purchases, clickstream)).orderBy(
        "sessionNum", "campaignId", "channelId")


def all_touches_fanout(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Per attributed purchase id: attribution rows, distinct (campaign, channel) pairs, users.

    Rows are records x references x touches summed over users; the distinct
    pairs come from each user's distinct touch pairs, never from the fan-out.
    """
    ids = with_attribute_ids(clickstream.select("userId", "attributes"))
    touches = ids.where(is_touch())
    per_user_touches = touches.groupBy("userId").agg(F.count(F.lit(1)).alias("touches"))
    refs = (ids.where(F.col("purchaseId").isNotNull())
            .groupBy("purchaseId", "userId").agg(F.count(F.lit(1)).alias("refs")))
    records = purchases.groupBy("purchaseId").agg(F.count(F.lit(1)).alias("records"))
    linked = refs.join(records, "purchaseId").join(per_user_touches, "userId")
    counts = (linked.groupBy("purchaseId")
              .agg(F.sum(F.col("refs") * F.col("records") * F.col("touches")).cast("long")
                   .alias("attributionRows"),
                   F.count(F.lit(1)).alias("users")))
    pairs = touches.select("userId", "campaignId", "channelId").distinct()
    distinct_pairs = (linked.select("purchaseId", "userId").join(pairs, "userId")
                      .groupBy("purchaseId")
                      .agg(F.count_distinct("campaignId", "channelId").alias("distinctTouches")))
    return counts.join(distinct_pairs, "purchaseId").select(
        "purchaseId", "attributionRows", "distinctTouches", "users")


def all_touches_revenue_by_user(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Per buyer: confirmed revenue credited over all touches, against what was billed.

    ``billedRevenue`` counts each confirmed purchase record once, however often
    the buyer referenced it; a record that the export repeats counts each time.
    """
    touches = user_touch_counts(clickstream).groupBy("userId").agg(F.sum("touches").alias("touches"))
    credited = user_purchase_totals(purchases, clickstream).where(F.col("confirmedRows") > 0)
    buyers = purchase_refs(clickstream).select("purchaseId", "userId").distinct()
    billed = (purchases.where("isConfirmed").join(buyers, "purchaseId")
              .groupBy("userId").agg(F.sum(F.col("billingCost").cast(MONEY)).alias("billed")))
    revenue = F.col("confirmedCost") * F.col("touches")
    return credited.join(touches, "userId").join(billed, "userId").select(
        "userId", (F.col("touches") * F.col("confirmedRows")).alias("attributionRows"),
        revenue.cast("double").alias("creditedRevenue"), F.col("billed").cast("double").alias("billedRevenue"),
        (revenue - F.col("billed")).cast("double").alias("inflatedBy"))
