"""Whom campaigns reach and who buys: shared audiences, and buyers scored for addressing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.clickstream import campaign_touches, purchase_refs
from touchcredit.operators.metrics import exact_sum
from touchcredit.workspace import stored

_EDGES = [i / 256 for i in range(1, 256)]


def campaign_audience_overlap(clickstream: DataFrame) -> DataFrame:
    """Per pair of campaigns that share users: the size of both audiences, and how many users are in both.

    Each user is counted once per campaign first, so a user brings at most one
    row for each pair of campaigns in the catalogue, however many touches they have.
    """
    members = stored(campaign_touches(clickstream).select("userId", "campaignId").distinct(), "audiences")
    sizes = members.groupBy("campaignId").agg(F.count(F.lit(1)).alias("users"))
    side = lambda name: members.select("userId", F.col("campaignId").alias(name))
    size = lambda name: sizes.select(F.col("campaignId").alias(f"campaign{name}"), F.col("users").alias(f"users{name}"))
    shared = (side("campaignA").join(side("campaignB"), "userId").where("campaignA < campaignB")
              .groupBy("campaignA", "campaignB").agg(F.count(F.lit(1)).alias("sharedUsers")))
    return (shared.join(size("A"), "campaignA").join(size("B"), "campaignB")
            .select("campaignA", "campaignB", "usersA", "usersB", "sharedUsers"))


def fifth(rows: DataFrame, value: Column) -> Column:
    """Scores ``value`` from 1 to 5 by the share of all ``rows`` whose value is strictly smaller.

    Equal values get equal scores.  Rows are counted by value, the counts added
    up within ranges of values and over the ranges, and only the four values
    where a score begins leave Spark.
    """
    counts = stored(rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")), "value-counts")
    edges = counts.agg(F.percentile_approx("value", _EDGES, 10_000)).first()[0] or []
    part = F.size(F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge < F.col("value")))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    ranged = counts.withColumn("part", part)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(before(Window.orderBy("part"))), F.lit(0)).alias("below"))
    smaller = F.coalesce(F.sum("n").over(before(Window.partitionBy("part").orderBy("value"))), F.lit(0))
    total = counts.agg(F.sum("n")).first()[0] or 1
    score = F.floor(5 * (F.col("smaller") + F.col("below")) / F.lit(total))
    starts = (ranged.withColumn("smaller", smaller).join(parts, "part").withColumn("score", score)
              .agg(*[F.min(F.when(F.col("score") >= i, F.col("value"))) for i in range(1, 5)]).first())
    return sum((F.when(value >= start, 1).otherwise(0) for start in starts if start is not None), F.lit(1)).cast("int")


def buyer_segments(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Per buyer: last confirmed purchase, distinct purchases and revenue, each scored from 1 to 5 among all buyers.

    A purchase belongs to every user who refers to it; equal records count once.
    Buyers whose purchases have no time count as the least recent.
    """
    records = purchases.where("isConfirmed").select("purchaseId", "purchaseTime", "billingCost").distinct()
    buyers = stored(records.join(purchase_refs(clickstream).distinct(), "purchaseId").groupBy("userId").agg(
        F.max("purchaseTime").alias("lastPurchase"), F.count_distinct("purchaseId").alias("purchases"),
        F.coalesce(exact_sum().cast("double"), F.lit(0.0)).alias("revenue")), "buyers")
    recency = F.coalesce(F.unix_micros("lastPurchase").cast("double"), F.lit(float("-inf")))
    scores = {"recencyScore": recency, "frequencyScore": F.col("purchases").cast("double"), "monetaryScore": F.col("revenue")}
    return buyers.select("*", *[fifth(buyers, value).alias(name) for name, value in scores.items()])
