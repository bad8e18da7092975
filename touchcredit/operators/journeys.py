"""User journeys: channel paths to a first purchase, revenue split over touches, and later activity by cohort.

Copies of one event (same ``eventId``) count once throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.attributes import is_purchase_reference, is_touch, with_attribute_ids
from touchcredit.functions.parsing import utc_date
from touchcredit.operators.attribution import user_first_events, user_first_touch
from touchcredit.operators.clickstream import count_where
from touchcredit.operators.skew import running_sums
from touchcredit.workspace import stored

EVENT = ["userId", "eventId", "eventTime", "attributes"]
PAIR = ["campaignId", "channelId"]


def _month(time: str) -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def conversion_paths(clickstream: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per sequence of channels: users who took it, and those it led to a first confirmed purchase.

    A path ends with the user's first reference to a confirmed purchase, or
    with the last touch of a user who never makes one.
    """
    events = (with_attribute_ids(clickstream.where(F.col("eventTime").isNotNull()).select(*EVENT))
              .where(is_touch() | is_purchase_reference()).distinct())
    confirmed = purchases.where("isConfirmed").select("purchaseId").distinct().withColumn("confirmed", F.lit(True))
    at = F.struct("eventTime", "eventId")
    # Users may lack an id, so they are compared null-safely.
    ends = (events.join(confirmed, "purchaseId").groupBy(F.col("userId").alias("buyer"))
            .agg(F.min(at).alias("end")))
    touches = events.where(is_touch()).select("userId", at.alias("at"), "channelId")
    before = (touches.join(ends, F.col("userId").eqNullSafe(F.col("buyer")), "left")
              .where(F.col("end").isNull() | (F.col("at") <= F.col("end"))))
    steps = F.array_sort(F.collect_list(F.struct("at", "channelId")))
    users = before.groupBy("userId").agg(steps["channelId"].alias("path"), F.max(F.col("end").isNotNull()).alias("won"))
    return users.groupBy("path").agg(F.count(F.lit(1)).alias("users"), count_where(F.col("won")).alias("converted"))


def path_steps(paths: DataFrame) -> DataFrame:
    """(origin, target, users, converted): how many users take each step of the paths, and how many of them convert.

    Paths begin at a null origin and end at a null target.
    """
    step = F.explode(F.arrays_zip(F.concat(F.array(F.lit(None)), "path").alias("origin"),
                                  F.concat("path", F.array(F.lit(None))).alias("target")))
    return (paths.select("users", "converted", step.alias("step"))
            .groupBy("step.origin", "step.target").agg(F.sum("users").alias("users"), F.sum("converted").alias("converted")))


def removal_effects(steps: pa.Table) -> pa.Table:
    """(channelId, removalEffect, share) of every channel, from all of ``path_steps``.

    The steps are an absorbing random walk.  With N the expected number of visits
    to each channel from each start, the chance to meet a channel c at all is
    N[start, c] / N[c, c], and what the walk gains after meeting it is what would
    be lost without it.
    """
    rows = steps.to_pylist()
    names = sorted({r["target"] for r in rows} - {None})
    place = {name: i for i, name in enumerate([None, *names])}
    walk, wins = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in rows:
        if r["target"] is None:
            wins[place[r["origin"]]] = r["converted"]
        else:
            walk[place[r["origin"]], place[r["target"]]] = r["users"]
    leaving = walk.sum(1)
    for r in rows:
        leaving[place[r["origin"]]] += r["users"] if r["target"] is None else 0
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(place)) - walk / leaving[:, None])
    chance = visits @ (wins / leaving)
    lost = (visits[0] / np.diag(visits) * chance)[1:]
    known = bool(names) and chance[0] > 0
    effect = lost / chance[0] if known else [None] * len(names)
    share = lost / lost.sum() if known else effect
    return pa.table([pa.array(names, pa.string()), pa.array(effect, pa.float64()), pa.array(share, pa.float64())],
                    ["channelId", "removalEffect", "share"])


def channel_removal_effect(paths: DataFrame) -> DataFrame:
    """Per channel: by which part the chance of a purchase would fall if the channel led nowhere.

    ``paths`` are those of ``conversion_paths``.  They are counted down to the
    steps between pairs of channels first, and only that matrix, whose size
    depends on the number of channel names alone, goes to one task to be solved.
    """
    return path_steps(paths).groupBy().applyInArrow(removal_effects, "channelId string, removalEffect double, share double")


def first_touch_lag(clickstream: DataFrame) -> DataFrame:
    """Per campaign and channel of users' first touches: buyers and quartiles of the seconds to their first purchase.

    Users whose first purchase came before any touch have no lag.  The quartiles
    are lags that occur, within 0.01 % of the exact rank.
    """
    seconds = (F.unix_micros("firstPurchaseTime") - F.unix_micros("firstTouchTime")) / F.lit(1e6)
    quartiles = F.percentile_approx("lag", [0.25, 0.5, 0.75], 10_000)
    return (user_first_events(clickstream).withColumn("lag", seconds).where("lag >= 0").groupBy("campaignId", "channelId")
            .agg(F.count(F.lit(1)).alias("buyers"), quartiles.alias("q"))
            .select("campaignId", "channelId", "buyers", *[F.col("q")[i].alias(f"p{25 * (i + 1)}") for i in range(3)]))


def split_touch_revenue(clickstream: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per campaign and channel: confirmed revenue, each purchase split evenly over its buyers' earlier touches.

    Purchases without an earlier touch go whole to a row without campaign and
    channel, so that all rows add up to the revenue billed.

    Purchases and touches are never paired.  A first run along each user's
    timeline counts the touches up to every purchase, which gives the share that
    each of them earns.  A second run, backwards, adds up the shares of all later
    purchases at every touch.  It also counts those purchases at the user's first
    touch of each campaign and channel; only purchases that several users refer
    to are joined with such first touches, to be counted once.
    """
    record = ["purchaseId", "purchaseTime", "billingCost"]
    records = purchases.where("isConfirmed and billingCost is not null").select(*record).distinct()
    events = stored(with_attribute_ids(clickstream.select(*EVENT)).where(is_touch() | is_purchase_reference()), "journey-events")
    buyers = events.where(is_purchase_reference()).select("userId", "purchaseId").distinct()
    touches = (events.where(is_touch() & F.col("eventTime").isNotNull()).select("userId", "eventId", "eventTime", *PAIR).distinct()
               .groupBy("userId", F.col("eventTime").alias("at"), *PAIR).agg(F.count(F.lit(1)).alias("touches")))
    bought = stored(records.where("purchaseTime is not null").join(buyers, "purchaseId"), "bought")

    # At equal times a touch comes before the purchase, which it still earns from.
    counted = running_sums(touches.select("userId", "at", "touches", F.lit(0).alias("turn"), *[F.lit(None).alias(c) for c in record])
                           .union(bought.select("userId", "purchaseTime", F.lit(0), F.lit(1), *record)),
                           "userId", "at", ["touches"], "turn").where("turn = 1")
    credited = stored(counted.groupBy(*record).agg(F.sum("touches").alias("touches")).where("touches > 0"), "credited")

    none = F.lit(0)
    asks = lambda df, touches, first: df.select("userId", "at", F.lit(1).alias("turn"), *PAIR, touches.alias("touches"),
                                                first.alias("first"), F.lit(0.0).alias("share"), none.alias("earned"), none.alias("purchases"))
    gives = lambda df, share, earned, purchases: df.select("userId", F.col("purchaseTime").alias("at"), none, *[F.lit(None)] * 2, none, none,
                                                           share, earned, purchases)
    first = touches.groupBy("userId", *PAIR).agg(F.min("at").alias("at"))
    last = (bought.groupBy("purchaseId", "userId").agg(F.max("purchaseTime").alias("purchaseTime"))
            .withColumn("buyers", F.count(F.lit(1)).over(Window.partitionBy("purchaseId"))))
    line = (asks(touches, F.col("touches"), none).union(asks(first, none, F.lit(1)))
            .union(gives(bought.join(credited, record), F.col("billingCost") / F.col("touches"), F.lit(1), none))
            .union(gives(last.where("buyers = 1"), F.lit(0.0), none, F.lit(1))))
    earned = running_sums(line, "userId", "at", ["share", "earned", "purchases"], "turn", backwards=True)
    shared = (last.where("buyers > 1").join(first, "userId").where("at <= purchaseTime")
              .groupBy(*PAIR).agg(F.count_distinct("purchaseId").alias("purchases")))
    rest = records.join(credited, record, "left_anti")
    by_pair = (earned.where("turn = 1 and earned > 0")
               .select(*PAIR, (F.col("share") * F.col("touches")).alias("revenue"), (F.col("purchases") * F.col("first")).alias("purchases"))
               .union(shared.select(*PAIR, F.lit(0.0), "purchases")))
    return (by_pair.groupBy(*PAIR).agg(F.sum("revenue").alias("revenue"), F.sum("purchases").alias("purchases"))
            .union(rest.groupBy().agg(F.lit(None), F.lit(None), F.sum("billingCost"), F.count_distinct("purchaseId"))
                   .where(F.col("sum(billingCost)").isNotNull())))


def channel_cohort_activity(clickstream: DataFrame) -> DataFrame:
    """Per month and channel of users' first touches: users active and buying in that and each later month."""
    cohorts = user_first_touch(clickstream).select(F.col("userId").alias("member"), "firstTouchTime", "channelId")
    events = (with_attribute_ids(clickstream.where(F.col("eventTime").isNotNull()).select(*EVENT))
              .select("userId", "eventTime", is_purchase_reference().alias("buys")))
    active = (events.join(cohorts, F.col("userId").eqNullSafe(F.col("member")))
              .where(F.col("eventTime") >= F.col("firstTouchTime"))
              .groupBy("member", "channelId", _month("firstTouchTime").alias("cohortMonth"), _month("eventTime").alias("month"))
              .agg(F.max("buys").alias("bought")))
    counts = (active.groupBy("cohortMonth", "channelId", F.months_between("month", "cohortMonth").cast("int").alias("monthsLater"))
              .agg(F.count(F.lit(1)).alias("activeUsers"), count_where(F.col("bought")).alias("buyers")))
    # The first touch itself makes every member active in month 0.
    cohort = Window.partitionBy("cohortMonth", "channelId")
    size = F.max(F.when(F.col("monthsLater") == 0, F.col("activeUsers"))).over(cohort)
    return counts.select("cohortMonth", "channelId", "monthsLater", size.alias("cohortUsers"), "activeUsers", "buyers")
