"""Crediting purchases to campaign touches.

Three models, all returning the attribution schema (purchase record, then
``sessionId``, ``campaignId``, ``channelId``):

* ``all_touches`` pairs each purchase record with every touch of each user who
  referenced it.  Event types and times are ignored and nothing is
  deduplicated, so a purchase's cost repeats once per (reference, touch) pair:
  revenue summed over these rows counts a purchase many times.  ``sessionId``
  is the buyer's ``userId``.
* ``first_touch`` credits each user's earliest referenced purchase to that
  user's earliest touch (each chosen independently by eventTime, eventId).
* ``session`` credits a purchase to the touch that opened the app session in
  which it was referenced; ``sessionId`` is that session's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.attributes import is_purchase_reference, is_touch, with_attribute_ids
from touchcredit.operators.clickstream import purchase_refs
from touchcredit.operators.sessions import assign_sessions, session_marks_and_references, touch_openings
from touchcredit.operators.skew import PAIRS_PER_PART, fan_out_join
from touchcredit.workspace import stored

PURCHASE_COLUMNS = ["purchaseId", "purchaseTime", "billingCost", "isConfirmed"]
ATTRIBUTION_COLUMNS = PURCHASE_COLUMNS + ["sessionId", "campaignId", "channelId"]


def matched_purchases(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Each typed purchase record paired with each clickstream row referencing it.

    Repeated records and repeated references multiply rows; unmatched rows on
    either side give none.  Columns: the record's four fields and ``userId``.
    """
    refs = purchase_refs(clickstream)
    return purchases.select(*PURCHASE_COLUMNS).join(refs, "purchaseId").select(*PURCHASE_COLUMNS, "userId")


def attribute_all_touches(purchases: DataFrame, clickstream: DataFrame,
                          pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """All-touches attribution: one row per (record, reference, touch of the same user).

    The clickstream is read once, for its touches and references; both sides of
    the fan-out are small tables stored before they are joined.  The join counts
    equal rows first and splits users with more than ``pairs_per_part`` rows of
    output over several tasks (see :mod:`touchcredit.operators.skew`).
    """
    ids = stored(with_attribute_ids(clickstream.select("userId", "attributes"))
                 .where(is_touch() | is_purchase_reference()), "attribute-ids")
    refs = ids.where(is_purchase_reference()).select("userId", "purchaseId")
    matched = stored(purchases.select(*PURCHASE_COLUMNS).join(refs, "purchaseId"), "matched-purchases")
    pairs = fan_out_join(ids.where(is_touch()).select("userId", "campaignId", "channelId"), matched, "userId", pairs_per_part)
    return pairs.select(*PURCHASE_COLUMNS, F.col("userId").alias("sessionId"), "campaignId", "channelId")


def user_first_events(clickstream: DataFrame) -> DataFrame:
    """Per touched user: the earliest touch and, independently, the earliest purchase reference and its time.

    Candidates are events with a non-null ``eventTime``, ordered by
    (eventTime, eventId).  ``min_by`` aggregates are combined map-side, so a
    user with a huge share of the rows sends one partial row per task.
    """
    ids = (with_attribute_ids(clickstream.select("userId", "eventId", "eventTime", "attributes"))
           .where(F.col("eventTime").isNotNull() & (is_touch() | is_purchase_reference())))
    order = F.struct("eventTime", "eventId")
    touch = F.struct(F.col("eventId").alias("firstTouchEventId"), F.col("eventTime").alias("firstTouchTime"),
                     "campaignId", "channelId")
    per_user = ids.groupBy("userId").agg(
        F.min_by(touch, F.when(is_touch(), order)).alias("touch"),
        F.min_by(F.struct("purchaseId", "eventTime"), F.when(is_purchase_reference(), order)).alias("purchase"),
    )
    return (per_user.where(F.col("touch").isNotNull())
            .select("userId", "touch.*", F.col("purchase.purchaseId").alias("firstPurchaseId"),
                    F.col("purchase.eventTime").alias("firstPurchaseTime")))


def user_first_touch(clickstream: DataFrame) -> DataFrame:
    """Per touched user: the earliest touch and the earliest purchase id referenced."""
    return user_first_events(clickstream).drop("firstPurchaseTime")


def attribute_first_touch(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """First-touch attribution: each user's first referenced purchase, credited to the first touch.

    One row per purchase record whose id is its user's earliest reference, so
    each user contributes at most one purchase id (repeated records repeat).
    """
    firsts = user_first_touch(clickstream).where(F.col("firstPurchaseId").isNotNull())
    credited = firsts.select(F.col("firstPurchaseId").alias("purchaseId"),
                             F.col("userId").alias("sessionId"), "campaignId", "channelId")
    return purchases.select(*PURCHASE_COLUMNS).join(credited, "purchaseId").select(*ATTRIBUTION_COLUMNS)


def session_credits(marks: DataFrame, keep_user: bool = False) -> DataFrame:
    """(purchaseId, sessionId, campaignId, channelId) per distinct referencing event whose
    session was opened by a touch; with ``keep_user`` also the ``userId``.

    ``marks`` are the rows of :func:`session_marks_and_references`.  They are
    read several times, so pass a stored table.
    """
    events = assign_sessions(marks, marks.columns)
    refs = (events.where(is_purchase_reference() & F.col("sessionId").isNotNull())
            .select("sessionId", "purchaseId", *(["userId"] if keep_user else [])))
    return refs.join(touch_openings(marks), "sessionId")


def attribute_by_session(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Session attribution: a purchase goes to the touch that opened its session.

    One row per purchase record and distinct referencing event whose session
    was opened by a touch; references outside a session give none.
    """
    credits = session_credits(stored(session_marks_and_references(clickstream), "session-marks"))
    return purchases.select(*PURCHASE_COLUMNS).join(credits, "purchaseId").select(*ATTRIBUTION_COLUMNS)


def unattributed_purchases(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """Purchase ids of the export that all-touches attribution cannot credit, and why.

    ``reason`` is 'no_reference' when no event references the id, else
    'no_touch' (no referencing user has a touch).  ``records`` counts the
    export rows of the id; ``confirmedCost`` sums their confirmed costs exactly.
    """
    per_id = (purchases.groupBy("purchaseId")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.when(F.col("isConfirmed"), F.col("billingCost").cast("decimal(18,6)")))
                   .alias("confirmedCost")))
    touched_users = (with_attribute_ids(clickstream.select("userId", "attributes"))
                     .where(is_touch()).select("userId").distinct()
                     .withColumn("touched", F.lit(True)))
    refs = purchase_refs(clickstream).select("purchaseId", "userId").distinct()
    ref_status = (refs.join(touched_users, "userId", "left")
                  .groupBy("purchaseId")
                  .agg(F.max(F.coalesce(F.col("touched"), F.lit(False))).alias("credited")))
    joined = per_id.join(ref_status, "purchaseId", "left")
    return (joined.where(~F.coalesce(F.col("credited"), F.lit(False)))
            .select("purchaseId",
                    F.when(F.col("credited").isNull(), F.lit("no_reference"))
                    .otherwise(F.lit("no_touch")).alias("reason"),
                    F.col("records").cast("long").alias("records"),
                    F.col("confirmedCost").cast("double").alias("confirmedCost")))


def orphan_purchase_refs(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """References to purchase ids with no export row: one row per (purchaseId, userId)."""
    known = purchases.select("purchaseId")
    refs = purchase_refs(clickstream)
    return (refs.join(known, "purchaseId", "left_anti")
            .groupBy("purchaseId", "userId")
            .agg(F.count(F.lit(1)).alias("references")))


def purchase_touch_fanout(attribution: DataFrame) -> DataFrame:
    """Per purchase id of an attribution: rows, distinct (campaign, channel) pairs and users."""
    return (attribution.groupBy("purchaseId")
            .agg(F.count(F.lit(1)).alias("attributionRows"),
                 F.count_distinct(F.struct("campaignId", "channelId")).alias("distinctTouches"),
                 F.count_distinct("sessionId").alias("users")))
