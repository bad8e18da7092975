"""Operators over the raw clickstream: ids, touches, references, copies, quality.

Copies: the source re-delivers events, and rows that share an ``eventId`` are
copies of one event.  Operators that count events deduplicate on ``eventId``;
the all-touches attribution keeps copies, since each delivered row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.attributes import attribute_map, is_purchase_reference, is_touch, with_attribute_ids
from touchcredit.functions.parsing import utc_date


def clickstream_attributes(clickstream: DataFrame) -> DataFrame:
    """One row per event row with ``campaignId``, ``channelId`` and ``purchaseId`` extracted.

    Repeated rows stay.  The raw ``attributes`` text is dropped.
    """
    return with_attribute_ids(
        clickstream.select("userId", "eventId", "eventTime", "eventType", "attributes"))


def purchase_refs(clickstream: DataFrame) -> DataFrame:
    """(userId, purchaseId) for every row that references a purchase, copies included."""
    ids = with_attribute_ids(clickstream.select("userId", "attributes"))
    return ids.where(is_purchase_reference()).select("userId", "purchaseId")


def campaign_touches(clickstream: DataFrame, keep_event: bool = False) -> DataFrame:
    """(userId, campaignId, channelId) for every row carrying both ids, copies included.

    With ``keep_event`` the ``eventId`` and ``eventTime`` of the touch are kept.
    """
    cols = ["userId", "eventId", "eventTime", "attributes"] if keep_event else ["userId", "attributes"]
    ids = with_attribute_ids(clickstream.select(*cols))
    out = ["userId", "eventId", "eventTime"] if keep_event else ["userId"]
    return ids.where(is_touch()).select(*out, "campaignId", "channelId")


def deduplicate_clickstream(clickstream: DataFrame) -> DataFrame:
    """One row per ``eventId``: drops re-delivered copies of an event.

    Copies of an event are identical rows, so a distinct over all columns
    keeps exactly one row per eventId while the aggregation stays a hash
    aggregate on the full row (no per-column ``first`` buffers).  A purchase
    re-sent under a new ``eventId`` is a different event and stays.
    """
    return clickstream.select("userId", "eventId", "eventTime", "eventType", "attributes").distinct()


def restore_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column."""
    return (df.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), F.col(copies).cast("int"))))
              .drop("__copy", copies))


def with_event_date(clickstream: DataFrame, date_col: str = "eventDate") -> DataFrame:
    """Add the UTC calendar date of ``eventTime`` (null when the time is null)."""
    return clickstream.withColumn(date_col, utc_date("eventTime"))


def count_where(condition) -> "F.Column":
    """Number of rows of a group for which ``condition`` is true."""
    return F.count(F.when(condition, F.lit(1)))


def clickstream_quality_report(clickstream: DataFrame) -> DataFrame:
    """Per event type: rows, distinct events, null times, unreadable, touch and reference rows.

    ``unreadable`` counts rows whose attributes are non-empty text but not one
    JSON object; ``{}`` is readable.  Every count includes repeated rows except
    ``events``, which counts distinct ``eventId``.
    """
    ids = with_attribute_ids(clickstream.select("eventId", "eventTime", "eventType", "attributes"),
                             readability=True)
    flag = count_where
    return (ids.groupBy("eventType")
            .agg(F.count(F.lit(1)).alias("rowsCount"),
                 F.count_distinct("eventId").alias("events"),
                 flag(F.col("eventTime").isNull()).alias("nullTime"),
                 flag(F.col("unreadable")).alias("unreadable"),
                 flag(is_touch()).alias("touches"),
                 flag(is_purchase_reference()).alias("references")))


def attribute_key_inventory(clickstream: DataFrame) -> DataFrame:
    """Per attribute key and event type: the distinct events, users and values that it occurs with.

    Any key counts, also one that no report reads, so that misspelt and new keys
    show.  An event carries a key unless the value is a JSON null.  Values are
    told apart by their digests, so that long texts are not shuffled.
    """
    # The map is a column of its own first, so that each text is parsed once.
    entries = (clickstream.select("userId", "eventId", "eventType", attribute_map("attributes").alias("entries"))
               .select("userId", "eventId", "eventType", F.explode("entries").alias("attributeKey", "value"))
               .where(F.col("value").isNotNull()))
    return entries.groupBy("attributeKey", "eventType").agg(
        F.count_distinct("eventId").alias("events"), F.count_distinct("userId").alias("users"),
        F.count_distinct(F.md5("value")).alias("distinctValues"))
