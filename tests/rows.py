"""Building small input tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from touchcredit import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'yyyy-MM-dd HH:mm[:ss[.ffffff]]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def clickstream(spark, rows):
    """rows: (userId, eventId, eventType, eventTime text or None, attributes text or None)."""
    data = [(u, e, ts(t) if t else None, k, a) for u, e, k, t, a in rows]
    return spark.createDataFrame(data, schemas.CLICKSTREAM)


def attrs(campaign=None, channel=None, purchase=None) -> str:
    d = {}
    if campaign is not None:
        d["campaign_id"] = campaign
    if channel is not None:
        d["channel_id"] = channel
    if purchase is not None:
        d["purchase_id"] = purchase
    return json.dumps(d)


def raw_purchases(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PURCHASES)


def attribution(spark, rows):
    """rows: (purchaseId, purchaseTime text, billingCost, isConfirmed, sessionId, campaignId, channelId)."""
    data = [(p, ts(t) if t else None, c, f, s, cam, ch) for p, t, c, f, s, cam, ch in rows]
    return spark.createDataFrame(data, schemas.ATTRIBUTION)


def as_set(df, cols=None):
    """Rows as a sorted list of tuples (a multiset), optionally of some columns."""
    df = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in df.collect()), key=repr)


def empty_of(spark, schema: T.StructType):
    return spark.createDataFrame([], schema)
