"""Standard names for channels that are spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.attributes import is_touch, with_attribute_ids


def channel_key(name: str) -> str:
    """What all spellings of a channel have in common: composed, lower-case, with single inner spaces."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def channel_spelling_map(clickstream: DataFrame) -> DataFrame:
    """(channelId, standardName, touches) for every spelling found in touches.

    The standard name is the channel's spelling with the most touch events, the
    first in code point order among equals.  Re-delivered events count once.
    """

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map(channel_key)

    touches = with_attribute_ids(clickstream.select("eventId", "attributes")).where(is_touch())
    spellings = (touches.select("channelId", "eventId").distinct().groupBy("channelId")
                 .agg(F.count(F.lit(1)).alias("touches")).withColumn("channel", key("channelId")))
    standard = spellings.groupBy("channel").agg(
        F.min_by("channelId", F.struct(-F.col("touches"), "channelId")).alias("standardName"))
    return spellings.join(standard, "channel").select("channelId", "standardName", "touches")
