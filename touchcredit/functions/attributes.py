"""Reading the JSON ``attributes`` of clickstream events.

Attribution needs three keys: ``campaign_id``, ``channel_id`` and ``purchase_id``.
The JSON is parsed with ``from_json`` into a struct of those three keys (or, for
other keys, into a map), which keeps the work JVM-side:

* strings may use single or double quotes (Spark's JSON reader allows both);
* numbers come back as their literal text (``332`` gives ``'332'``, ``1.50``
  gives ``'1.50'``);
* key names match exactly, so ``Campaign_ID`` is not ``campaign_id``;
* a missing key, a JSON null, and empty, null or malformed text give null;
  so does text that holds anything after its one JSON object.

An event is a *touch* when both campaign and channel ids are present, and a
*purchase reference* when a purchase id is present, whatever its event type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text is read as the first of two array elements; the second is an end
# mark.  Spark's reader ignores what follows a complete value, so only a text
# that is exactly one value leaves the mark in second and last place.
_END = "_end"
_IDS = f"struct<campaign_id string, channel_id string, purchase_id string, {_END} string>"

# A number where a value stands, after all strings and other text since the last
# one.  Numbers are put in quotes before parsing, since the reader would print
# them anew; text inside strings stays as it is, as do malformed numbers.
_NUMBER = (r"""(?s)\G((?:[^"'0-9-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+)"""
           r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])""")


def _quoted_numbers(attributes: Column | str) -> Column:
    return F.regexp_replace(attributes, _NUMBER, '$1"$2"')


def _elements(text: Column, kind: str) -> Column:
    """JSON text as an array of ``kind``: the object itself, then the end mark."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), f"array<{kind}>", {"allowSingleQuotes": "true"})


def attribute_elements(attributes: Column | str = "attributes") -> Column:
    """Parse ``attributes`` into an array: the struct of the three ids, then the end mark."""
    text = F.col(attributes) if isinstance(attributes, str) else attributes
    has_ids = text.contains("campaign_id") | text.contains("channel_id") | text.contains("purchase_id")
    return _elements(F.when(has_ids, _quoted_numbers(text)).otherwise(text), _IDS)


def with_attribute_ids(df: DataFrame, attributes: str = "attributes",
                       keep_attributes: bool = False, readability: bool = False) -> DataFrame:
    """Add ``campaignId``, ``channelId`` and ``purchaseId`` read from ``attributes``.

    With ``readability`` an ``unreadable`` flag is added: true when the text is
    non-null, non-empty and not one JSON object.
    """
    parsed = "__attrs"
    out = df.withColumn(parsed, attribute_elements(F.col(attributes)))
    # Null where the text is not one JSON object.
    ids = F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull(), F.get(parsed, F.lit(0)))
    cols = [c for c in df.columns if keep_attributes or c != attributes]
    extra = [
        ids["campaign_id"].alias("campaignId"),
        ids["channel_id"].alias("channelId"),
        ids["purchase_id"].alias("purchaseId"),
    ]
    if readability:
        extra.append(
            (F.col(attributes).isNotNull() & (F.col(attributes) != "")
             & ids.isNull()).alias("unreadable")
        )
    return out.select(*cols, *extra)


def is_touch(campaign: Column | str = "campaignId", channel: Column | str = "channelId") -> Column:
    """True when an event carries both a campaign id and a channel id."""
    campaign = F.col(campaign) if isinstance(campaign, str) else campaign
    channel = F.col(channel) if isinstance(channel, str) else channel
    return campaign.isNotNull() & channel.isNotNull()


def is_purchase_reference(purchase: Column | str = "purchaseId") -> Column:
    """True when an event carries a purchase id."""
    return (F.col(purchase) if isinstance(purchase, str) else purchase).isNotNull()


def attribute_map(attributes: Column | str = "attributes") -> Column:
    """All top-level attributes as a ``map<string,string>``, for keys beyond the three ids.

    Strings come as written, numbers as their literal text, nested values as
    JSON text.  Empty, null and malformed text gives null.
    """
    parsed = _elements(_quoted_numbers(attributes), "map<string,string>")
    return F.when((F.size(parsed) == 2) & F.map_contains_key(F.get(parsed, F.lit(1)), F.lit(_END)), F.get(parsed, F.lit(0)))


def attribute_lookup(attributes_map: Column | str, key: str) -> Column:
    """The value of ``key`` in an attribute map, null when the map is null or lacks it."""
    m = F.col(attributes_map) if isinstance(attributes_map, str) else attributes_map
    return F.when(F.map_contains_key(m, F.lit(key)), m[key])
