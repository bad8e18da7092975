"""Reports over small hand-made inputs, with the expected rows written out."""

import datetime as dt

from touchcredit.functions.attributes import with_attribute_ids
from touchcredit.operators import clickstream, compare, metrics, rollups, sessions
from touchcredit.operators.channels import channel_spelling_map


def _touch(campaign, channel):
    return f'{{"campaign_id": "{campaign}", "channel_id": "{channel}"}}'


def test_revenue_by_user(spark):
    buy = '{"purchase_id": "p1"}'
    clicks = spark.createDataFrame(
        [("u", "1", _touch(1, "a")), ("u", "2", _touch(2, "b")), ("u", "3", buy), ("u", "4", buy),
         ("v", "5", _touch(1, "a")), ("v", "6", '{"purchase_id": "p2"}'), ("w", "7", buy)],
        "userId string, eventId string, attributes string")
    purchases = spark.createDataFrame(
        [("p1", None, 10.5, True), ("p1", None, 10.5, True), ("p2", None, None, True)],
        "purchaseId string, purchaseTime timestamp, billingCost double, isConfirmed boolean")
    rows = rollups.all_touches_revenue_by_user(purchases, clicks).collect()
    assert {tuple(r) for r in rows} == {("u", 8, 84.0, 21.0, 63.0), ("v", 1, None, None, None)}


def test_session_lengths(spark):
    at = lambda s: dt.datetime(2020, 9, 1, 12, 0, 0) + dt.timedelta(seconds=s)
    summary = spark.createDataFrame([("1", "a", at(0), at(s)) for s in (0, 1.5, 60, 90)] + [(None, None, at(0), at(5))],
                                    "campaignId string, channelId string, sessionStart timestamp, sessionEnd timestamp")
    assert [tuple(r) for r in sessions.session_length_distribution(summary).collect()] == [("1", "a", 4, 0.0, 1.5, 60.0)]


def test_channel_spellings(spark):
    names = ["Search Ads", "Search Ads", " search  ads", "Réseau", "Réseau", "Reseau"]
    clicks = spark.createDataFrame([(str(i), _touch(1, n)) for i, n in enumerate(names)] + [("2", _touch(1, names[2]))],
                                   "eventId string, attributes string")
    assert {tuple(r) for r in channel_spelling_map(clicks).collect()} == {
        ("Search Ads", "Search Ads", 2), (" search  ads", "Search Ads", 1), ("Réseau", "Réseau", 1),
        ("Réseau", "Réseau", 1), ("Reseau", "Reseau", 1)}


def test_table_comparison_finds_differences(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "k string, v int")
    b = spark.createDataFrame([("x", 1), ("z", 3)], "k string, v int")
    assert compare.table_diff(a, b).count() > 0
    assert compare.table_diff(a, a).count() == 0


def test_attribute_keys_of_any_name(spark):
    rows = [("u", "1", "view", '{"price": 1.5, "Campaign_ID": 7, "note": null}'), ("u", "1", "view", '{"price": 1.5, "Campaign_ID": 7, "note": null}'),
            ("u", "2", "view", '{"price": 1.50, "campaign_id": "332"}'), ("v", "3", "view", "{'price': '1.5', 'campaign_id': 332}"),
            ("v", "4", None, '{"price": -0, "note": ""}'), ("v", "5", None, '{"price": 0'), ("v", "6", None, ""), ("v", "7", None, None),
            ("v", "8", None, "{'note': 'he wrote \"price\": 2.0, twice'}"), ("v", "9", None, '{"a": {"price": 3}}')]
    found = clickstream.attribute_key_inventory(spark.createDataFrame(rows, "userId string, eventId string, eventType string, attributes string"))
    assert {tuple(r) for r in found.collect()} == {
        ("price", "view", 3, 2, 2), ("Campaign_ID", "view", 1, 1, 1), ("campaign_id", "view", 2, 2, 1),
        ("price", None, 1, 1, 1), ("note", None, 2, 1, 2), ("a", None, 1, 1, 1)}


def test_numbers_keep_their_literal_text(spark):
    texts = ['{"campaign_id": -0, "channel_id": 1.50}', "{'campaign_id': 1e5, 'channel_id': 'say \"x\": 2.0, ok'}",
             '{"campaign_id": 01, "channel_id": 2}', '{"campaign_id": 12345678901234567890123, "channel_id": "' + "\\u00e9" * 9000 + '"}']
    ids = with_attribute_ids(spark.createDataFrame([(t,) for t in texts], "attributes string")).collect()
    assert [tuple(r)[:2] for r in ids] == [("-0", "1.50"), ("1e5", 'say "x": 2.0, ok'), (None, None), ("12345678901234567890123", "é" * 9000)]


def test_unbeaten_channels_keep_ties_and_null_campaigns(spark):
    counts = spark.createDataFrame([("1", "a", 3), ("1", "b", 3), ("1", None, 2), ("2", None, 1), (None, "a", 4), (None, "b", 5)],
                                   "campaignId string, channelId string, sessionNum long")
    expected = {("1", "a", 3), ("1", "b", 3), ("2", None, 1), (None, "b", 5)}
    assert {tuple(r) for r in metrics.unbeaten_channels(counts).collect()} == expected
    assert {tuple(r) for r in metrics.keep_group_max(counts).collect()} == expected
