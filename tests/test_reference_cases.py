"""The attribution and metric cases that define the expected behaviour."""

import datetime as dt

from touchcredit.operators import attribution as attr
from touchcredit.operators import metrics, sessions
from touchcredit.operators.purchases import conform_purchases
from tests.rows import as_set, attribution, clickstream, raw_purchases, ts


def _attribution_inputs(spark):
    events = clickstream(spark, [
        ("f6e8252f", "3fce7a72", "app_open", "2020-12-13 15:37:31",
         "{'campaign_id': 332, 'channel_id': 'Facebook Ads'}"),
        ("f6e8252f", "b49802f8", "search_product", "2020-12-13 15:45:34", ""),
        ("f6e8252f", "bb6a", "purchase", "2020-11-01 16:56:07", "{'purchase_id': 'e9bb17bc'}"),
        ("29d89ee4fa9e", "d62d-4b21", "view_product_", "2020-12-13 15:48:07",
         "{'campaign_id': 235, 'channel_id': 'Google Ads'}"),
        ("29d89ee4fa9e", "47cb", "app_close", "2020-12-13 16:04:20", "{'purchase_id': '71545a13'}"),
    ])
    purchases = conform_purchases(raw_purchases(spark, [
        ("5a921187", "2020-12-16 07:23:14", "310.28", "False"),
        ("e9bb17bc", "2020-11-01 16:56:07", "481.83", "True"),
        ("71545a13", "2020-11-12 13:58:55", "587.55", "False"),
        ("8c778ea6", "2020-09-25 17:26:20", "909.03", "True"),
    ]))
    return events, purchases


EXPECTED_ATTRIBUTION = [
    ("71545a13", ts("2020-11-12 13:58:55"), 587.55, False, "29d89ee4fa9e", "235", "Google Ads"),
    ("e9bb17bc", ts("2020-11-01 16:56:07"), 481.83, True, "f6e8252f", "332", "Facebook Ads"),
]


def _rows(df):
    out = []
    for r in df.collect():
        r = list(r)
        if isinstance(r[1], dt.datetime):
            r[1] = r[1].astimezone(dt.timezone.utc)
        out.append(tuple(r))
    return sorted(out, key=repr)


def test_all_touches_reference_case(spark):
    events, purchases = _attribution_inputs(spark)
    result = attr.attribute_all_touches(purchases, events)
    assert result.columns == ["purchaseId", "purchaseTime", "billingCost", "isConfirmed",
                              "sessionId", "campaignId", "channelId"]
    assert _rows(result) == sorted(EXPECTED_ATTRIBUTION, key=repr)


def test_first_touch_reference_case(spark):
    events, purchases = _attribution_inputs(spark)
    assert _rows(attr.attribute_first_touch(purchases, events)) == sorted(EXPECTED_ATTRIBUTION, key=repr)


def _metric_input(spark):
    t = "2020-11-01 16:56:07"
    return attribution(spark, [
        ("e9bb17bc", t, 481.8, True, "f6e8252f", "332", "Facebook Ads"),
        ("sdzfbc", t, 0.0, True, "f6e8252f", "332", "Facebook Ads"),
        ("e9bb17bc", t, 234.6, True, "f6e8sdf", "234", "Facebook Ads"),
        ("nere7gtr", t, 200.0, True, "458252f", "332", "Google Ads"),
        ("h7e78wh", t, 90.4, True, "t6e3454252f", "456", "VK Ads"),
    ])


def test_top_campaigns_reference_case(spark):
    df = _metric_input(spark)
    expected = [("332", 681.8, 1), ("234", 234.6, 2), ("456", 90.4, 3)]
    top = metrics.top_campaigns(df)
    assert [tuple(r) for r in top.collect()] == expected            # ordered by revenue
    assert [tuple(r) for r in metrics.top_campaigns(df, confirmed_only=False).collect()] == expected
    assert dict(top.dtypes) == {"campaignId": "string", "billingSum": "double", "rank": "int"}


def test_top_channels_reference_case(spark):
    df = _metric_input(spark)
    expected = [("234", "Facebook Ads", 1), ("456", "VK Ads", 1), ("332", "Facebook Ads", 2)]
    assert [tuple(r) for r in metrics.top_channels(df).collect()] == expected   # by sessionNum
    assert as_set(metrics.top_channels(df, count="billed")) == sorted(expected, key=repr)
    assert dict(metrics.top_channels(df).dtypes)["sessionNum"] == "bigint"


# Three attribution models told apart: all events on 2021-03-01.
def _models_input(spark):
    def ev(user, eid, kind, hhmm, campaign=None, channel=None, purchase=None):
        from tests.rows import attrs
        return (user, eid, kind, f"2021-03-01 {hhmm}", attrs(campaign, channel, purchase))
    events = clickstream(spark, [
        ev("u1", "e01", "app_open", "10:00", "A", "mail"),
        ev("u1", "e02", "purchase", "10:05", purchase="p1"),
        ev("u1", "e03", "purchase", "10:06", purchase="p2"),
        ev("u1", "e04", "app_close", "10:10"),
        ev("u1", "e05", "purchase", "10:20", purchase="p3"),
        ev("u1", "e06", "app_open", "11:00", "B", "web"),
        ev("u1", "e07", "purchase", "11:05", purchase="p4"),
        ev("u2", "e08", "app_open", "10:00", "A"),
        ev("u2", "e09", "purchase", "10:05", purchase="p5"),
        ev("u3", "e10", "purchase", "09:00", purchase="p6"),
        ev("u3", "e11", "app_open", "10:00", "007", "web"),
        ev("u3", "e12", "purchase", "10:05", purchase="p9"),
    ])
    purchases = conform_purchases(raw_purchases(spark, [
        (f"p{i}", "2021-03-01 12:00:00", str(10 * i), "False" if i == 2 else "True") for i in range(1, 8)
    ]))
    return events, purchases


def test_three_models_differ(spark):
    events, purchases = _models_input(spark)
    all_touches = attr.attribute_all_touches(purchases, events)
    assert as_set(all_touches, ["purchaseId", "sessionId", "campaignId", "channelId"]) == sorted(
        [(f"p{i}", "u1", c, ch) for i in range(1, 5) for c, ch in (("A", "mail"), ("B", "web"))]
        + [("p6", "u3", "007", "web")], key=repr)
    first = attr.attribute_first_touch(purchases, events)
    assert as_set(first, ["purchaseId", "sessionId", "campaignId", "channelId"]) == sorted(
        [("p1", "u1", "A", "mail"), ("p6", "u3", "007", "web")], key=repr)
    by_session = attr.attribute_by_session(purchases, events)
    assert as_set(by_session, ["purchaseId", "sessionId", "campaignId", "channelId"]) == sorted(
        [("p1", "e01", "A", "mail"), ("p2", "e01", "A", "mail"), ("p4", "e06", "B", "web")], key=repr)

    assert as_set(metrics.top_campaigns(all_touches)) == sorted(
        [("A", 80.0, 1), ("B", 80.0, 1), ("007", 60.0, 2)], key=repr)
    assert as_set(metrics.top_campaigns(all_touches, confirmed_only=False)) == sorted(
        [("A", 100.0, 1), ("B", 100.0, 1), ("007", 60.0, 2)], key=repr)
    assert as_set(metrics.top_channels(all_touches)) == sorted(
        [("A", "mail", 4), ("B", "web", 4), ("007", "web", 1)], key=repr)
    assert as_set(metrics.top_channels(by_session, count="sessions")) == sorted(
        [("A", "mail", 1), ("B", "web", 1)], key=repr)


def test_sessions_of_models_input(spark):
    events, _ = _models_input(spark)
    got = {r.eventId: r.sessionId for r in sessions.sessionize_clickstream(events).collect()}
    expected = {"e01": "e01", "e02": "e01", "e03": "e01", "e04": "e01", "e05": None,
                "e06": "e06", "e07": "e06", "e08": "e08", "e09": "e08", "e10": None,
                "e11": "e11", "e12": "e11"}
    assert got == expected
