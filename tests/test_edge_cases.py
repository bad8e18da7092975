"""Edge cases of the attribution and metric semantics, on rows built here."""

import datetime as dt

import pytest

from touchcredit.functions.attributes import with_attribute_ids
from touchcredit.operators import attribution as attr
from touchcredit.operators import metrics, rollups, user_sets
from touchcredit.operators.periods import in_period
from touchcredit.operators.purchases import conform_purchases, invalid_purchase_rows
from touchcredit.plans import jobs
from touchcredit.sources import tables
from tests.rows import as_set, attribution, attrs, clickstream, raw_purchases


def test_attribute_parsing_edge_inputs(spark):
    # Made-up attribute texts: quoting styles, bare numbers, wrong key case,
    # truncated JSON and JSON null.
    texts = ["{'campaign_id': 332, 'channel_id': 'Facebook Ads'}", '{"campaign_id": "0412", "channel_id": " x "}',
             "{'campaign_id': 33, 'channel_", "", None, "{}", '{"Campaign_ID": 5, "channel_id": "a"}',
             '{"campaign_id": null, "channel_id": "a", "purchase_id": "p1"}', "[1, 2]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, attributes string")
    got = {r.i: (r.campaignId, r.channelId, r.purchaseId, r.unreadable)
           for r in with_attribute_ids(df, readability=True).collect()}
    assert got == {0: ("332", "Facebook Ads", None, False), 1: ("0412", " x ", None, False),
                   2: (None, None, None, True), 3: (None, None, None, False), 4: (None, None, None, False),
                   5: (None, None, None, False), 6: (None, "a", None, False), 7: (None, "a", "p1", False),
                   8: (None, None, None, True)}


def test_conform_purchases_unreadable_values(spark):
    # Made-up export rows with unreadable fields.
    raw = raw_purchases(spark, [
        ("a", "2020-11-01 16:56:07", "481.8", "True"),
        ("b", "2020-11-01 16:56:07.123456", "1.5e3", "false"),
        ("c", "n/a", "N/A", "maybe"),
        ("d", "", "", ""),
        ("e", None, None, None),
        ("f", "2020-11-01 16:56:07.1234567", "x", "TRUE"),
    ])
    got = {r.purchaseId: tuple(r)[1:] for r in conform_purchases(raw).collect()}
    utc = dt.timezone.utc
    assert got["a"] == (dt.datetime(2020, 11, 1, 16, 56, 7, tzinfo=utc).astimezone(got["a"][0].tzinfo)
                        if got["a"][0].tzinfo else got["a"][0], 481.8, True)
    assert got["b"][1:] == (1500.0, False) and got["b"][0].microsecond == 123456
    assert got["c"] == (None, None, None) and got["d"] == (None, None, None) and got["e"] == (None, None, None)
    assert got["f"] == (None, None, True)
    bad = {r.purchaseId: (r.badTime, r.badCost, r.badFlag) for r in invalid_purchase_rows(raw).collect()}
    assert bad == {"c": (True, True, True), "d": (True, True, True), "e": (True, True, True),
                   "f": (True, True, False)}


def test_repeated_touch_and_all_keys_on_one_event(spark):
    events = clickstream(spark, [
        ("u", "e1", "app_open", "2020-09-01 10:00:00", attrs("1", "web")),
        ("u", "e1", "app_open", "2020-09-01 10:00:00", attrs("1", "web")),   # re-delivered copy
        ("v", "e2", "view_product_details", "2020-09-01 10:00:00", attrs("2", "mail", "pv")),
    ])
    purchases = conform_purchases(raw_purchases(spark, [
        ("pu", "2020-09-01 10:01:00", "5", "true"), ("pv", "2020-09-01 10:01:00", "7", "true")]))
    events = events.unionByName(clickstream(spark, [("u", "e3", "purchase", "2020-09-01 10:01:00", attrs(purchase="pu"))]))
    rows = as_set(attr.attribute_all_touches(purchases, events), ["purchaseId", "campaignId"])
    assert rows == [("pu", "1"), ("pu", "1"), ("pv", "2")]
    sets = {r.userId: r.attributeSet for r in user_sets.user_attribute_set(events).collect()}
    assert sets == {"u": ["1", "pu", "web"], "v": ["2", "mail"]}
    assert as_set(user_sets.user_attribute_set_pandas(events)) == as_set(user_sets.user_attribute_set(events))


def test_null_flags_costs_and_campaigns(spark):
    t = "2020-09-01 10:00:00"
    df = attribution(spark, [
        ("p1", t, 10.0, None, "s", "c1", "a"),
        ("p2", t, None, True, "s", "c1", "a"),
        ("p3", t, 1.0, True, "s", "c1", "b"),
        ("p4", t, 2.0, True, "s", None, "x"),
        ("p5", t, 2.0, True, "s", None, "x"),
        ("p6", t, 3.0, True, "s", None, "y"),
    ])
    assert as_set(metrics.top_campaigns(df)) == [("c1", 1.0, 2), (None, 7.0, 1)]
    assert as_set(metrics.top_campaigns(df, confirmed_only=False)) == [("c1", 11.0, 1), (None, 7.0, 2)]
    assert as_set(metrics.top_channels(df)) == [("c1", "a", 2), (None, "x", 2)]
    assert as_set(metrics.top_channels(df, count="billed")) == [("c1", "a", 1), ("c1", "b", 1), (None, "x", 2)]
    counts = metrics.channel_counts(df)
    assert as_set(metrics.unbeaten_channels(counts)) == as_set(metrics.keep_group_max(counts))


def test_ties_and_exact_sums(spark):
    t = "2020-09-01 10:00:00"
    rows = [("a", t, 0.1, True, "s", "x", "m"), ("b", t, 0.2, True, "s", "x", "m"),
            ("c", t, 0.3, True, "s", "y", "m")]
    rows += [(f"q{i}", t, 100.0 - i, True, "s", f"k{i:02d}", "m") for i in range(12)]
    rows += [("z", t, 100.0, True, "s", "k99", "m")]           # ties with k00
    out = as_set(metrics.top_campaigns(attribution(spark, rows)))
    ranks = {c: r for c, _, r in out}
    assert ranks["k00"] == ranks["k99"] == 1
    assert len(out) == 11 and max(ranks.values()) == 10
    small = as_set(metrics.campaign_revenue_ranking(attribution(spark, rows[:3])))
    assert small == [("x", 0.3, 1), ("y", 0.3, 1)]


def test_period_bounds_are_inclusive_days(spark):
    df = attribution(spark, [
        ("in1", "2020-08-31 00:00:00", 1.0, True, "s", "c", "m"),
        ("in2", "2020-10-01 23:59:59.999999", 1.0, True, "s", "c", "m"),
        ("out1", "2020-08-30 23:59:59.999999", 1.0, True, "s", "c", "m"),
        ("out2", "2020-10-02 00:00:00", 1.0, True, "s", "c", "m"),
        ("none", None, 1.0, True, "s", "c", "m"),
    ])
    assert sorted(r.purchaseId for r in in_period(df, "2020-08-31", "2020-10-01").collect()) == ["in1", "in2"]
    assert [r.purchaseId for r in in_period(df, "2020-10-01", "2020-10-01").collect()] == ["in2"]
    with pytest.raises(ValueError):
        in_period(df, "2020-10-02", "2020-10-01")


def test_touch_outside_period_still_counts(spark):
    events = clickstream(spark, [
        ("u", "e1", "app_open", "2020-07-01 10:00:00", attrs("9", "web")),
        ("u", "e2", "purchase", "2020-09-10 10:00:00", attrs(purchase="p")),
    ])
    purchases = conform_purchases(raw_purchases(spark, [("p", "2020-09-10 10:00:05", "12.5", "True")]))
    out = as_set(rollups.all_touches_top_campaigns(purchases, events, start="2020-08-31", end="2020-10-01"))
    assert out == [("9", 12.5, 1)]


def test_csv_round_trip_keeps_text_times_and_nulls(spark, tmp_dir):
    rows = [("007", "2020-09-01 10:00:00.000001", 0.1, True, "s1", "007", " Search Ads"),
            ("p2", None, None, None, "s2", None, "Partner Réseau"),
            ("p3", "2020-09-01 10:00:00", 0.0, False, "s3", "", 'say "hi", ok'),
            ("p4", "2020-09-01 10:00:00", 0.0, False, "s\\n4", "a\r\nb\\", "\\s\n\\\\r")]
    df = attribution(spark, rows)
    tables.write_csv(df, f"{tmp_dir}/csv")
    back = tables.read_attribution_csv(spark, f"{tmp_dir}/csv")
    assert back.dtypes == df.dtypes
    assert as_set(back) == as_set(df)


def test_unknown_metric_or_format_lists_choices(spark, tmp_dir):
    with pytest.raises(ValueError, match="top_campaigns"):
        jobs.metric_by_name("top_campagins")
    with pytest.raises(ValueError, match="parquet"):
        jobs.period_metric(spark, "orc", tmp_dir, "top_campaigns", "2020-09-01", "2020-09-02", tmp_dir)


def test_empty_inputs_keep_schema(spark):
    empty = attribution(spark, [])
    assert metrics.top_campaigns(empty).count() == 0
    assert metrics.top_campaigns(empty).columns == ["campaignId", "billingSum", "rank"]
    assert metrics.top_channels(empty).columns == ["campaignId", "channelId", "sessionNum"]


def test_raw_csv_exports_feed_the_attribution_job(spark, tmp_dir, data_root):
    import os
    d = os.path.join(data_root, "sf0.001")
    from touchcredit.plans import reports
    clicks, raw = reports.clickstream(spark, d), reports.raw_purchases(spark, d)
    clicks.write.options(header="true", escape='"', compression="gzip",
                         timestampFormat=tables.CSV_TIMESTAMP_FORMAT).csv(f"{tmp_dir}/clicks")
    raw.write.options(header="true", escape='"', compression="gzip").csv(f"{tmp_dir}/purchases")
    from_csv = jobs.attribution_job(spark, tables.read_clickstream_csv(spark, f"{tmp_dir}/clicks"),
                                    tables.read_purchases_csv(spark, f"{tmp_dir}/purchases"),
                                    f"{tmp_dir}/out")
    from_parquet = attr.attribute_all_touches(conform_purchases(raw), clicks)
    assert as_set(from_csv) == as_set(from_parquet)


def test_attribute_map_agrees_with_struct_parse(spark):
    from touchcredit.functions.attributes import attribute_lookup, attribute_map
    # Made-up attribute texts, including a truncated one.
    texts = ["{'campaign_id': 7, 'channel_id': 'Search Ads', 'query': 'x'}", '{"purchase_id": "p"}',
             "{'campaign_id': 33, 'channel_", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "attributes string")
    mapped = df.select(*[attribute_lookup(attribute_map("attributes"), k).alias(c) for k, c in
                         (("campaign_id", "campaignId"), ("channel_id", "channelId"), ("purchase_id", "purchaseId"))])
    parsed = with_attribute_ids(df).select("campaignId", "channelId", "purchaseId")
    assert as_set(mapped) == as_set(parsed)


def test_attributes_are_one_object_with_literal_numbers(spark):
    # Made-up attribute texts: number forms, trailing text, blanks.
    cases = {'{"campaign_id": 1.50, "note": "a, \'campaign_id\': 2.5, b"}': ("1.50", False),
             "{'campaign_id': 1e3}": ("1e3", False), '{"campaign_id": -0.0 , "x": [1, 2]}': ("-0.0", False),
             '{"campaign_id": 332}': ("332", False), "{}": (None, False), ' {"campaign_id": "a"} ': ("a", False),
             '{"campaign_id": 7} more': (None, True), '{"campaign_id": 7} {"campaign_id": 8}': (None, True),
             '{"campaign_id": 7}, {"campaign_id": 8}': (None, True), '{"campaign_id": 7}]': (None, True),
             "   ": (None, True), "5": (None, True), "[1]": (None, True), "": (None, False), None: (None, False)}
    df = spark.createDataFrame([(t,) for t in cases], "attributes string")
    rows = with_attribute_ids(df, keep_attributes=True, readability=True).collect()
    assert {r.attributes: (r.campaignId, bool(r.unreadable)) for r in rows} == cases
