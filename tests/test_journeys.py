"""Paths and cohorts of a few made-up users, with the expected rows written out."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.frames import duckdb_rows
from tests.rows import attrs, clickstream, ts
from touchcredit.operators import journeys
from touchcredit.plans import reference_sql, reports


def _clicks(spark):
    return clickstream(spark, [
        ("u", "1", "app_open", "2020-08-31 23:00", attrs(1, "a")),
        ("u", "1", "app_open", "2020-08-31 23:00", attrs(1, "a")),          # delivered twice
        ("u", "2", "app_open", "2020-09-01 00:30", attrs(2, "b")),
        ("u", "3", "purchase", "2020-09-02 10:00", attrs(purchase="p1")),
        ("u", "4", "app_open", "2020-09-03 10:00", attrs(1, "a")),          # after the conversion
        ("v", "5", "app_open", "2020-08-10 10:00", attrs(1, "a")),
        ("v", "6", "app_open", "2020-10-10 10:00", attrs(1, "b")),
        ("v", "7", "purchase", "2020-08-01 10:00", attrs(purchase="p2")),   # not confirmed, before the first touch
        ("w", "8", "purchase", "2020-08-01 10:00", attrs(purchase="p1")),
        ("w", "9", "app_open", "2020-08-02 10:00", attrs(1, "b")),          # converted before any touch
        ("x", "10", "app_open", None, attrs(1, "c")),
        (None, "11", "app_open", "2020-08-05 10:00", attrs(1, "c")),
        (None, "12", "purchase", "2020-08-06 10:00", attrs(purchase="p1")),
    ])


def test_conversion_paths(spark):
    purchases = spark.createDataFrame([("p1", True), ("p1", True), ("p2", False), ("p2", None)],
                                      "purchaseId string, isConfirmed boolean")
    rows = journeys.conversion_paths(_clicks(spark), purchases).collect()
    assert sorted((r["path"], r["users"], r["converted"]) for r in rows) == [(["a", "b"], 2, 1), (["c"], 1, 1)]


def test_channel_cohorts(spark):
    rows = journeys.channel_cohort_activity(_clicks(spark)).collect()
    august = dt.date(2020, 8, 1)
    assert {tuple(r) for r in rows} == {
        (august, "a", 0, 2, 2, 0), (august, "a", 1, 2, 1, 1), (august, "a", 2, 2, 1, 0),
        (august, "b", 0, 1, 1, 0), (august, "c", 0, 1, 1, 1)}


def test_split_revenue(spark):
    purchases = spark.createDataFrame(
        [("p1", ts("2020-09-02 10:00"), 12.0, True), ("p1", ts("2020-09-02 10:00"), 12.0, True),
         ("p1", None, 5.0, True), ("p2", ts("2020-08-01 10:00"), 7.0, True), ("p3", ts("2020-09-02 10:00"), 1.0, True),
         (None, None, 2.0, True), ("p2", ts("2020-12-01 10:00"), 3.0, False), ("p2", None, None, True)],
        "purchaseId string, purchaseTime timestamp, billingCost double, isConfirmed boolean")
    rows = journeys.split_touch_revenue(_clicks(spark), purchases).collect()
    # The buyers of p1 are u, with two touches by then, and w, with one.
    assert {tuple(r) for r in rows} == {("1", "a", 4.0, 1), ("2", "b", 4.0, 1), ("1", "b", 4.0, 1), (None, None, 15.0, 3)}


def test_removal_effect_of_a_worked_example(spark):
    # From the start 3 of 4 users go to a, 1 to b.  From a, 2 of 4 steps convert, 1 goes to b, 1 stays at a.
    # From b, 1 of 2 steps converts.  So a wins with 5/6, b with 1/2 and the start with 3/4 * 5/6 + 1/4 * 1/2 = 3/4.
    paths = spark.createDataFrame([(["a"], 1, 1), (["a", "a"], 1, 1), (["a", "b"], 1, 0), (["b"], 1, 1)],
                                  "path array<string>, users long, converted long")
    found = {r["channelId"]: (round(r["removalEffect"], 9), round(r["share"], 9))
             for r in journeys.channel_removal_effect(paths).collect()}
    # Without a only start-b-conversion is left, 1/8.  Without b, a wins with 2/3, so the start with 1/2.
    assert found == {"a": (round(5 / 6, 9), round(5 / 7, 9)), "b": (round(1 / 3, 9), round(2 / 7, 9))}
    nobody = journeys.channel_removal_effect(paths.withColumn("converted", paths.converted * 0)).collect()
    assert {tuple(r) for r in nobody} == {("a", None, None), ("b", None, None)}
    assert journeys.channel_removal_effect(paths.limit(0)).count() == 0


def test_removal_effect_equals_a_long_walk(spark, data_root):
    paths = reports.conversion_paths(spark, f"{data_root}/sf0.01")
    rows = paths.collect()

    def chance(removed):
        steps = defaultdict(Counter)
        for path, users, converted in rows:
            walk = [("start",), *path]
            for a, b in zip(walk, path, strict=False):
                steps[a][("loss",) if b == removed else b] += users
            steps[walk[-1]].update({("won",): converted, ("loss",): users - converted})
        at, won = Counter({("start",): 1.0}), 0.0
        for _ in range(400):
            after = Counter()
            for state, p in at.items():
                total = sum(steps[state].values())
                for target, n in steps[state].items():
                    after[target] += p * n / total
            won += after.pop(("won",), 0)
            after.pop(("loss",), 0)
            at = after
        return won

    whole = chance(None)
    for r in journeys.channel_removal_effect(paths).collect():
        assert abs(r["removalEffect"] - (1 - chance(r["channelId"]) / whole)) < 1e-6


def test_lag_from_first_touch_to_first_purchase(spark):
    rows = journeys.first_touch_lag(_clicks(spark)).collect()
    # u buys after 35 hours; v and w bought before their first touch; the user without an id buys after a day.
    assert {tuple(r) for r in rows} == {("1", "a", 1, *[35 * 3600.0] * 3), ("1", "c", 1, *[86400.0] * 3)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_revenue_equals_pairing_every_purchase_with_every_touch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = {(r[0], r[1]): (r[2], r[3]) for r in reports.split_touch_revenue(spark, data_dir).collect()}
    _, rows = duckdb_rows(reference_sql.SPLIT_TOUCH_REVENUE_BY_PAIRS, data_dir)
    assert found.keys() == {tuple(r[:2]) for r in rows}
    for campaign, channel, revenue, purchases in rows:
        assert found[campaign, channel] == (pytest.approx(revenue), purchases)
