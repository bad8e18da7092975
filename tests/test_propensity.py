"""The confirmation model learns from past purchases and beats a constant guess on new ones."""

import math

from tests.rows import attrs, clickstream, raw_purchases
from touchcredit.operators.propensity import confirmation_propensity, purchase_features
from touchcredit.operators.purchases import conform_purchases


def made_up(spark, n, flag):
    """``n`` purchases, a minute apart, by users who touched campaign 0 or 1."""
    events, records = [], []
    for i in range(n):
        at = f"2020-09-{1 + i // 1440:02d} {i // 60 % 24:02d}:{i % 60:02d}:00"
        events += [(f"u{i}", f"t{i}", "app_open", at, attrs(str(i % 2), "web")),
                   (f"u{i}", f"r{i}", "purchase", at, attrs(purchase=f"p{i}"))]
        records.append((f"p{i}", at, "10.0", flag(i)))
    return conform_purchases(raw_purchases(spark, records)), clickstream(spark, events)


def test_new_purchases_are_scored_better_than_by_a_constant(spark):
    # Campaign 1 is confirmed nine times in ten, campaign 0 once in ten; every 50th flag is unknown.
    def confirmed(i):
        return (i // 2 % 10 != 0) == (i % 2 == 1)

    out = confirmation_propensity(*made_up(spark, 600, lambda i: "" if i % 50 == 7 else str(confirmed(i)))).collect()
    ids = [int(r.purchaseId[1:]) for r in out]
    unknown = {i for i in range(600) if i % 50 == 7}
    new = [i for i in ids if i not in unknown]
    assert len(ids) == len(set(ids)) and unknown <= set(ids)
    assert min(new) > 400 and set(range(min(new), 600)) <= set(ids)
    known = [r for r in out if r.isConfirmed is not None]
    loss = -sum(math.log(r.confirmProbability if r.isConfirmed else 1 - r.confirmProbability) for r in known) / len(known)
    share = sum(r.isConfirmed for r in known) / len(known)
    constant = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert loss < 0.8 * constant


def test_one_outcome_or_no_purchase_gives_no_prediction(spark):
    out = confirmation_propensity(*made_up(spark, 20, lambda i: "True")).collect()
    assert out and all(r.confirmProbability is None for r in out)
    assert confirmation_propensity(*made_up(spark, 0, str)).count() == 0


def test_features_know_only_what_came_before_the_purchase(spark):
    events = [("u1", "e1", "app_open", "2020-09-01 10:00:00", attrs("1", "web")),
              ("u1", "e2", "purchase", "2020-09-01 11:00:00", attrs(purchase="p1")),
              ("u1", "e3", "app_open", "2020-09-02 10:00:00", attrs("2", "web")),
              ("u1", "e4", "purchase", "2020-09-03 11:00:00", attrs(purchase="p2"))]
    records = [("p1", "2020-09-01 11:00:00", "10.0", "True"), ("p2", "2020-09-03 11:00:00", "", "True"),
               ("p3", "2020-09-03 11:00:00", "5.0", "False"), ("p4", "", "5.0", "False")]
    found = purchase_features(conform_purchases(raw_purchases(spark, records)), clickstream(spark, events)).collect()
    assert {r.purchaseId: r.touches for r in found} == {
        "p1": ["campaign=1", "channel=web"], "p2": ["campaign=1", "campaign=2", "channel=web", "cost=unknown"],
        "p3": [], "p4": []}
