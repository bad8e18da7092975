"""Conversation repair against all possible edits; the turns are made up for the tests."""

import re
from itertools import product

import pytest

from touchcredit.llm import conversations
from touchcredit.llm.conversations import BLANK, DUPLICATE, NO_FAULT, TRUNCATED

COST = {"K": 0, "R": 1, "D": 2, "I": 5}
SCHEMA = "conv_id long, turn long, role string, text string, edits int"


def repairs(rows):
    """Every way to edit the rows with at most two turns inserted at each place: (cost, edits)."""
    for choice in product("DKR", repeat=len(rows)):
        if any(e != "D" and fault in (BLANK, DUPLICATE) for e, (_, fault) in zip(choice, rows, strict=True)):
            continue
        for inserts in product(range(3), repeat=len(rows) + 1):
            edits = "".join("I" * n + e for n, e in zip(inserts, [*choice, ""], strict=True))
            fixed = ["." if e == "R" else initial for e, (initial, _) in zip(choice, rows, strict=True)]
            roles = "".join("." * n + (r if e != "D" else "") for n, r, e in zip(inserts, [*fixed, ""], [*choice, "D"], strict=True))
            if re.fullmatch("(s?([u.][a.])+)?", roles):
                extra = sum(5 for e, (_, fault) in zip(choice, rows, strict=True) if e != "D" and fault == TRUNCATED)
                yield sum(map(COST.get, edits)) + extra, edits


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_cheapest_edits_are_the_least_of_all(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    kinds = [("s", NO_FAULT), ("u", NO_FAULT), ("a", NO_FAULT), ("u", BLANK), ("a", TRUNCATED), ("t", NO_FAULT)]
    for n in range(4):
        for rows in product(kinds, repeat=n):
            assert conversations.cheapest_edits(list(rows)) == min(repairs(rows))


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", 1), (1, 1, "user", "Why?", 1), (1, 3, "user", "Because.", 1),
            (2, None, "user", "Hello!", 1), (2, 5, "user", "Hello!", 1), (2, 6, "assistant", " \n", 1), (2, 9, "bot", "I am here.", 1),
            (3, 1, None, None, 1), (None, 1, "user", "cut off", 1), (None, 2, "assistant", "Yes.", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plans = conversations.plan_repairs(df)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {
        1: (1, 0, 0, 0, 1, 1, "KKR"), 2: (2, 1, 1, 0, 2, 5, "KDDR"), 3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 1, 0, 4, "DD")}
    fixed = conversations.repair_conversations(df, plans)
    assert sorted(tuple(r) for r in fixed.collect()) == [
        (1, 0, 0, "system", "Be kind.", "K"), (1, 1, 1, "user", "Why?", "K"), (1, 2, 3, "assistant", "Because.", "R"),
        (2, 0, None, "user", "Hello!", "K"), (2, 1, 9, "assistant", "I am here.", "R")]
    assert conversations.plan_repairs(fixed).where("cost > 0").count() == 0
    assert conversations.conversation_digests(fixed).where("length(sha256) = 64").count() == 2
    assert conversations.plan_repairs(df.limit(0)).count() == 0


def test_a_long_conversation_of_long_turns(spark):
    rows = spark.range(3001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                        "concat(repeat(concat(id, ' and on '), 400), 'Done.') as text")
    plans = conversations.plan_repairs(rows)
    assert tuple(plans.select("cost", "edits").first()) == (2, "K" * 3000 + "D")
    assert conversations.repair_conversations(rows, plans).where("edit = 'K' and length(text) > 3000").count() == 3000
