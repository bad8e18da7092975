"""Corpus operators over small tables with odd rows: nulls, empty texts, repeated rows and clashing columns."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm import (components, decontamination, language_model, mixing, quality, repeats, secrets, simhash,
                             token_counts, toxicity, warc)
from touchcredit.llm.tables import stored

SCHEMA = "doc_id long, text string, source string, secrets string, benchmark int"
PROSE = "the quick brown fox jumps over the lazy dog while many small birds sing in the old green trees"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PROSE, "a", "s", 1), (2, PROSE, "a", None, None), (3, None, None, None, None), (4, "", "b", None, 2),
            (5, "word", "b", None, None), (5, "word", "b", None, None), (None, "a lone text of no id", "b", None, None),
            (7, PROSE + " " + "again and again " * 2000, "c", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicate_groups(spark, docs):
    found = {(r[0], r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (None, None), (7, 7)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 1, 3, 5, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    other = "a wholly different text about rivers and boats that nobody else in this table has written down"
    alone = "some numbers and colours were put in this row so that it resembles none of the others at all"
    rows = [(None, PROSE), (1, PROSE), (None, other), (None, other), (None, alone), (2, alone + " twice over"), (2, other[::-1])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), max_bits=0)
    assert Counter(tuple(r) for r in kept.collect()) == Counter({rows[1], rows[2], rows[4], rows[5], rows[6]})


def test_inverted_index_of_fingerprints_is_never_broadcast(spark):
    prints = spark.range(500).selectExpr("xxhash64(id) AS fingerprint")
    plan = simhash.shared_bytes(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_no_table_of_fingerprints_or_links_is_broadcast(docs, monkeypatch):
    plans = []

    def noted(df, name="result"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(simhash, "stored", noted)
    monkeypatch.setattr(components, "stored", noted)
    assert noted(simhash.near_duplicates(docs)).count() == docs.count()
    assert sum("SortMergeJoin" in p for p in plans) >= 5
    assert not any("BroadcastExchange" in p for p in plans)


def test_crowded_lists_link_the_same_groups(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(-2 ** 62, 2 ** 62, 12)
    flips = [[int(b) ^ sum(1 << int(i) for i in set(rng.integers(0, 62, rng.integers(1, 9)).tolist()))
              for _ in range(30)] for b in base]
    prints = np.unique(np.array(flips, np.int64))
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 4
    label = prints.copy()
    while (after := np.where(near, label[None, :], 2 ** 63 - 1).min(1)).tolist() != label.tolist():
        label = after
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    for crowd in (4096, 5):
        links = simhash.link_fingerprints(frame, 4, crowd)
        found = dict(tuple(r) for r in simhash.connected_components(links).collect())
        assert [found.get(p, p) for p in prints.tolist()] == label.tolist()


def test_repeats_equal_a_set_of_all_strings(spark):
    texts = ["abcdefghij" * 9, "xy" + "abcdefghij" * 5 + "z" * 70, None, "", "é" * 60, "short", PROSE, "But " + PROSE + "!"]
    texts += [f"{i * 7919} {PROSE[:45 + i % 9]} {i * 104729}" * (1 + i % 2) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 39):
            gone[a:a + 40] |= data[a:a + 40] in seen
            seen.add(data[a:a + 40])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    for crowd in (repeats.CROWD, 0):  # at 0 all keys with different pieces count as crowded
        cleaned = repeats.remove_repeats(docs, 40, block_bytes=100, crowd=crowd)
        assert {r["doc_id"]: bytes(r["kept"]) for r in cleaned.collect()} == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_language_model_scores_equal_direct_counts(spark, docs, longest):
    rng = random.Random(longest)
    rows = [(i, " ".join(rng.choices("abcdefg", range(1, 8), k=rng.randint(1, 12))) if i % 5 else None) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(frame, F.col("doc_id") % 4 != 0, longest=longest, block_bytes=100).collect()
    tokens = {i: ((t or "").split() + [""]) for i, t in rows}
    counts = Counter(tuple(seq[j:j + n]) for i, seq in tokens.items() if i % 4
                     for n in range(1, longest + 1) for j in range(len(seq) - n + 1))
    is_state = lambda run: counts[run] >= (1 if len(run) == 1 else 2)
    total = sum(n for run, n in counts.items() if len(run) == 1)
    types = sum(len(run) == 1 for run in counts)
    exponents = {n: language_model.backoff_exponent(
        Counter(int(math.log2(c)) for run, c in counts.items() if len(run) == n and is_state(run)),
        sum(c == 1 for run, c in counts.items() if len(run) == n + 1 and (n == 1 or is_state(run[:-1])))) for n in range(1, longest)}

    def probability(word, state):
        if not state:
            return (counts[word,] + 1) / (total + types + 1)
        if not is_state(state):
            return probability(word, state[1:])
        backoff = (1 + counts[state]) ** -exponents[len(state)]
        return (1 - backoff) * counts[*state, word] / counts[state] + backoff * probability(word, state[1:])

    assert len(found) == len(rows)
    for row in found:
        seq = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(
            math.log10(probability(w, tuple(seq[max(0, j - longest + 1):j]))) for j, w in enumerate(seq)))
        assert row["base_score"] == pytest.approx(sum(math.log10(probability(w, ())) for w in seq))
        assert (row["n_tokens"], row["train_tokens"]) == (len(seq), total)
    if longest == 3:
        assert language_model.score_texts(docs, F.lit(True)).count() == 8
        assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip_with_revisits(spark, tmp_dir):
    page = "<p>" + "long enough to be shared " * 50
    rows = [(1, "u1", page), (2, "u2", page), (9, "u\n9", page), (4, None, "short"), (5, "u5", "short"), (6, "u6", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_dir}/w", file_records=2)
    found = {int(r["record_key"]): r for r in warc.read_archives(spark, f"{tmp_dir}/w").collect()}
    assert {k: (r["record_type"], r["refers_to_key"]) for k, r in found.items()} == {
        1: ("revisit", "9"), 2: ("revisit", "9"), 9: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    assert bytes(found[9]["payload"]).decode() == page and found[1]["payload_length"] == len(page)
    assert warc.sha1_hex(found[2]["payload_digest"]) == hashlib.sha1(page.encode()).hexdigest()


def test_every_document_gets_one_place(docs):
    rows = mixing.mix_sources(docs, {"a": 2, "b": 1, "c": 1, "": 1}, stretch=5).collect()
    assert len({(r["mix_slot"], r["mix_place"]) for r in rows}) == len(rows) == 8
    clashing = mixing.mix_sources(docs.withColumn("Mix_Slot", F.lit("own")), slots=3)
    assert clashing.columns[-2:] == ["_mix_slot", "mix_place"] and clashing.where("Mix_Slot = 'own'").count() == 8


def test_mixed_tables_follow_the_weights_at_every_slot(spark):
    sizes, weights = {"a": 700, "b": 200, "c": 100}, {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    for slots, block in ((10_000, 1), (250, 4)):
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, slots=slots, bucket_docs=50)
        order = [s for s, *_ in mixed.select("source", "mix_slot").distinct().orderBy("mix_slot").collect()]
        assert len(order) == len(rows) // block
        until = 500 // block  # the first source to run out does so here or later
        for n in range(1, until):
            assert all(abs(order[:n].count(s) - w * n) < 1 for s, w in weights.items())


def test_mixing_needs_every_weight_and_takes_empty_tables(docs):
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": 1})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_column_operators_keep_odd_rows(spark, docs):
    items = spark.createDataFrame([(1, PROSE), (2, None), (None, "")], "item_id long, text string")
    clean = decontamination.decontaminate(spark, docs, items)
    assert clean.columns == docs.columns and clean.count() == 6
    for max_words in (1, 1000):
        found = decontamination.match_benchmark(spark, docs.withColumn("newest", F.lit("own")), items, max_words=max_words)
        assert found.where("newest = 'own'").count() == 8
        assert found.where(F.size(found.columns[-1] + ".hits") > 0).count() == 3
    assert secrets.redact_secrets(docs).select(*docs.columns).exceptAll(docs).count() == 0
    judged = quality.with_posterior(docs.select("doc_id", quality.per_value(quality.measure, quality.MEASURES)(
        quality.utf8("text")).alias("measures")))
    assert judged.where("quality between 0 and 1").count() == 8


def test_short_items_are_not_cut_out_of_other_texts(spark):
    items = spark.createDataFrame([(1, "lazy dog"), (2, PROSE)], "item_id long, text string")
    long = "this text goes on about other things for a good while, " * 3
    texts = spark.createDataFrame([(1, f"a lazy dog. {long}"), (2, "The lazy dog!"), (3, f"{long}{PROSE}. {long}")],
                                  "doc_id long, text string")
    assert sorted(tuple(r) for r in decontamination.decontaminate(spark, texts, items).collect()) == [
        (1, f"a lazy dog. {long}"), (3, f"{long}. {long}")]


def test_toxicity_learns_words_and_scores_odd_rows(spark, docs):
    # Made-up insults stand for toxic words.
    rows = [(i, f"{PROSE} {i} {'you blorgwit' if i % 4 == 0 else 'you friend'}") for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = frame.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    index = toxicity.learn_examples(frame, labels)
    assert index.score("a blorgwit!", 15, 0.5)[0] > 0.8 and index.score("a friend", 15, 0.5)[0] < 0.2
    assert toxicity.with_toxicity(docs, index).where("toxicity.score < 0.5").count() == 8
    found = toxicity.with_toxicity(frame, index).select("doc_id", "text", F.col("toxicity.neighbours")[0].alias("first")).collect()
    assert all(r["first"]["example"] == str(r["doc_id"]) or r["first"]["cosine"] > 0.999999 for r in found)
    nothing = toxicity.learn_examples(frame, labels.limit(0))
    assert toxicity.with_toxicity(docs, nothing).where("toxicity.score = 0").count() == 8


def test_toxic_texts_of_ordinary_words_find_themselves(spark):
    # The toxic texts use the words of the others, in other company.
    rng = np.random.default_rng(1)
    words = np.array([a + b for a in ("ba", "ke", "lo", "mu") for b in ("rin", "tas", "vol", "zem", "pik")])
    rows = [(i, " ".join(rng.choice(words, 12)), int(i % 10 == 0)) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 1 - i % 2) for i in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn_examples(frame, frame)
    for doc_id, text, toxic in rows[:300]:
        example, label, cosine = index.score(text, 5, 0.5)[1][0]
        assert cosine > 0.999999 and (example, label) == (str(doc_id), toxic)
