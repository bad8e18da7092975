"""Quality filtering by weak supervision.

A dozen simple rules each look at one property of a text and vote for it,
against it, or abstain.  Expectation-maximisation over the votes of the whole
corpus estimates how reliable each rule is, without labels: it alternates
between the probability that a text is good given its votes and, per rule, how
often good and bad texts get each vote.  The posterior probability decides, so
one weak objection does not remove a text and several do.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, per_value, utf8
from touchcredit.llm.tables import stored

MEASURES = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
            "n_repeat_words: bigint, n_lines: bigint, n_upper: bigint, n_shouts: bigint, n_cells: bigint, "
            "n_ordinary: bigint, n_short: bigint>")

#: Words of letters with at most one closing mark, and lower-case words of up to three letters.
ORDINARY = re.compile(rb"(?<!\S)[A-Za-z\x80-\xFF'-]+[.,;:?!]?(?!\S)")
SHORT = re.compile(rb"(?<!\S)[a-z\x80-\xFF]{1,4}(?!\S)")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measure(text: bytes | None) -> tuple[int, ...]:
    """The properties that rules look at, of a text in UTF-8; a null text has none of anything."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return (len(words), len(joined.decode("utf-8", "replace")),
            len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(joined) - len(joined.translate(None, bytes(range(65, 91)))),
            text.count(b"!!"), text.count(b" | "),
            len(ORDINARY.findall(text)), len(SHORT.findall(text)))


def vote(value: Column, good_to: float, bad_from: float) -> Column:
    """"+" up to ``good_to``, "-" from ``bad_from``, else "0" (abstain)."""
    return F.when(value <= good_to, "+").when(value >= bad_from, "-").otherwise("0")


def votes(m: Column) -> list[Column]:
    """Each rule's vote on a text's measures; all abstain where there are no words."""
    share = lambda part, whole: m[part] / F.greatest(m[whole], F.lit(1))
    length = share("word_chars", "n_words")
    rules = [
        vote(share("n_symbols", "n_words"), 0.02, 0.1),     # few markup or filler symbols
        vote(share("n_dup_lines", "n_lines"), 0.1, 0.3),    # lines are not repeated
        vote(share("n_repeat_words", "n_words"), 0.1, 0.3),  # nor are phrases
        vote(share("n_upper", "word_chars"), 0.1, 0.3),     # not written in capitals
        vote(share("n_shouts", "n_words"), 0.01, 0.1),      # no runs of exclamation marks
        vote(share("n_cells", "n_lines"), 0.1, 0.4),        # prose, not menus or table rows
        vote(F.abs(length - 6.5), 3.5, 5.5),                # words of ordinary length
        vote(-share("n_ordinary", "n_words"), -0.9, -0.7),  # words are made of letters
        vote(-share("n_short", "n_words"), -0.15, -0.05),   # short function words hold it together
    ]
    return [F.when(m["n_words"] == 0, "0").otherwise(rule) for rule in rules]


def learn_posteriors(patterns: list[tuple[str, int]], steps: int = 200) -> dict[str, float]:
    """Probability that a text is good, for each vote pattern, from how often each pattern occurs.

    Starts by trusting every objection and runs until the estimates settle; a
    rule that objects to texts which look good otherwise loses weight.  One pseudo-vote of each kind keeps probabilities off 0 and 1.
    """
    if not patterns:
        return {}
    texts = np.array([["+0-".index(c) for c in p] for p, _ in patterns])
    weight = np.array([n for _, n in patterns], float)
    given = np.stack([texts == k for k in range(3)], 2).astype(float)  # pattern, rule, vote
    good = np.where((texts == 2).any(1), 0.01, 0.99)
    for _ in range(steps):
        logs = []
        for q in (good, 1 - good):
            counts = np.einsum("p,prv->rv", q * weight, given) + 1
            rates = np.log(counts / counts.sum(1, keepdims=True))
            logs.append(np.einsum("prv,rv->p", given, rates) + np.log((q @ weight + 1) / (weight.sum() + 2)))
        before, good = good, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return {p: float(g) for (p, _), g in zip(patterns, good, strict=True)}


def with_posterior(measured: DataFrame, measures: str = "measures", into: str = "quality") -> DataFrame:
    """Add the probability ``into`` that each text is good, learned from all rows' votes.

    Only the counts of distinct vote patterns reach the driver: at most
    3 to the power of the number of rules, whatever the number of texts.
    """
    into = free_name(measured.columns, into)
    pattern = free_name(measured.columns, "pattern")
    voted = measured.withColumn(pattern, F.concat(*votes(F.col(measures))))
    counts = voted.groupBy(pattern).count().orderBy(pattern).collect()
    learned = list(learn_posteriors([tuple(row) for row in counts]).items())
    table = measured.sparkSession.createDataFrame(learned, f"{pattern} string, {into} double")
    return voted.join(F.broadcast(table), pattern, "left").drop(pattern)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: base measures, whether it fails them, its quality probability and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = stored(docs.select("doc_id", per_value(measure, MEASURES)(utf8("text")).alias("measures")), "measures")
    words = F.col("n_words")
    failed = (words < 50) | (100 * F.col("n_repeat_words") > 50 * words)
    return with_posterior(measured).select("doc_id", "measures.*", "quality").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
