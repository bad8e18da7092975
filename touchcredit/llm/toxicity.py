"""Toxicity scores from the nearest labelled examples.

A text is its TF-IDF vector over all words of the labelled examples, and over
word beginnings that mark toxic language.  Terms that mark it weigh fully and
all others little, so that a telling word decides where there is one, and the
whole wording where there is none.  A text's score is a vote of the labelled
examples with the highest cosine, weighted by closeness; the examples themselves
are the evidence.

The search is exact.  Examples are numbered so that similar ones are
neighbours and cut into blocks; the index keeps each term's weights by block,
with their maximum.  The maxima bound what a block can reach, so blocks are
opened from the highest bound down until no block left can change the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, per_value
from touchcredit.llm.tables import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
#: What a term that marks no toxicity weighs, as a part of one that does.
ORDINARY = 0.02
#: So many of the most promising blocks are opened before the others are judged.
FIRST_BLOCKS = 4

SCORED = "struct<score: double, neighbours: array<struct<example: string, toxic: int, cosine: double>>>"
TERMS = "array<struct<term: string, n: int>>"


def terms_of_word(word: str) -> list[str]:
    """A word and its beginnings, the latter marked by a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def counted_terms(text: str | None) -> list[tuple[str, int]]:
    """Every term of a text and how often it occurs."""
    found: Counter[str] = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        for term in terms_of_word(word):
            found[term] += n
    return list(found.items())


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each start to its end, and how many there are of each."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes), sizes


def best_of(scores: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` highest scores above zero as (score, place), lower places first among equals."""
    scores = np.round(scores, 9)
    least = np.partition(scores, -k)[-k] if k < len(scores) else 0
    place = np.flatnonzero((scores >= least) & (scores > 0))
    place = place[np.argsort(-scores[place], kind="stable")][:k]
    return list(zip(scores[place].tolist(), place.tolist(), strict=True))


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples.

    ``postings`` has for each term the places of its examples in ``examples``
    and how often it occurs there.
    """

    def __init__(self, weights: dict[str, float], postings: Sequence[tuple[Sequence[int], Sequence[int]]],
                 examples: Sequence[tuple[str, int]], base_rate: float, block: int = 64):
        self.terms = {term: i for i, term in enumerate(weights)}
        self.weights, self.base_rate = np.array(list(weights.values())), base_rate
        sizes = np.array([len(at) for at, _ in postings], np.int64)
        term = np.repeat(np.arange(len(sizes)), sizes)
        place, n = (np.concatenate([np.asarray(p[i]) for p in postings] or [np.zeros(0)]).astype(np.int64) for i in (0, 1))
        value = (1 + np.log(n)) * self.weights[term]
        length = np.sqrt(np.bincount(place, value * value, len(examples)))
        # Examples whose heaviest term is the same become neighbours.
        heaviest = np.zeros(len(examples), np.int64)
        order = np.lexsort((term, value))
        heaviest[place[order]] = term[order]
        order = np.argsort(heaviest, kind="stable")
        self.examples = [examples[i] for i in order]
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        place, value = number[place], value / length[place]
        order = np.lexsort((place, term))
        self.place, self.value, term = place[order], value[order], term[order]
        #: The postings of one term in one block are an entry; terms have entries in a row.
        key = term * (len(examples) // block + 1) + self.place // block
        self.entry = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
        first = self.entry[:-1]
        self.entry_block = self.place[first] // block
        self.entry_top = np.maximum.reduceat(self.value, first) if len(first) else self.value
        self.entries_of_term = np.searchsorted(term[first], np.arange(len(sizes) + 1))
        self.starts = self.entry[self.entries_of_term]
        #: Terms of very many examples also have their weights in full rows, which are added up faster.
        common = np.flatnonzero(sizes > len(examples) / 8)
        self.row_of_term = np.full(len(sizes), -1)
        self.row_of_term[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(examples)))
        held = self.row_of_term[term] >= 0
        self.rows[self.row_of_term[term[held]], self.place[held]] = self.value[held]
        self.terms_by_word: dict[str, tuple[int, ...]] = {}

    def known_terms(self, text: str) -> dict[int, int]:
        """How often each term of the index occurs in a text."""
        found: Counter[int] = Counter()
        memory = self.terms_by_word
        if len(memory) > 200_000:
            memory.clear()
        for word, n in Counter(WORD.findall(text.lower())).items():
            terms = memory.get(word)
            if terms is None:
                terms = memory[word] = tuple(self.terms[t] for t in terms_of_word(word) if t in self.terms)
            for term in terms:
                found[term] += n
        return found

    def nearest(self, counts: dict[int, int], k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of highest cosine as (cosine, example), lower numbers first among equals."""
        term = np.fromiter(counts, np.int64, len(counts))
        weight = (1 + np.log(np.fromiter(counts.values(), np.int64, len(counts)))) * self.weights[term]
        weight /= np.sqrt((weight * weight).sum())
        if weight.max() < 0.5:  # no term stands out, so the bounds would close hardly any block
            return best_of(self.cosines(term, weight), k)
        entry, sizes = spans(self.entries_of_term[term], self.entries_of_term[term + 1])
        by_entry = np.repeat(weight, sizes)
        block = self.entry_block[entry]
        bounds = np.bincount(block, by_entry * self.entry_top[entry])
        order = np.argsort(-bounds, kind="stable")

        def opened(blocks: np.ndarray) -> np.ndarray:
            """Every example's cosine, as far as it lies in these blocks."""
            chosen = np.zeros(len(bounds), bool)
            chosen[blocks] = True
            held = chosen[block]
            posting, sizes = spans(self.entry[entry[held]], self.entry[entry[held] + 1])
            return np.bincount(self.place[posting], np.repeat(by_entry[held], sizes) * self.value[posting])

        near = best_of(opened(order[:FIRST_BLOCKS]), k)
        left = np.count_nonzero(bounds >= (near[-1][0] if len(near) == k else 0) - 1e-9)
        if left <= FIRST_BLOCKS:
            return near
        return best_of(opened(order[:left]) if left <= len(bounds) // 8 else self.cosines(term, weight), k)

    def cosines(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Every example's cosine, for queries that leave most blocks open."""
        row = self.row_of_term[term]
        common = row >= 0
        posting, sizes = spans(self.starts[term[~common]], self.starts[term[~common] + 1])
        rare = np.bincount(self.place[posting], np.repeat(weight[~common], sizes) * self.value[posting], len(self.examples))
        return rare + weight[common] @ self.rows[row[common]]

    def score(self, text: str | None, k: int, prior: float) -> tuple[float, list[tuple[str, int, float]]]:
        """Probability that a text is toxic, and the examples that voted.

        Votes weigh the square of the cosine; ``prior`` votes go to the share of
        toxic texts among all examples, which is also the score of texts without
        a known word, empty and null ones included.
        """
        counts = self.known_terms(text or "")
        near = self.nearest(counts, k) if counts else []
        votes = sum(c * c for c, _ in near)
        toxic = sum(c * c for c, i in near if self.examples[i][1])
        score = (toxic + prior * self.base_rate) / (votes + prior)
        return score, [(*self.examples[i], c) for c, i in near]


def association(toxic: Column, seen: Column, share: float) -> Column:
    """Log-likelihood ratio of a term's share of toxic texts against the overall ``share``."""
    log = lambda n, p: F.when(n > 0, n * F.log(p)).otherwise(0.0)
    own = toxic / seen
    clean = seen - toxic
    return 2 * (log(toxic, own) + log(clean, 1 - own) - log(toxic, F.lit(share)) - log(clean, F.lit(1 - share)))


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 4_000,
                   least_association: float = 15.0) -> ExampleIndex:
    """Index up to ``max_examples`` labelled texts over all their words.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic.  The
    examples are those whose ids have the smallest hashes, each text once; a text
    with several labels is toxic if at least half of them say so.  A term marks
    toxicity if at least half of the examples that have it are toxic and the
    association is no accident.  The bound on the examples keeps the index small
    enough to send to every executor.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "toxic").limit(max_examples))
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text")
                      .agg(F.min("doc_id").cast("string").alias("name"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
                      .withColumn("code", F.xxhash64("text")), "labelled-examples")
    rows = examples.select("name", "code", "toxic").orderBy("name", "code").collect()
    known = [(r["name"], r["toxic"]) for r in rows]
    toxic, total = sum(t for _, t in known), len(known)
    if not 0 < toxic < total:
        return ExampleIndex({}, [], known, toxic / total if total else 0.0)
    place = examples.sparkSession.createDataFrame([(r["name"], r["code"], i) for i, r in enumerate(rows)],
                                                  "name string, code bigint, place int")
    terms = (examples.join(F.broadcast(place), ["name", "code"])
             .select("place", "toxic", F.inline(per_value(counted_terms, TERMS)("text")))
             .groupBy("term").agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic"),
                                  F.collect_list("place").alias("places"), F.collect_list("n").alias("counts"))
             .withColumn("strength", association(F.col("toxic"), F.col("seen"), toxic / total))
             .withColumn("telling", (F.col("toxic") >= 3) & (2 * F.col("toxic") >= F.col("seen"))
                         & (F.col("strength") >= least_association))
             .where(F.col("telling") | ~F.col("term").endswith("*"))
             .select("term", "seen", "telling", "places", "counts").toArrow().sort_by("term"))
    weights = {term: math.log(1 + total / seen) * (1 if telling else ORDINARY) for term, seen, telling in
               zip(*(terms[c].to_pylist() for c in ("term", "seen", "telling")), strict=True)}
    places, counts = (terms[c].combine_chunks() for c in ("places", "counts"))
    cuts = places.offsets.to_numpy()[1:-1]
    postings = zip(*(np.split(c.flatten().to_numpy(), cuts) for c in (places, counts)), strict=True)
    return ExampleIndex(weights, list(postings), known, toxic / total)


def with_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text", into: str = "toxicity",
                  k: int = 15, prior: float = 0.5) -> DataFrame:
    """Add the struct column ``into``: score (0 to 1) and neighbours (the evidence)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    score = per_value(lambda value: shared.value.score(value, k, prior), SCORED)
    return docs.withColumn(free_name(docs.columns, into), score(text))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: toxicity learned from four fifths of the labels, and whether it was held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    index = learn_examples(docs, labels.where(~held_out))
    score = F.col("toxicity.score")
    return with_toxicity(docs, index).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).alias("predicted"))
