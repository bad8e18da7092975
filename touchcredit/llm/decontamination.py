"""Removal of benchmark passages from training texts.

The benchmark's items become one generalised suffix automaton over their
normalised words.  Each training text streams through it once: after every
word the automaton's state and a counter give the longest run of words, ending
there, that occurs in an item.  A run that reaches a window (``window``
consecutive words of an item, or the whole of a shorter item) marks its words.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
null texts and items without words match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, per_value, utf8
from touchcredit.workspace import new_folder

#: Lower-cases A-Z and turns every byte that belongs to no word into a space.
NORMALISE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCHES = ("struct<n_words: bigint, hits: array<struct<word: int, first: int, last: int>>, "
           "items: array<string>>")


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a text in UTF-8."""
    return text.translate(NORMALISE).split() if text else []


class PhraseAutomaton:
    """Suffix automaton of all items' word sequences, with the windows that end in each state.

    ``step[s]`` maps a word to the next state, ``fail[s]`` is the state of the
    longest suffix found elsewhere, and ``ends[s]`` lists (length, items) for
    every window that is a suffix of the state's phrases, shortest first.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.step: list[dict[bytes, int]] = [{}]
        self.fail: list[int] = [-1]
        self.size: list[int] = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        found: dict[tuple[int, int], set[str]] = {}
        for name, words in items:
            length = min(window, len(words))
            for end, state, _ in self.walk(words, 1):
                if end >= length:
                    while self.size[self.fail[state]] >= length:
                        state = self.fail[state]
                    found.setdefault((state, length), set()).add(name)
        own: dict[int, list[tuple[int, tuple[str, ...]]]] = {}
        for (state, length), names in sorted(found.items()):
            own.setdefault(state, []).append((length, tuple(sorted(names))))
        self.ends: list[tuple[tuple[int, tuple[str, ...]], ...]] = [()] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.size.__getitem__):
            self.ends[state] = self.ends[self.fail[state]] + tuple(own.get(state, ()))
        self.shortest = min((length for _, length in found), default=window)

    def _new(self, size: int, step: dict[bytes, int], fail: int) -> int:
        self.size.append(size)
        self.step.append(step)
        self.fail.append(fail)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly ``state``'s longest phrase plus ``word``, split off ``target`` if need be."""
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._new(self.size[state] + 1, dict(self.step[target]), self.fail[target])
        self.fail[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.fail[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._new(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.fail[last]
        if last >= 0:
            self.fail[new] = self._split(last, word, self.step[last][word])
        return new

    def walk(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """(words read, state, length of the longest match ending there) wherever it has ``least`` words."""
        step, fail, size = self.step, self.fail, self.size
        state = run = 0
        for read, word in enumerate(words, 1):
            after = step[state].get(word)
            while after is None and state:
                state = fail[state]
                run = size[state]
                after = step[state].get(word)
            if after is None:
                run = 0
            else:
                state = after
                run += 1
                if run >= least:
                    yield read, state, run

    def matches(self, text: bytes | None) -> tuple[int, list[tuple[int, int, int]], list[str]]:
        """Word count, hit words as (index, first character, character after the last), items met."""
        words, ends = words_of(text), self.ends
        hit: set[int] = set()
        items: set[str] = set()
        for read, state, run in self.walk(words, self.shortest):
            for length, names in ends[state]:
                if length > run:
                    break
                hit.update(range(read - length, read))
                items.update(names)
        if not hit:
            return len(words), [], []
        spans, chars, at = [], 0, 0
        for i, m in enumerate(WORD.finditer(text)):
            if i in hit:
                chars += len(text[at:m.start()].decode("utf-8", "replace"))
                width = len(m[0].decode("utf-8", "replace"))
                spans.append((i, chars, chars + width))
                chars, at = chars + width, m.end()
        return len(words), spans, sorted(items)


def item_blocks(items: DataFrame, max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items, streamed to the driver in blocks of at most ``max_words`` words (or one longer item)."""
    block, total = [], 0
    for name, text in items.toLocalIterator():
        words = words_of(text)
        if block and total + len(words) > max_words:
            yield block
            block, total = [], 0
        block.append((name, words))
        total += len(words)
    yield block


def match_benchmark(spark: SparkSession, docs: DataFrame, items: DataFrame, text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", window: int = 10,
                    max_words: int = 1_000_000, into: str = "benchmark") -> DataFrame:
    """Add the struct column ``into``: n_words, hits (word index and character span), items.

    Executors hold the automaton of one block of at most ``max_words`` item
    words.  A larger benchmark takes several passes; each pass stores its
    result in the checkpoint folder before the next block is read, and the hits
    of all blocks are joined per text.  Items without an id count under the
    name "null"; texts keep their rows, repeated ones included.
    """
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), utf8(item_text))
    into = free_name(docs.columns, into)
    passes = 0
    for block in item_blocks(named, max_words):
        if passes:
            path = new_folder(spark, "benchmark-pass")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        automaton = spark.sparkContext.broadcast(PhraseAutomaton(block, window))
        found = per_value(lambda t, a=automaton: a.value.matches(t), MATCHES)(utf8(text))
        if passes:
            newest = free_name(docs.columns, "newest")
            old, new = F.col(into), F.col(newest)
            docs = docs.withColumn(newest, found).withColumn(into, F.struct(
                old["n_words"].alias("n_words"),
                F.array_sort(F.array_union(old["hits"], new["hits"])).alias("hits"),
                F.array_sort(F.array_union(old["items"], new["items"])).alias("items"))).drop(newest)
        else:
            docs = docs.withColumn(into, found)
        passes += 1
    return docs


def long_runs(hits: list[dict], min_words: int) -> list[dict]:
    """The hits that stand in a row of ``min_words`` or more."""
    runs: list[list[dict]] = []
    for hit in hits:
        if runs and hit["word"] == runs[-1][-1]["word"] + 1:
            runs[-1].append(hit)
        else:
            runs.append([hit])
    return [hit for run in runs if len(run) >= min_words for hit in run]


def cut_spans(text: str, hits: list[dict]) -> str:
    """``text`` without its hit words and what lies between neighbouring ones."""
    kept, at, last = [], 0, None
    for hit in hits:
        if last is None or hit["word"] != last + 1:
            kept.append(text[at:hit["first"]])
        at, last = hit["last"], hit["word"]
    return "".join(kept) + text[at:]


def decontaminate(spark: SparkSession, docs: DataFrame, items: DataFrame, text: str = "text",
                  min_words: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages of ``min_words`` words or more out of the texts.

    A text of which more than ``max_coverage`` of the words are hit is dropped
    whole; items of fewer than ``min_words`` words count for this, but are not
    cut out of other texts.  Texts without a hit, null and empty ones included,
    stay as they are; so do all other columns.
    """
    found = match_benchmark(spark, docs, items, text, window=min_words)
    into = found.columns[-1]
    hits = F.col(into)["hits"]
    cut = per_value(lambda v: cut_spans(v["text"], long_runs(v["hits"], min_words)) if v else None, "string")
    changed = F.when(F.size(hits) > 0, F.struct(F.col(text).alias("text"), hits.alias("hits")))
    return (found.where(F.size(hits) <= F.lit(max_coverage) * F.col(into)["n_words"])
            .withColumn(text, F.when(F.size(hits) > 0, cut(changed)).otherwise(F.col(text)))
            .drop(into))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = match_benchmark(spark, docs, items).select("doc_id", "benchmark.*")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
