"""Token counts of texts under a byte-pair vocabulary.

A word starts as one symbol per byte.  Its symbols form a linked list, and a
heap holds the adjacent pairs that the vocabulary can merge, lowest rank first,
leftmost among equals.  The word's token count is its symbols minus the merges
made; no token ids are looked up or produced.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from touchcredit.llm.columns import free_name, per_value

#: Counts of each kind that a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class Remembered(dict):
    """Results of ``fn`` by argument, computed on first use."""

    def __init__(self, fn):
        super().__init__()
        self.fn = fn

    def __missing__(self, key):
        value = self[key] = self.fn(key)
        return value

    def total(self, keys: list) -> int:
        """The sum of the results for all keys."""
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, keys))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    table = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [table[b] for b in range(256)]


class PairMerges:
    """The merge rules of a vocabulary file whose words end in a suffix and carry no white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        names: dict[str, int] = {}
        number = lambda name: names.setdefault(name, len(names))
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        #: (left symbol, right symbol) -> (rank, merged symbol)
        self.merged = {(number(a), number(b)): (rank, number(a + b)) for rank, (a, b) in enumerate(pairs)}
        inside = byte_symbols()
        self.inside = [number(c) for c in inside]
        self.last = [number(c + self.suffix) for c in inside]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # Beyond ASCII, letters and their lower case depend on the Unicode version, so the library is asked.
        self.ascii_pieces = regex.compile(split).findall
        self.splitter = pre_tokenizers.Split(Regex(split), "removed", invert=True)
        self.normalizer = Tokenizer.from_file(path).normalizer
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.words = Remembered(self.count_word)
        # No word spans a space, so what stands between spaces can be counted apart.
        self.chunks = Remembered(lambda chunk: self.words.total(self.pieces(chunk)))

    def pieces(self, chunk: str) -> list[str]:
        """The words of a stretch without spaces."""
        return self.ascii_pieces(chunk) if chunk.isascii() else [word for word, _ in self.splitter.pre_tokenize_str(chunk)]

    def count_word(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges that apply."""
        raw = word.encode("utf-8")
        symbols = [self.inside[b] for b in raw]
        symbols[-1] = self.last[raw[-1]]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged = self.merged
        heap = [(*m, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                if (m := merged.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, new, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = new, -1
            merges += 1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if m := merged.get((new, symbols[j])):
                    heapq.heappush(heap, (*m, i, new, symbols[j]))
            if (h := before[i]) >= 0 and (m := merged.get((symbols[h], new))):
                heapq.heappush(heap, (*m, h, symbols[h], new))
        return n - merges

    def count_plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        text = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        return self.chunks.total(text.replace("\n", " ").split(" "))

    def count(self, text: str | None) -> int:
        """Tokens of a text, 0 for null; a special token's string counts as one token."""
        if not text:
            return 0
        if self.special is None or not (found := len(self.special.findall(text))):
            return self.count_plain(text)
        return found + sum(map(self.count_plain, self.special.split(text)))


@cache
def merges_of(path: str) -> PairMerges:
    """The rules of a vocabulary file, loaded once in each Python process."""
    return PairMerges(path)


def with_token_count(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the token count of ``text`` as the long column ``into``; 0 for null and empty texts.

    ``vocabulary`` is the path of a byte-pair vocabulary file (JSON), the same on every machine.
    """
    count = per_value(lambda value: merges_of(vocabulary).count(value), "bigint")
    return docs.withColumn(free_name(docs.columns, into), count(text))


def token_count_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                       limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_count(docs, vocabulary).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
