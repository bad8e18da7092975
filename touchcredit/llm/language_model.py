"""Language-model scores of texts, from runs of up to three words with backoff to shorter ones.

The model is a weighted automaton.  A state remembers the last words read: the
root none, other states a training word, or a run of words that training texts
have at least twice.  From a state, an arc leads on for each word that followed
it in training, weighted with the smoothed log probability; any other word takes
the failure arc, which costs the state's backoff weight, to the state that
remembers one word less.  The root has an arc for every word.  A text is scored
in one pass that carries the state.

With c the training counts, s a state, s' the state one word shorter, and p(w)
the add-one estimate of a word alone, p(w | s) = (1 - b(s)) c(s w) / c(s) +
b(s) p(w | s'), a proper distribution.  The backoff b(s) = (1 + c(s)) ** -g falls
as a state becomes frequent; g is set for each length so that backoff gets as
much of the corpus as runs seen once have in it, which is the share that new
text can be expected to show for the first time.

No machine holds the whole model.  Texts are packed into blocks of bounded size,
whose words are numbered once, and each block gets the automaton of the runs that
occur in it.  For that, a block lists its distinct runs by hash range; each range
is summed over all blocks, and every block gets back what the others counted.
Runs of three words are listed once those of two are counted, and only where
their first two words are a state, so text that never recurs adds nothing.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import utf8
from touchcredit.llm.tables import stored

#: The token after a text's last word; no word is empty.
END = b""
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Times that training texts must have a run of several words for it to be a state.
STATE_COUNT = 2
#: Stands for the weight of an arc that does not exist; log probabilities are never positive.
NO_ARC = 1.0

BLOCKS = "doc_ids array<bigint>, learned array<boolean>, sizes array<bigint>, tokens binary, hashes binary"
LISTED = "length int, part int, block bigint, keys binary, counts binary"
SUMMED = "length int, part int, block bigint, others binary, tokens bigint, sizes array<bigint>"
SCORED = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words parted by ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(31))) * MIX
    return keys ^ (keys >> np.uint64(29))


def number_words(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, learned, text) as rows of ``BLOCKS``, each of about ``block_bytes`` bytes of text."""
    kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    names = ["doc_ids", "learned", "sizes", "tokens", "hashes"]
    doc_ids, learned, sizes, tokens, numbers, read = [], [], [], array("i"), {}, 0

    def block() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in numbers], np.uint64)
        row = doc_ids, learned, sizes, zstandard.compress(tokens.tobytes(), 3), hashes.tobytes()
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds, strict=True)], names)

    for batch in batches:
        for doc_id, learn, text in zip(*batch.columns, strict=True):
            words = tokens_of(text.as_py())
            tokens.extend([numbers.setdefault(word, len(numbers)) for word in words])
            doc_ids.append(doc_id.as_py())
            learned.append(learn.as_py())
            sizes.append(len(words))
            read += len(text.as_py() or b"") + 1
            if read >= block_bytes:
                yield block()
                doc_ids, learned, sizes, tokens, numbers, read = [], [], [], array("i"), {}, 0
    if doc_ids:
        yield block()


class Runs:
    """The distinct runs of one length in a block, in the order of their hashes.

    ``at`` has the number of the run that ends at each token, or -1; ``counts``
    covers the block's texts to learn from, ``totals`` those of all blocks.
    """

    def __init__(self, prefix: np.ndarray, prefix_hashes: np.ndarray, tokens: np.ndarray, word_hashes: np.ndarray,
                 learn: np.ndarray):
        """``prefix`` has the number of the run before each token that the token makes longer, or -1."""
        places = np.nonzero(prefix >= 0)[0]
        names, number = np.unique(prefix[places] * len(word_hashes) + tokens[places], return_inverse=True)
        before, last = np.divmod(names, len(word_hashes))
        hashes = mixed(prefix_hashes[before] * MIX + word_hashes[last])
        order = np.argsort(hashes, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.hashes = hashes[order]
        self.at = np.full(len(tokens), -1, np.int32)
        self.at[places] = rank[number]
        self.counts = self.totals = np.bincount(self.at[places[learn[places]]], minlength=len(order))

    def lists(self, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
        """(part, keys, counts) by hash range."""
        edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        cuts = [0, *np.searchsorted(self.hashes, edges).tolist(), len(self.hashes)]
        for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                short = self.hashes[a:b].view(np.uint8).reshape(-1, 8)[:, :6]  # the range tells the rest well enough
                yield part, short.tobytes(), self.counts[a:b].astype("<u4").tobytes()


class Block:
    """A row of ``BLOCKS`` with its distinct runs of 1 to ``longest`` words.

    ``counted`` holds the block's rows of ``SUMMED``, for all lengths but perhaps
    the last; runs of two words need none.
    """

    def __init__(self, row: dict, counted: pa.Table, longest: int):
        self.doc_ids, self.learned = row["doc_ids"], row["learned"]
        self.sizes = np.array(row["sizes"], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        tokens = np.frombuffer(zstandard.decompress(row["tokens"]), np.int32).astype(np.int64)
        word_hashes = np.frombuffer(row["hashes"], np.uint64)
        learn = np.repeat(np.array(self.learned, bool), self.sizes)
        others: dict[int, list[tuple[int, bytes]]] = {}
        for length, part, counts in zip(*(counted[c].to_pylist() for c in ("length", "part", "others")), strict=True):
            others.setdefault(length, []).append((part, counts))
        prefix, hashes = np.zeros(len(tokens), np.int64), np.zeros(1, np.uint64)
        self.runs: list[Runs] = []
        for length in range(1, longest + 1):
            runs = Runs(prefix, hashes, tokens, word_hashes, learn)
            if length in others:
                runs.totals = runs.counts + np.frombuffer(
                    b"".join(zstandard.decompress(counts) for _, counts in sorted(others[length])), "<i8")
            self.runs.append(runs)
            prefix, hashes = np.full(len(tokens), -1), runs.hashes
            going_on = runs.at >= 0
            if length > 1:
                going_on[going_on] = runs.totals[runs.at[going_on]] >= STATE_COUNT
            prefix[1:] = np.where(going_on, runs.at, -1)[:-1]
            prefix[self.first] = -1


def sum_lists(key: tuple, table: pa.Table) -> pa.Table:
    """For each block's list of one part: how often the other blocks counted each key.

    The first row also has the part's total, and in ``sizes`` how many keys
    were counted 2 ** i times or more, but less than twice that.
    """
    lists = [np.frombuffer(keys.as_py(), np.uint8).reshape(-1, 6) for keys in table["keys"]]
    keys = np.zeros((sum(map(len, lists)), 8), np.uint8)
    keys[:, :6] = np.concatenate(lists)
    counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in table["counts"]]).astype(np.int64)
    _, place = np.unique(keys.view(np.uint64)[:, 0], return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)
    sizes = np.bincount(np.log2(totals[totals > 0]).astype(int), minlength=1).tolist()
    others = (totals[place] - counts).astype("<i8")
    ends = np.cumsum([len(x) for x in lists])[:-1]
    n = table.num_rows
    return pa.table({
        "length": table["length"].cast(pa.int32()), "part": table["part"].cast(pa.int32()), "block": table["block"],
        "others": pa.array([zstandard.compress(x.tobytes(), 1) for x in np.split(others, ends)], pa.binary()),
        "tokens": pa.array([int(totals.sum())] + [0] * (n - 1), pa.int64()),
        "sizes": pa.array([sizes] + [[]] * (n - 1), pa.list_(pa.int64()))})


def backoff_exponent(state_sizes: dict[int, int], single_runs: int) -> float:
    """The g at which all states' backoff adds up to the number of longer runs seen once."""
    counts = np.array([1.5 * 2 ** i if i else 1.0 for i in state_sizes])
    mass = counts * np.array(list(state_sizes.values()), float)
    low, high = 0.01, 4.0
    for _ in range(50):
        middle = (low + high) / 2
        if (mass * (1 + counts) ** -middle).sum() > single_runs:
            low = middle
        else:
            high = middle
    return low


class BackoffAutomaton:
    """The states and arcs that the texts of a block meet, by token.

    ``arcs[n]`` has the weight of each token's arc from the state that remembers
    n words, ``failures[n]`` that state's backoff weight, and ``kept`` how many
    words the state after the token remembers.
    """

    def __init__(self, runs: list[Runs], types: int, tokens: int, exponents: list[float]):
        shares = (runs[0].totals + 1) / (tokens + types + 1)
        self.arcs = [np.log10(shares)[runs[0].at]]
        self.failures = [np.zeros(len(runs[0].at))]
        self.kept = np.zeros(len(runs[0].at), np.int64)
        for n, (shorter, longer, exponent) in enumerate(zip(runs, runs[1:], exponents, strict=False), 1):
            places = np.nonzero(longer.at >= 0)[0]
            ends = np.empty(len(longer.totals), np.int64)
            ends[longer.at[places]] = places                     # a token at which each run ends
            state = shorter.at[ends - 1]
            count, backoff = shorter.totals[state], (1.0 + shorter.totals[state]) ** -exponent
            shares = (1 - backoff) * longer.totals / np.maximum(count, 1) + backoff * shares[shorter.at[ends]]
            arcs, failures = np.full(len(longer.at), NO_ARC), np.zeros(len(longer.at))
            arcs[places] = np.where(longer.totals > 0, np.log10(shares), NO_ARC)[longer.at[places]]
            failures[places] = np.log10(backoff)[longer.at[places]]
            self.arcs.append(arcs)
            self.failures.append(failures)
            there = np.nonzero(shorter.at >= 0)[0]
            self.kept[there[shorter.totals[shorter.at[there]] >= (STATE_COUNT if n > 1 else 1)]] = n

    def score(self, first: int, end: int) -> float:
        """Log10 probability of the tokens from ``first`` up to ``end``, read from the root."""
        arcs = [a[first:end].tolist() for a in self.arcs]
        failures = [f[first:end].tolist() for f in self.failures]
        total, state = 0.0, 0
        for i, kept in enumerate(self.kept[first:end].tolist()):
            while (weight := arcs[state][i]) == NO_ARC:
                total += failures[state][i]
                state -= 1
            total += weight
            state = kept
        return total


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", longest: int = 3,
                block_bytes: int = 6 << 20) -> DataFrame:
    """Score every text by a model of those for which ``learn`` holds.

    Returns doc_id (bigint), learned, n_tokens, n_known (tokens that training
    texts have), base_score (each word by itself), score, and train_tokens.
    ``longest`` is the number of words in the longest runs, 2 or more.  Null and
    empty texts are the end token alone.  Rows that repeat an id are scored and
    counted each; a null ``learn`` counts as false.
    """
    if longest < 2:
        raise ValueError("longest must be 2 or more")
    rows = docs.select(F.col(doc_id).cast("bigint"), F.coalesce(learn, F.lit(False)), utf8(text))
    blocks = stored(rows.mapInArrow(lambda b: number_words(b, block_bytes), BLOCKS)
                    .withColumn("block", F.monotonically_increasing_id()), "numbered-texts")
    parts = max(1, blocks.count())

    def per_block(counted: DataFrame, fn, schema: str) -> DataFrame:
        """``fn`` of each block's key, its row and its rows of ``counted``."""
        run = lambda key, table, own: fn(key[0].as_py(), table.to_pylist()[0], own)
        return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(run, schema)

    def list_runs(lengths: list[int]):
        def lists(name: int, row: dict, own: pa.Table) -> pa.Table:
            runs = Block(row, own, lengths[-1]).runs
            found = [(n, part, name, keys, counts) for n in lengths for part, keys, counts in runs[n - 1].lists(parts)]
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()
            return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)],
                            ["length", "part", "block", "keys", "counts"])
        return lists

    counted = docs.sparkSession.createDataFrame([], SUMMED)
    for lengths in ([1, 2], *([n] for n in range(3, longest + 1))):
        lists = per_block(counted, list_runs(lengths), LISTED)
        counted = counted.unionAll(stored(lists.groupBy("length", "part").applyInArrow(sum_lists, SUMMED), "run-counts"))
    tokens = counted.where("length = 1").agg(F.sum("tokens")).first()[0] or 0
    sizes: dict[int, dict[int, int]] = {n: {} for n in range(1, longest + 1)}
    for length, size, n in counted.select("length", F.posexplode("sizes")).groupBy("length", "pos").agg(F.sum("col")).collect():
        sizes[length][size] = n
    types = sum(sizes[1].values())
    # a run is a state from its second time on, which is where the sizes' second class begins
    states = [{i: k for i, k in sizes[n].items() if n == 1 or i > 0} for n in range(1, longest)]
    exponents = [backoff_exponent(s, sizes[n].get(0, 0)) for n, s in enumerate(states, 2)]

    def score_block(name: int, row: dict, own: pa.Table) -> pa.Table:
        block = Block(row, own, longest)
        automaton = BackoffAutomaton(block.runs, types, tokens, exponents)
        known = block.runs[0].totals[block.runs[0].at] > 0
        return pa.table({
            "doc_id": pa.array(block.doc_ids, pa.int64()), "learned": pa.array(block.learned, pa.bool_()),
            "n_tokens": pa.array(block.sizes), "n_known": pa.array(np.add.reduceat(known.astype(np.int64), block.first)),
            "base_score": pa.array(np.add.reduceat(automaton.arcs[0], block.first)),
            "score": pa.array([automaton.score(a, a + n) for a, n in zip(block.first.tolist(), block.sizes.tolist(), strict=True)],
                              pa.float64())})

    return per_block(counted, score_block, SCORED).withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under a model of six sevenths of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(docs, learn).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
