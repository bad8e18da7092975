"""Removal of passages that occurred before, anywhere in the corpus.

A byte goes if a string of ``length`` bytes around it also starts earlier: in a
document of smaller id, or earlier in the same document.

Such strings are found by threshold-bounded interval expansion on a
Burrows-Wheeler transform.  The interval of the empty string, all suffixes, is
extended backwards one character at a time, breadth first; the ends of new
intervals are where neighbouring suffixes share 0, 1, 2, ... characters.  After
``length`` steps the suffixes not yet parted start with equal strings.

No machine could transform the whole corpus, so strings are first brought
together.  The smallest hash among a string's ``SEED``-byte substrings is its
key: equal strings have equal keys, and neighbouring strings mostly share one,
so texts fall into pieces of one key each.  Equal pieces are told by their
hashes, and all but the first go whole; each block of texts sends only its first.
Different pieces of one key may overlap in part; their bytes are gathered by key
and transformed together.  A line that very many documents have in different
surroundings gives one key more such bytes than a task should hold.  The pieces
of such a key are cut into single strings, which are told by their hashes too,
so they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import per_value, utf8
from touchcredit.llm.tables import stored

SEED = 36
BASE = 0x9E3779B97F4A7C15
#: Bits of a hash that give way to the position when the smallest is sought.
PLACE = np.uint64((1 << 28) - 1)
NO_ID = np.iinfo(np.int64).max
#: Bytes that one key may bring to a transform; about 150 times as much memory is used.
CROWD = 1 << 21
REPEATED, COMPARED, CROWDED = 1, 2, 3

PACKED = "ids binary, sizes binary, texts binary"
LISTED = "array<struct<part: int, keys: binary, contents: binary, ids: binary, widths: binary>>"
MARKED = "part int, block bigint, marks binary"
GATHERED = "array<struct<part: int, ids: binary, starts: binary, widths: binary, texts: binary, hashes: binary, hash_ids: binary, hash_starts: binary>>"
FOUND = "block bigint, windows binary"
CLEANED = "array<struct<doc_id: bigint, n_bytes: bigint, kept: binary, spans: array<struct<first: int, last: int>>>>"


def pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text) as compressed blocks of about ``block_bytes`` bytes."""
    ids: list[int] = []
    texts: list[bytes] = []

    def block() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts], np.int64)
        row = np.array(ids, np.int64).tobytes(), sizes.tobytes(), zstandard.compress(b"".join(texts), 3)
        ids.clear()
        texts.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in row], ["ids", "sizes", "texts"])

    size = 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            ids.append(doc_id.as_py() if doc_id.is_valid else NO_ID)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= block_bytes:
                yield block()
                size = 0
    if ids:
        yield block()


def spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes with all bits mixed."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


class Pieces:
    """A block's texts cut into runs of windows (strings of ``length`` bytes) with one key, in key order.

    Piece i covers the windows that start at ``start[i]`` up to ``end[i]``.  Of
    equal pieces only the first is listed; ``repeats`` has the bounds of the others.
    """

    def __init__(self, packed: dict, length: int):
        self.ids = np.frombuffer(packed["ids"], np.int64)
        self.sizes = np.frombuffer(packed["sizes"], np.int64)
        self.text = zstandard.decompress(packed["texts"]) if self.sizes.sum() else b""
        n, width = len(self.text), length - SEED + 1
        self.length = length
        self.first = np.cumsum(self.sizes) - self.sizes
        long = np.nonzero(self.sizes >= length)[0]
        if not len(long):
            self.start = self.end = self.doc = np.zeros(0, np.int64)
            self.key = self.content = np.zeros(0, np.uint64)
            self.width = np.zeros(0, np.uint8)
            self.repeats = self.start, self.end
            return
        data = np.frombuffer(self.text, np.uint8).astype(np.uint64) + np.uint64(1)
        powers, undo = (np.cumprod(np.append(np.ones(1, np.uint64), np.full(n, x)))
                        for x in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[:n])])
        del data, powers
        hashes = spread((sums[SEED:] - sums[:-SEED]) * undo[:n - SEED + 1])
        low = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        step = 1
        while 2 * step <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if step < width:
            low = np.minimum(low[:len(low) - width + step], low[width - step:])
        place = (low & PLACE).astype(np.int64)
        keys = spread(hashes[place])  # the smallest hashes are small numbers; mixed, they fill all parts alike
        edge = np.zeros(len(keys) + 1, np.int8)  # 1 where a text's windows begin, -1 where they end
        edge[self.first[long]] += 1
        edge[self.first[long] + self.sizes[long] - length + 1] -= 1
        inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
        cut = np.append(True, keys[1:] != keys[:-1]) | (edge[:-1] != 0)
        starts = np.nonzero(cut & inside)[0]
        stops = np.append(np.nonzero(cut | ~inside)[0], len(keys))
        ends = stops[np.searchsorted(stops, starts, side="right")]
        self.sums, self.undo = sums, undo
        docs = self.ids[long][np.searchsorted(self.first[long], starts, side="right") - 1]
        contents = self.hashes(starts, ends + length - 1) + (ends - starts).astype(np.uint64)
        order = np.lexsort((starts, docs, contents, keys[starts]))
        new = np.append(True, (np.diff(keys[starts][order]) != 0) | (np.diff(contents[order]) != 0))
        self.repeats = starts[order[~new]], ends[order[~new]]
        order = order[new]
        self.start, self.end, self.doc = starts[order], ends[order], docs[order]
        self.key, self.content = keys[self.start], contents[order]
        # The number of windows as a power of two; 64 more where the text repeats itself within the piece.
        self.width = np.frexp(self.end - self.start)[1].astype(np.uint8)
        self.width += np.uint8(64) * (place[self.start] != place[self.end - 1])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``starts`` up to ``ends``."""
        return spread((self.sums[ends] - self.sums[starts]) * self.undo[starts])

    def single_windows(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document and start of each different window in crowded pieces, by hash; then the repeats' starts."""
        crowded = marks == CROWDED
        if not crowded.any():
            return self.key[:0], self.doc[:0], self.start[:0], self.start[:0]
        widths = (self.end - self.start)[crowded]
        starts = np.repeat(self.start[crowded] - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        docs, hashes = np.repeat(self.doc[crowded], widths), self.hashes(starts, starts + self.length)
        order = np.lexsort((starts, docs, hashes))
        new = np.append(True, np.diff(hashes[order]) != 0)
        first = order[new]
        return hashes[first], docs[first], starts[first], starts[order[~new]]


def by_part(keys: np.ndarray, parts: int) -> list[tuple[int, int]]:
    """For each of ``parts`` ranges of hashes, its first place in sorted ``keys`` and the place after its last."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return list(zip(cuts, cuts[1:], strict=False))


def short(hashes: np.ndarray) -> bytes:
    """The low six bytes of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unshort(values: list[bytes]) -> np.ndarray:
    """Hashes of six bytes as numbers."""
    raw = np.frombuffer(b"".join(values), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (0, 2))).view(np.uint64)[:, 0]


def list_pieces(packed: dict, length: int, parts: int) -> list[tuple]:
    """A block's pieces by part, as hashes."""
    p = Pieces(packed, length)
    return [(part, short(p.key[a:b]), short(p.content[a:b]), p.doc[a:b].tobytes(), p.width[a:b].tobytes())
            for part, (a, b) in enumerate(by_part(p.key, parts)) if a < b]


def mark_pieces(key: tuple, table: pa.Table, length: int, crowd: int) -> pa.Table:
    """Marks for one part's pieces: repeated, to be compared, to be compared but crowded, or 0."""
    table = table.sort_by("block")
    column = lambda name: [x.as_py() for x in table[name]]
    keys, contents = unshort(column("keys")), unshort(column("contents"))
    docs = np.frombuffer(b"".join(column("ids")), np.int64)
    widths = np.frombuffer(b"".join(column("widths")), np.uint8)
    order = np.lexsort((docs, contents, keys))  # stable: equal documents stay in the order of their pieces
    new_key = np.append(True, np.diff(keys[order]) != 0)
    new_piece = new_key | np.append(True, np.diff(contents[order]) != 0)
    family = np.cumsum(new_key) - 1
    several = np.bincount(family, new_piece)[family] > 1
    size = np.bincount(family, new_piece * (np.exp2(widths[order] % 64) + length))[family]
    marks = np.empty(len(keys), np.uint8)
    marks[order] = np.select([~new_piece, ~several & (widths[order] < 64), size > crowd],
                             [REPEATED, 0, CROWDED], COMPARED)
    ends = np.cumsum([len(x) // 6 for x in column("keys")])[:-1]
    return pa.table({"part": table["part"].cast(pa.int32()), "block": table["block"],
                     "marks": pa.array([m.tobytes() for m in np.split(marks, ends)], pa.binary())})


def all_marks(lists: list[dict]) -> np.ndarray:
    """A block's marks in the order of its pieces."""
    ordered = sorted(lists or [], key=lambda x: x["part"])
    return np.frombuffer(b"".join(x["marks"] for x in ordered), np.uint8)


def gather_pieces(value: dict, length: int, parts: int) -> list[tuple]:
    """What must be compared of a block, by part: pieces, each ending in a zero byte, and hashes of single windows."""
    p, marks, rows = Pieces(value, length), all_marks(value["lists"]), []
    hashes, docs, starts, _ = p.single_windows(marks)
    for part, ((a, b), (c, d)) in enumerate(zip(by_part(p.key, parts), by_part(hashes, parts), strict=True)):
        chosen = a + np.nonzero(marks[a:b] == COMPARED)[0]
        if len(chosen) or c < d:
            text = b"".join(p.text[s:e + length - 1] + b"\0" for s, e in
                            zip(p.start[chosen].tolist(), p.end[chosen].tolist(), strict=True))
            rows.append((part, p.doc[chosen].tobytes(), p.start[chosen].tobytes(),
                         (p.end - p.start)[chosen].tobytes(), zstandard.compress(text, 3) if text else b"",
                         hashes[c:d].tobytes(), docs[c:d].tobytes(), starts[c:d].tobytes()))
    return rows


def sort_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes in the order of at least their first ``length`` bytes, by doubling."""
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(head, kind="stable")
    new = np.append(True, head[order][1:] != head[order][:-1])
    done = 8
    rank = np.zeros(n + 1, np.int64)  # 1 + the first row with the same beginning; 0 past the end
    while True:
        first = np.nonzero(new)[0]
        rank[order] = np.repeat(first + 1, np.diff(np.append(first, n)))
        tied = np.nonzero(~new | ~np.append(new[1:], True))[0]
        if done >= length or not len(tied):
            return order
        rows = order[tied]
        after = rank[np.minimum(rows + done, n)]
        code = rank[rows] * (n + 1) + after
        sort = np.argsort(code, kind="stable")
        order[tied] = rows[sort]
        new[tied] = np.append(True, np.diff(code[sort]) != 0)
        done *= 2


def equal_beginnings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, class of each): suffixes of one class start with the same ``length`` bytes."""
    n = len(text)
    suffixes = sort_suffixes(text, length)
    before = text[suffixes - 1]                      # the Burrows-Wheeler transform
    row_of = np.argsort(before, kind="stable")       # row reached -> row it is reached from
    reach = np.empty(n, np.int64)
    reach[row_of] = np.arange(n)                     # row -> row of the suffix one character longer
    same = np.diff(before[row_of].astype(np.int16)) == 0
    following, preceding = np.full(n, n), np.full(n, -1)
    following[row_of[:-1][same]] = row_of[1:][same]  # the next row with the same character before it
    preceding[row_of[1:][same]] = row_of[:-1][same]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        last = rows[following[rows] >= np.repeat(high, sizes)]
        head = rows[preceding[rows] < np.repeat(low, sizes)]
        low, high = np.sort(reach[head]), np.sort(reach[last]) + 1
        fresh = ~parted[high]
        low, high = low[fresh], high[fresh]
        parted[high] = True
        if not len(low):
            break
    return suffixes, np.cumsum(parted[:n]) - 1


def not_first(classes: np.ndarray, ids: np.ndarray, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(block, start) of every window that is not the first of its class, as two rows."""
    order = np.lexsort((starts, blocks, ids, classes))
    later = order[1:][np.diff(classes[order]) == 0]
    return np.stack([blocks[later], starts[later]])


def compare_pieces(key: tuple, table: pa.Table, length: int) -> pa.Table:
    """For each block, the starts of windows in one part that an earlier window equals."""
    column = lambda name: [x.as_py() for x in table[name]]
    numbers = lambda name, kind=np.int64: np.frombuffer(b"".join(column(name)), kind)
    blocks_of = lambda name: np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in column(name)])
    found = [not_first(numbers("hashes", np.uint64), numbers("hash_ids"), blocks_of("hashes"), numbers("hash_starts"))]
    ids, starts, widths, blocks = numbers("ids"), numbers("starts"), numbers("widths"), blocks_of("ids")
    if len(ids):
        text = np.frombuffer(b"".join(zstandard.decompress(x) for x in column("texts") if x), np.uint8)
        begins = np.cumsum(widths + length) - widths - length
        suffixes, classes = equal_beginnings(text, length)
        piece = np.searchsorted(begins, suffixes, side="right") - 1
        offset = suffixes - begins[piece]
        chosen = (offset < widths[piece]) & (np.bincount(classes)[classes] > 1)
        piece, offset, classes = piece[chosen], offset[chosen], classes[chosen]
        found.append(not_first(classes, ids[piece], blocks[piece], starts[piece] + offset))
    block, start = np.concatenate(found, axis=1)
    names = np.unique(block)
    return pa.table({"block": pa.array(names, pa.int64()),
                     "windows": pa.array([start[block == b].tobytes() for b in names], pa.binary())})


def clean_block(value: dict, length: int) -> list[tuple]:
    """Each text of a block without its repeated bytes, and where they were."""
    p, marks = Pieces(value, length), all_marks(value["lists"])
    edge = np.zeros(len(p.text) + 1, np.int64)
    gone = marks == REPEATED
    windows = np.concatenate([p.single_windows(marks)[3], np.frombuffer(b"".join(value["windows"] or []), np.int64)])
    for first, last in (p.repeats, (p.start[gone], p.end[gone]), (windows, windows + 1)):
        np.add.at(edge, first, 1)
        np.add.at(edge, last + length - 1, -1)
    repeated = np.cumsum(edge[:-1]) > 0
    rows = []
    for doc, at, size in zip(p.ids.tolist(), p.first.tolist(), p.sizes.tolist(), strict=True):
        turns = np.nonzero(np.diff(np.concatenate([[False], repeated[at:at + size], [False]])))[0].tolist()
        spans = list(zip(turns[::2], turns[1::2], strict=True))
        bounds = [0, *turns, size]
        kept = b"".join(p.text[at + a:at + b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
        rows.append((None if doc == NO_ID else doc, size, kept, spans))
    return rows


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text",
                   block_bytes: int = 1 << 20, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, kept, spans): every text's UTF-8 bytes without repeats of ``length`` bytes or more.

    ``spans`` lists the removed runs by first byte and byte after the last.
    Null texts count as empty.  Null ids come last; rows that repeat an id are
    taken in the order in which they are stored.  ``crowd`` bounds the bytes of one
    key that are transformed together; the result does not depend on it.
    """
    if length <= SEED:
        raise ValueError(f"length must be over {SEED}")
    rows = docs.select(F.col(doc_id).cast("bigint"), utf8(text))
    packed = stored(rows.mapInArrow(lambda b: pack(b, block_bytes), PACKED)
                    .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    parts = max(1, packed.count())
    content = [F.col(c) for c in ("ids", "sizes", "texts")]
    lists = packed.select("block", F.inline(per_value(lambda v: list_pieces(v, length, parts), LISTED)(F.struct(*content))))
    marks = stored(lists.groupBy("part").applyInArrow(lambda k, t: mark_pieces(k, t, length, crowd), MARKED), "piece-marks")
    marked = marks.groupBy("block").agg(F.collect_list(F.struct("part", "marks")).alias("lists"))
    blocks = packed.join(marked, "block", "left")
    gathered = blocks.select("block", F.inline(per_value(lambda v: gather_pieces(v, length, parts), GATHERED)(
        F.struct(*content, "lists"))))
    found = gathered.groupBy("part").applyInArrow(lambda k, t: compare_pieces(k, t, length), FOUND)
    windows = found.groupBy("block").agg(F.collect_list("windows").alias("windows"))
    return blocks.join(windows, "block", "left").select(F.inline(per_value(lambda v: clean_block(v, length), CLEANED)(
        F.struct(*content, "lists", "windows"))))


def repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, repeated bytes and runs removed, and a digest of what is left."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
