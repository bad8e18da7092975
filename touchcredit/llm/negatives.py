"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Vectors are scaled to whole numbers, so scores are exact and ties are real.
Their products are taken as fast float32 matrix products: the numbers are
replaced by their remainders under several small primes, small enough for
float32 to add up exactly, and the Chinese remainder theorem gives the signed
score back from the remainders.

Anchors are a stated set of rows.  They and all rows are dealt into a grid of
bounded tiles, each scored by one task; a tile passes on only the best rows of
each anchor, and the best of all tiles are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.tables import stored

EXACT_FLOAT32 = 1 << 24
LARGEST_SQUARE = 1 << 56
SLICE_TERMS = 1024
TILE_ROWS = 32768
TILE_ANCHORS = 16384
LEAST_TILE_ROWS = 2048
CELLS = 1 << 21
LOWEST = np.iinfo(np.int64).min


def choose_primes(terms: int, largest: int) -> list[int]:
    """Primes whose product tells all whole numbers from ``-largest`` to ``largest`` apart.

    ``terms`` products of remainders of at most half a prime add up to less
    than float32 holds exactly.
    """
    chosen, product = [], 1
    candidate = 2 * isqrt(EXACT_FLOAT32 // max(terms, 1)) + 1
    while product <= 2 * largest:
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            chosen.append(candidate)
            product *= candidate
        candidate -= 1
    return chosen


def balanced(numbers: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between minus and plus half of ``prime``."""
    rest = np.mod(numbers, prime)
    return rest - prime * (rest > prime // 2)


def exact_scores(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products of the rows of two int64 matrices, as (first row, scores) for some rows of ``left`` at a time.

    Rows must have squared lengths of at most ``LARGEST_SQUARE``.
    """
    width = left.shape[1]
    longest = [int((m * m).sum(1).max(initial=0)) for m in (left, right)]
    primes = choose_primes(min(width, SLICE_TERMS), isqrt(longest[0] * longest[1]) + 1)
    parts = [slice(at, at + SLICE_TERMS) for at in range(0, width, SLICE_TERMS)]
    rests = [[balanced(m, p).astype(np.float32) for p in primes] for m in (left, right)]
    step = max(1, CELLS // max(1, len(right)))
    for at in range(0, len(left), step):
        scores, scale = np.zeros((len(left[at:at + step]), len(right)), np.int64), 1
        for prime, a, b in zip(primes, *rests, strict=True):
            rest = sum((np.rint(a[at:at + step, part] @ b[:, part].T).astype(np.int64) for part in parts),
                       np.zeros_like(scores))
            scores += scale * balanced((rest - scores) % prime * pow(scale, -1, prime), prime)
            scale *= prime
        yield at, scores


def best_columns(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``n`` highest allowed scores of each row; of equal scores the first columns count."""
    masked = np.where(allowed, scores, LOWEST)
    if n < scores.shape[1]:
        allowed = allowed & (masked >= np.partition(masked, -n, axis=1)[:, -n, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[first], column[first]


def whole_numbers(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Vectors as rows of floor(scale * x), with zeros after short ones."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width), np.int64)
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < lengths[:, None]] = np.floor(scale * flat.astype(np.float64))
    return rows


def _scored_tiles(anchors: pa.Table, rows: pa.Table, scale: float) -> Iterator[tuple[slice, np.ndarray, pa.Table]]:
    """(anchors, their scores, the scored rows by id) of a tile, for some anchors at a time."""
    if not anchors.num_rows or not rows.num_rows:
        return
    rows = rows.sort_by("id")
    width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (anchors, rows))
    for at, scores in exact_scores(*(whole_numbers(t["vector"], scale, width) for t in (anchors, rows))):
        yield slice(at, at + len(scores)), scores, rows


def positives_of_tile(n: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function giving the ``n`` best rows of a tile with each anchor's label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for part, scores, by_id in _scored_tiles(anchors, rows, scale):
            own_id, own_key, label = (anchors[c].to_numpy()[part] for c in ("id", "anchor_key", "label"))
            ids = by_id["id"].to_numpy()
            same = (label[:, None] == by_id["label"].to_numpy()) & (own_id[:, None] != ids)
            row, column = best_columns(scores, same, n)
            found.append((own_id[row], own_key[row], ids[column], scores[row, column]))
        return _table(found, ["anchor_id", "anchor_key", "positive_id", "positive_score"])
    return run


def negatives_of_tile(n: int, scale: float, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function giving, for each positive of each anchor, the ``n`` best rows of a tile in the positive's window."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        scores_of = anchors["positive_scores"].to_pylist() if anchors.num_rows else []
        for part, scores, by_id in _scored_tiles(anchors, rows, scale):
            own_id, own_key, label = (anchors[c].to_numpy()[part] for c in ("id", "anchor_key", "label"))
            ids = by_id["id"].to_numpy()
            other = label[:, None] != by_id["label"].to_numpy()
            for place in range(max(map(len, scores_of[part]))):
                have = np.array([len(s) > place for s in scores_of[part]])
                positive = np.array([s[place] if len(s) > place else 0 for s in scores_of[part]], np.int64)[:, None]
                inside = other & have[:, None] & (100 * scores >= least * positive) & (100 * scores <= most * positive)
                row, column = best_columns(scores, inside, n)
                found.append((own_id[row], own_key[row], np.full(len(row), place), ids[column], scores[row, column]))
        return _table(found, ["anchor_id", "anchor_key", "place", "negative_id", "negative_score"])
    return run


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """Parts of several int64 columns as one table."""
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def grid(rows: int, anchors: int) -> tuple[int, int]:
    """Into how many slices the rows and into how many blocks the anchors are dealt."""
    slice_rows = min(TILE_ROWS, max(LEAST_TILE_ROWS, rows // 64))
    return max(1, -(-rows // slice_rows)), max(1, -(-anchors // TILE_ANCHORS))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: float = 256.0, row_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor's positives.

    A row's score is its inner product with the anchor, over components
    floor(scale * x); equal scores go by the smaller id.  An anchor's positives
    are the best ``positives`` rows of its label and another id.  A positive's
    negatives are the best ``negatives`` rows of other labels whose scores lie
    between ``least`` and ``most`` per cent of the positive's.

    Rows take part if they have a whole-number id, a label and a vector of
    finite numbers whose scores fit 64 bits (squared length up to 2^56 after
    scaling).  Short vectors count as followed by zeros.  Rows that repeat an id
    are rows of their own; anchors that are equal in all three columns are one.
    """
    square = F.aggregate(F.col(vector), F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, 2))
    usable = F.col(row_id).isNotNull() & F.col(label).isNotNull() & (square <= float(LARGEST_SQUARE))
    slices, blocks = grid(rows.count(), rows.where(is_anchor).count())
    chosen = [F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
              F.col(vector).alias("vector")]
    anchors = (rows.where(usable & is_anchor).select(*chosen).distinct()
               .withColumn("anchor_key", F.xxhash64("id", "label", "vector")))
    own_slice, own_block = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (slices, blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (rows.where(usable).select(*chosen, every(blocks).alias("block"))
             .withColumn("tile", F.col("block") * slices + own_slice).drop("block").groupBy("tile"))

    def best_of_tiles(asking: DataFrame, of_tile: Callable, schema: str, group: list[str], found: str, n: int) -> DataFrame:
        """The tile function's rows over the whole grid, of which each group keeps its ``n`` best."""
        asked = asking.withColumn("slice", every(slices)).withColumn("tile", own_block * slices + F.col("slice"))
        order = Window.partitionBy(*group).orderBy(F.desc(f"{found}_score"), f"{found}_id")
        return (asked.drop("slice").groupBy("tile").cogroup(dealt).applyInArrow(of_tile, schema)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n))

    owner = ["anchor_id", "anchor_key"]
    best = best_of_tiles(anchors, positives_of_tile(positives, scale),
                         "anchor_id long, anchor_key long, positive_id long, positive_score long", owner, "positive", positives)
    listed = best.groupBy(*owner).agg(F.array_sort(F.collect_list(
        F.struct("rank", "positive_id", "positive_score"))).alias("best"))
    asking = stored(anchors.join(listed, (F.col("id") == F.col("anchor_id")) & (anchors.anchor_key == listed.anchor_key))
                    .select("id", "label", "vector", anchors.anchor_key, F.col("best.positive_id").alias("positive_ids"),
                            F.col("best.positive_score").alias("positive_scores")), "anchors")
    mined = best_of_tiles(asking, negatives_of_tile(negatives, scale, least, most),
                          "anchor_id long, anchor_key long, place long, negative_id long, negative_score long",
                          [*owner, "place"], "negative", negatives)
    named = asking.select(F.col("id").alias("anchor_id"), "anchor_key", F.posexplode(
        F.arrays_zip("positive_ids", "positive_scores")).alias("place", "positive"))
    return mined.join(named, [*owner, "place"]).select(
        "anchor_id", F.col("positive.positive_ids").alias("positive_id"), "rank", "negative_id",
        F.col("positive.positive_scores").alias("positive_score"), "negative_score")
