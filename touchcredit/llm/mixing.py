"""Interleaving of sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks, and the mixed corpus has one slot
per block.  A source of weight w may place its i-th block (from 0) no earlier
than slot floor(i / w) and must have placed it before slot ceil((i + 1) / w).
Serving released blocks by the earliest deadline keeps every source less than
one block away from its weight, at every slot.  When a source runs out, the
others go on in a new phase, in proportion to their weights.

A corpus of any size is cut into about the same number of blocks, so one run over
all of them is short.  What was placed so far decides all that follows, so the
run only notes where it stands now and then, and tasks deal out the slots from there.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, per_value
from touchcredit.llm.tables import stored

STRETCHES = ("start bigint, slots bigint, "
             "shares array<struct<source_name: string, weight: string, first: bigint, placed: bigint>>")
PLACED = "array<struct<source_name: string, block: bigint, offset: bigint>>"


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """The weights as whole numbers in exactly the same proportions."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def deal_slots(weights: Mapping[str, int], placed: Mapping[str, int]) -> Iterator[str]:
    """The source of each further slot of a phase in which ``placed`` blocks have gone before, without end."""
    total, slot = sum(weights.values()), sum(placed.values())

    def window(source: str, block: int) -> tuple[int, int, str, int]:
        return block * total // weights[source], -(-(block + 1) * total // weights[source]), source, block

    waiting = [window(s, placed[s]) for s in weights]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    while True:
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, source, block = heapq.heappop(ready)
        yield source
        heapq.heappush(waiting, window(source, block + 1))
        slot += 1


def plan_stretches(blocks: Mapping[str, int], weights: Mapping[str, float], stretch: int) -> Iterator[tuple]:
    """Rows of ``STRETCHES`` that place every block, each of up to ``stretch`` slots of one phase.

    ``first`` is a source's number of blocks before the phase, and ``placed`` its
    number from there to the stretch.
    """
    done, start = dict.fromkeys(blocks, 0), 0
    while left := whole_weights({s: weights[s] for s, n in blocks.items() if n > done[s]}):
        first, placed = dict(done), dict.fromkeys(left, 0)
        noted, slot = dict(placed), start
        for source in deal_slots(left, placed):
            placed[source] += 1
            done[source] += 1
            slot += 1
            over = done[source] == blocks[source]
            if over or slot - start == stretch:
                yield start, slot - start, [(s, str(w), first[s], noted[s]) for s, w in left.items()]
                noted, start = dict(placed), slot
            if over:
                break


def place_blocks(stretch: dict) -> list[tuple[str, int, int]]:
    """(source, block, slot counted from the start) of a stretch's blocks."""
    shares = {share["source_name"]: share for share in stretch["shares"]}
    turn = {s: share["first"] + share["placed"] for s, share in shares.items()}
    order = deal_slots({s: int(share["weight"]) for s, share in shares.items()}, {s: share["placed"] for s, share in shares.items()})
    placed = []
    for offset, source in enumerate(itertools.islice(order, stretch["slots"])):
        placed.append((source, turn[source], offset))
        turn[source] += 1
    return placed


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                doc_id: str = "doc_id", slots: int = 100_000, stretch: int = 5000,
                bucket_docs: int = 2000) -> DataFrame:
    """Add ``mix_slot`` (long) and ``mix_place`` (int): sorted by both, the documents follow the weights.

    ``weights`` maps each source's name to its weight (null sources are named
    ""); left out, a source weighs the square root of its number of documents.
    Every document keeps its row.  A block is the corpus's number of documents by
    ``slots``, rounded up.  The number of sources is taken to be small, as weights
    are given for each; the number of documents in one is not.

    Documents are numbered within their source in the order of their ids'
    hashes.  They are counted by source and hash bucket first, so that many
    tasks share the numbering of a large source.
    """
    spark = docs.sparkSession
    columns = docs.columns
    slot, place = free_name(columns, "mix_slot"), free_name(columns, "mix_place")
    buckets = max(1, docs.count() // bucket_docs)
    order = F.xxhash64(F.col(doc_id).cast("string"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), order.alias("hash"),
                       F.col(doc_id).cast("string").alias("id"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source_name"),
                       F.pmod(order, F.lit(buckets)).alias("bucket"))
    counts = rows.groupBy("source_name", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "source-sizes")
    sizes = dict(starts.groupBy("source_name").agg(F.sum("n")).collect())
    weights = weights or {name: n ** 0.5 for name, n in sizes.items()}
    if missing := [name for name in sizes if not weights.get(name, 0) > 0]:
        raise ValueError(f"these sources have no weight: {', '.join(sorted(missing))}")
    block_docs = max(1, -(-sum(sizes.values()) // slots))
    plan = spark.createDataFrame(plan_stretches({s: -(-n // block_docs) for s, n in sizes.items()}, weights, stretch), STRETCHES)
    dealt = (plan.select("start", F.inline(per_value(place_blocks, PLACED)(F.struct("slots", "shares"))))
             .select("source_name", "block", (F.col("start") + F.col("offset")).alias("slot")))
    first = F.floor(F.col("before") / block_docs)
    spans = starts.select("source_name", "bucket", F.explode(F.sequence(
        first, F.floor((F.col("before") + F.col("n") - 1) / block_docs))).alias("block"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("block", "slot"))), lambda x: x["slot"])
    placed = stored(spans.join(dealt, ["source_name", "block"]).groupBy("source_name", "bucket")
                    .agg(in_order.alias("slots")).join(starts, ["source_name", "bucket"])
                    .select("source_name", "bucket", "before", first.alias("first"), "slots"), "slots")
    own = Window.partitionBy("source_name", "bucket").orderBy("hash", "id")
    at = F.col("before") + F.col("number") - 1
    block = F.floor(at / block_docs) - F.col("first")
    return (rows.withColumn("number", F.row_number().over(own)).join(placed, ["source_name", "bucket"])
            .select("row.*", F.get("slots", block.cast("int")).alias(slot), (at % block_docs).cast("int").alias(place)))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its slot in the mixed corpus and its place in the slot's block."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source"))
