"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, the majority of its shingles' hash bits.  Two
fingerprints that differ in at most ``max_bits`` bits differ in at most as many
of their eight bytes, so they share at least ``8 - max_bits`` bytes at the same
positions.  The inverted index lists fingerprints under every choice of that
many byte positions and their values; each pair in a list has its shared bytes
counted, and pairs that reach the guaranteed number are verified bit by bit.

Lists longer than ``crowd``, as a huge family of near copies makes them, are
not paired.  Their fingerprints are listed anew under every value within half
the allowed distance: two fingerprints are close enough exactly if they meet
under one, and geometry bounds the length of those lists.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, per_value, utf8
from touchcredit.llm.components import connected_components
from touchcredit.llm.tables import stored

CHUNK = 1 << 16
#: Fingerprints that one task puts into the inverted index.
LISTED_TOGETHER = 20_000


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a text in UTF-8 as a signed 64-bit integer; 0 without words.

    A-Z count as a-z.  Words are parted by ASCII white space and shingles count
    as often as they occur; a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(first[at:at + CHUNK], last[at:at + CHUNK], strict=True)], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last)).view(np.int64)[0])


def link_close(values: list[int], max_bits: int, least_bytes: int) -> list[tuple[int, int]]:
    """Links that connect what chains of close fingerprints connect: (fingerprint, smallest one reached)."""
    prints = np.unique(np.array(values, np.int64))
    n = len(prints)
    near: list[np.ndarray] = []
    for at in range(0, n, 256):
        differ = prints[at:at + 256, None] ^ prints[None, :]
        rows, cols = np.nonzero((differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(2) >= least_bytes)
        close = np.bitwise_count(differ[rows, cols].view(np.uint64)) <= max_bits
        rows, cols = rows[close] + at, cols[close]
        near.append(np.stack([rows, cols])[:, rows > cols])
    a, b = np.concatenate(near, 1)
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = np.nonzero(root != np.arange(n))[0]
    return list(zip(prints[moved].tolist(), prints[root[moved]].tolist(), strict=True))


def values_around(value: int, radius: int) -> list[int]:
    """Every 64-bit value that differs from ``value`` in at most ``radius`` bits."""
    bits = [np.int64(1) << np.int64(i) if i < 63 else np.int64(-1 << 63) for i in range(64)]
    masks = [np.bitwise_xor.reduce([np.int64(0), *chosen]) for n in range(radius + 1)
             for chosen in combinations(bits, n)]
    return (np.int64(value) ^ np.array(masks, np.int64)).tolist()


def shared_bytes(prints: DataFrame, least: int) -> DataFrame:
    """(key, fingerprint, n): the inverted index under ``least`` bytes each, without the lists of one fingerprint."""
    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255).cast("bigint")) for i in range(8)]
    keys = [F.xxhash64(F.lit(i), *[byte[p] for p in chosen]) for i, chosen in enumerate(combinations(range(8), least))]
    # Each fingerprint is listed many times, so the few bytes of them are spread over enough tasks first.
    prints = prints.repartition(prints.count() // LISTED_TOGETHER + 1, "fingerprint")
    listed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Spark takes the index for as small as the fingerprints it is made from, and would broadcast it.
    return listed.hint("merge").join(shared, "key")


def link_fingerprints(prints: DataFrame, max_bits: int = 4, crowd: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` (0 to 6), from distinct ``fingerprint`` rows."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    least = 8 - max_bits
    shared = stored(shared_bytes(prints, least), "shared-bytes")
    around = per_value(lambda v: values_around(v, (max_bits + 1) // 2), "array<bigint>")
    crowded = shared.where(F.col("n") > crowd).select("fingerprint").distinct()
    lists = (shared.where(F.col("n") <= crowd).select("key", "fingerprint")
             .union(crowded.select(F.explode(around("fingerprint")).alias("key"), "fingerprint")))
    link = per_value(lambda v: link_close(v, max_bits, least), "array<struct<a: bigint, b: bigint>>")
    groups = lists.groupBy("key").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)
    return groups.select(F.inline(link("prints")))


def group_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(fingerprint, family) of every fingerprint that is close to another, over chains of close ones."""
    links = link_fingerprints(prints.select("fingerprint").distinct(), max_bits)
    return connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "family"})


def _fingerprint_families(docs: DataFrame, shingle: int, max_bits: int, text: str,
                          least: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their fingerprint but without ``text``, and (fingerprint, least) of every fingerprint.

    ``least`` is the smallest value of that column in the fingerprint's family.
    Fingerprints are about as many as texts, so their tables are joined by sorting
    and never broadcast, which would gather them in the driver.
    """
    prints = stored(docs.withColumn("fingerprint", per_value(lambda t: fingerprint(t, shingle), "bigint")(
        utf8(text))).drop(text), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(least).alias("first"))
    families = stored(firsts.join(group_fingerprints(prints, max_bits).hint("merge"), "fingerprint", "left")
                      .withColumn("family", F.coalesce("family", "fingerprint")), "families")
    names = families.groupBy("family").agg(F.min("first").alias("least"))
    return prints, families.join(names.hint("merge"), "family").select("fingerprint", "least").hint("merge")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest id in its group.

    Rows that repeat an id are documents of their own.  Null ids name no group:
    a group of such rows alone has a null component_id.  Null and empty texts
    have fingerprint 0 and form a group.
    """
    prints, named = _fingerprint_families(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                          shingle, max_bits, "text", F.col("doc_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id.

    Rows without an id come after those with one; among rows of one id, or of
    none, the text's digest decides.  All columns stay as they are.
    """
    digest = F.coalesce(F.md5(utf8(text)), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), digest.alias("digest"), F.col(text).alias("text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    prints, named = _fingerprint_families(rows, shingle, max_bits, "text", order)
    own, code, copies = (free_name(docs.columns, name) for name in ("own_id", "own_digest", "copies"))
    keep = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("digest") == F.col("least.digest"))
    noted = (prints.join(named, "fingerprint").groupBy(F.col("doc_id").alias(own), F.col("digest").alias(code))
             .agg(F.count("*").alias(copies), F.max(keep).alias("keep"))
             .where(~F.col("keep") | (F.col(copies) > 1))
             .withColumn(copies, F.when(F.col("keep"), F.col(copies)).otherwise(0)).drop("keep"))
    noted = stored(noted, "copies")
    marked = docs.join(noted, (digest == noted[code]) & docs[doc_id].eqNullSafe(noted[own]), "left").drop(own, code)
    once = marked.where(F.col(copies).isNull()).drop(copies)
    again = marked.where(F.col(copies) > 0).drop(copies).withColumn(code, digest)
    return once.union(again.dropDuplicates([doc_id, code]).drop(code))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                                        "component_id")
