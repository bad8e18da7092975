"""Sharding by weighted rendezvous hashing.

Every shard draws a number for a record from the hash of the record's key and
the shard's own number, scaled by the shard's weight; the highest draw gets the
record.  No shard's draws depend on the other shards, so a further shard only
takes records into itself, a removed one only gives its own away, and a changed
weight moves records only to or from that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, utf8
from touchcredit.llm.tables import stored


def choose_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (int, from 0) of a record; shard i gets a share of ``weights[i]`` of all keys, none at weight 0."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be zero or more, and one of them more")
    def draw(shard: int, weight: float) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.log(even)).alias("draw"), F.lit(shard).alias("shard"))
    return F.array_max(F.array(*[draw(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def record_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What names a record: its id as text, or for records without an id their text's hash."""
    return F.coalesce(F.col(doc_id).cast("string"), F.concat(F.lit("text:"), F.xxhash64(text).cast("string")))


def assign_shards(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (int) and ``slot`` (long), its place in the shard, from 0 without gaps.

    The id and the weights alone decide the shard, so rows that repeat an id stay
    together; rows without an id go by their text.

    Rows are written once, each file sorted by shard and hash.  A row's slot is
    its place in its file's stretch of the shard plus the lengths of that shard's
    stretches in earlier files, so no task ever gathers a shard or an id.
    """
    shard, slot = free_name(docs.columns, "shard"), free_name(docs.columns, "slot")
    key = record_key(doc_id, text)
    chosen = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         choose_shard(key, weights).alias("shard"), F.xxhash64(key).alias("hash"))
    placed = (stored(chosen.sortWithinPartitions("shard", "hash").drop("hash"), "shards")
              .select("row", "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (placed.groupBy("shard", "file").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                 .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    return placed.join(stretches, ["shard", "file"]).select(
        "row.*", F.col("shard").alias(shard), (F.col("before") + F.col("at") - F.col("first")).alias(slot))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its shard of eight and place in it, and the shard it would have among nine."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(utf8("text"), F.lit(b""))).alias("text_crc32"))
    return assign_shards(docs, [1] * 8, text="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        choose_shard(record_key(text="text_crc32"), [1] * 9).alias("grown_shard"))
