"""Shards by rendezvous hashing: who moves, and how places are numbered."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchcredit.llm import sharding


def test_changed_shards_move_only_their_own_records(spark):
    ids = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    weights = {"even": [1, 1, 1], "grown": [1, 1, 1, 1], "shrunk": [1, 1, 0], "heavier": [1, 1, 2]}
    rows = ids.select(*[sharding.choose_shard(F.col("key"), w).alias(n) for n, w in weights.items()]).collect()
    assert all(r["grown"] in (r["even"], 3) for r in rows)
    assert all(r["shrunk"] == r["even"] for r in rows if r["even"] != 2)
    assert all(r["heavier"] in (r["even"], 2) for r in rows)
    sizes = Counter(r["heavier"] for r in rows)
    assert abs(sizes[0] / 20000 - 0.25) < 0.02 and abs(sizes[2] / 20000 - 0.5) < 0.02
    for wrong in ([0, 0], [1, -1], []):
        with pytest.raises(ValueError):
            sharding.choose_shard(F.col("key"), wrong)


def test_every_row_has_its_own_place(spark):
    rows = [(i if i % 3 else 7, f"text {i}", "own", 5) for i in range(900)] + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, at int").repartition(5)
    placed = sharding.assign_shards(docs, [1, 2, 1])
    assert placed.columns == [*docs.columns, "_shard", "slot"]
    assert placed.select(*docs.columns).exceptAll(docs).count() == 0
    found = placed.select("doc_id", "_shard", "slot").collect()
    for shard in range(3):
        places = sorted(r["slot"] for r in found if r["_shard"] == shard)
        assert places == list(range(len(places))) != []
    assert len({r["_shard"] for r in found if r["doc_id"] == 7}) == 1
    assert sharding.assign_shards(docs.limit(0), [1]).count() == 0


def test_report_of_sizes_and_shards(spark, tmp_dir):
    texts = [(1, "abc"), (2, "é"), (3, ""), (4, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = sharding.shard_report(spark, tmp_dir).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"], r["law"]) for r in rows} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key") for i, t in texts}
    assert all(0 <= r["shard"] < 8 and r["grown_shard"] in (r["shard"], 8) for r in rows)
