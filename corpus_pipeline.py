"""Cleans a corpus of documents and mixes its sources, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, in the same columns; the last adds each document's place in the mixed
corpus.  Stages are stored in the session's checkpoint folder, so a lost
executor costs only its part of the stage at hand.

The benchmark's items and the toxicity labels are read from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.decontamination import decontaminate
from touchcredit.llm.mixing import mix_sources
from touchcredit.llm.secrets import redact_secrets
from touchcredit.llm.simhash import drop_near_duplicates
from touchcredit.llm.tables import stored
from touchcredit.llm.toxicity import learn_examples, with_toxicity


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is such a column, counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is under one half; null and empty texts are kept."""
    index = learn_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = with_toxicity(docs, index)
    return scored.where(F.col(scored.columns[-1])["score"] < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop texts that mostly consist of them."""
    return with_length(decontaminate(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document is kept."""
    return with_length(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its place in a corpus that interleaves the sources."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", cut_benchmarks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
