"""Streaming jobs.

* :func:`ingest_clickstream` appends new events to a date-partitioned table,
  dropping re-delivered copies however late they arrive.  Instead of keeping
  every event id in streaming state forever, each micro-batch is anti-joined
  with the table's rows of the same dates (a copy has its original's
  eventTime, hence its date), so the check reads only those partitions.
* :func:`stream_attribution` keeps all-touches attribution current with a
  stream-stream inner join on the user: a touch that arrives after the
  reference it pairs with, or before, still pairs, and each pair is emitted
  once.  Touches can pair with purchases at any distance in time, so no
  watermark bounds the join state; it holds the touch and reference rows
  (three short columns each).
* :func:`stream_campaign_revenue` and :func:`stream_top_campaigns` keep exact
  decimal running totals per campaign in the state store and rewrite the small
  result table after every micro-batch.
* :func:`stream_sessions` and :func:`stream_session_attribution` handle late
  events that split, extend or end sessions: each micro-batch is appended to
  an event log partitioned by user bucket, and the sessions (or credits) of
  the buckets it touched are recomputed from the log with the batch
  sessionizer and replace those buckets of the result.  For credits the log
  holds only session marks and purchase references, with their ids read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchcredit import schemas
from touchcredit.functions.attributes import is_purchase_reference, is_touch, with_attribute_ids
from touchcredit.functions.parsing import utc_date
from touchcredit.operators import metrics
from touchcredit.operators.attribution import ATTRIBUTION_COLUMNS, PURCHASE_COLUMNS, session_credits
from touchcredit.operators.sessions import session_marks_and_references, sessionize_clickstream

USER_BUCKETS = 256


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first; None: all new files at once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _run(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ ingest

def ingest_clickstream(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each distinct event once to ``table``, partitioned by ``eventDate``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (batch.select(*schemas.CLICKSTREAM.fieldNames()).distinct()
                 .withColumn("eventDate", utc_date("eventTime")))
        if _table_exists(spark, table):
            dates = [r.eventDate for r in fresh.select("eventDate").distinct().collect()]
            known_dates = [d for d in dates if d is not None]
            stored = spark.read.schema(schemas.with_field(schemas.CLICKSTREAM, "eventDate",
                                                          T.DateType())).parquet(table)
            in_dates = F.col("eventDate").isin(known_dates) if known_dates else F.lit(False)
            if None in dates:
                in_dates = in_dates | F.col("eventDate").isNull()
            seen = stored.where(in_dates).select("eventId")
            fresh = fresh.join(seen, "eventId", "left_anti")
        fresh.write.mode("append").partitionBy("eventDate").parquet(table)

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), once)


# ------------------------------------------------------------- attribution

def stream_attribution(stream: DataFrame, purchases: DataFrame, table: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """All-touches attribution of a clickstream stream against typed purchase records."""
    ids = with_attribute_ids(stream.select("userId", "attributes"))
    refs = (ids.where(is_purchase_reference()).select("userId", "purchaseId")
            .join(purchases.select(*PURCHASE_COLUMNS), "purchaseId"))
    touches = ids.where(is_touch()).select(F.col("userId").alias("touchUser"), "campaignId", "channelId")
    pairs = refs.join(touches, F.col("userId") == F.col("touchUser"))
    out = pairs.select(*PURCHASE_COLUMNS, F.col("userId").alias("sessionId"), "campaignId", "channelId")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return _run(writer, once)


# ------------------------------------------------------------ revenue

def _revenue_state(stream: DataFrame) -> DataFrame:
    return (metrics.confirmed_rows(stream).groupBy("campaignId")
            .agg(metrics.exact_sum().alias("revenueExact"), F.count(F.lit(1)).alias("rowsCount")))


def stream_campaign_revenue(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running confirmed revenue per campaign, rewritten to ``table`` after each micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("campaignId", F.col("revenueExact").cast("double").alias("billingSum"), "rowsCount")
         .write.mode("overwrite").parquet(table))

    return _run(_revenue_state(stream).writeStream.outputMode("complete").foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint), once)


def stream_top_campaigns(stream: DataFrame, table: str, checkpoint: str, k: int = 10,
                         once: bool = True) -> StreamingQuery:
    """The top ``k`` campaign ranks by confirmed revenue, rewritten after each micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = metrics.rank_campaigns(batch.withColumn("billingSum", F.col("revenueExact").cast("double")), k)
        ranked.write.mode("overwrite").parquet(table)

    return _run(_revenue_state(stream).writeStream.outputMode("complete").foreachBatch(write_batch)
                .option("checkpointLocation", checkpoint), once)


# ------------------------------------------------------------ sessions

def _user_bucket() -> F.Column:
    return F.pmod(F.xxhash64("userId"), F.lit(USER_BUCKETS)).cast("int")


def _buckets_of(spark: SparkSession, table: str) -> list[int]:
    """The user buckets that ``table`` has rows of, told by the names of its folders."""
    folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/userBucket=*")
    fs = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(found.getPath().getName().partition("=")[2]) for found in fs.globStatus(folders))


def _recompute_buckets(spark: SparkSession, log: str, out: str, events: DataFrame, batch_id: int,
                       compute) -> None:
    """Store a batch's ``events`` in the event log, then recompute the result of the buckets it touched.

    The log keeps each batch under its id, so a batch that is run again after
    a stop replaces its own rows instead of adding them twice.  Rows are brought
    together by bucket before they are written; else every task would leave a
    small file in every bucket, for each later batch to read.
    """
    rows = events.withColumn("userBucket", _user_bucket())
    added = f"{log}/batch={batch_id}"
    rows.hint("rebalance", "userBucket").write.mode("overwrite").partitionBy("userBucket").parquet(added)
    # A batch without events still replaces a bucket, so that there always is a result table.
    buckets = _buckets_of(spark, added) or [0]
    history = spark.read.schema(rows.schema).parquet(log).drop("batch").where(F.col("userBucket").isin(buckets))
    result = compute(history).withColumn("live", F.lit(True))
    # One placeholder row per touched bucket, so that a bucket whose result
    # became empty is still replaced by the dynamic overwrite.
    placeholders = (spark.createDataFrame([(b,) for b in buckets], "userBucket int")
                    .select(*[F.lit(None).cast(f.dataType).alias(f.name)
                              for f in result.schema.fields if f.name not in ("userBucket", "live")],
                            "userBucket", F.lit(False).alias("live")))
    (result.unionByName(placeholders).hint("rebalance", "userBucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("userBucket").parquet(out))


def stream_sessions(stream: DataFrame, log: str, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Every event so far with the session id the complete data gives it."""

    def compute(history: DataFrame) -> DataFrame:
        return sessionize_clickstream(history).withColumn("userBucket", _user_bucket())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(*schemas.CLICKSTREAM.fieldNames())
        _recompute_buckets(batch.sparkSession, log, table, events, batch_id, compute)

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), once)


def stream_session_attribution(stream: DataFrame, purchases: DataFrame, log: str, table: str,
                               checkpoint: str, once: bool = True) -> StreamingQuery:
    """Session attribution kept current as late events move session boundaries."""

    def compute(history: DataFrame) -> DataFrame:
        credits = session_credits(history.drop("userBucket"), keep_user=True)
        return (purchases.select(*PURCHASE_COLUMNS).join(credits, "purchaseId")
                .select(*ATTRIBUTION_COLUMNS, _user_bucket().alias("userBucket")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _recompute_buckets(batch.sparkSession, log, table, session_marks_and_references(batch), batch_id, compute)

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), once)


def read_result(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """A streaming job's result table, without its internal bucket column."""
    df = spark.read.parquet(table)
    if "live" in df.columns:
        df = df.where(F.col("live")).drop("live", "userBucket")
    return df.select(*schema.fieldNames()) if schema is not None else df
