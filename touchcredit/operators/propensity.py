"""How likely a purchase is to be confirmed by billing, from its cost, campaigns and channels.

A logistic regression (Spark ML, trained across the cluster) learns from past
purchases and scores new ones.  Each purchase is one row: its latest record,
with the campaigns and channels its buyer had touched by then.  Those are hashed into a
fixed number of features, so no list of ids is gathered and unseen ids need no
handling.  The rows are stored once, and every fit reads them from there.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.clickstream import campaign_touches, purchase_refs
from touchcredit.workspace import new_folder

REG_PARAMS = (0.01, 0.1, 1.0, 10.0)
TOUCH_FEATURES = 4096


def purchase_features(purchases: DataFrame, clickstream: DataFrame) -> DataFrame:
    """One row per purchase id, and its ``touches``: what its buyer had touched by the time of the purchase.

    A purchase with several records counts with its latest.  Where several
    users refer to it, the buyer is the one with the smallest id.  A purchase of
    no known buyer or time has no touches; one without a cost is marked as such.
    """
    latest = F.max(F.struct("purchaseTime", "billingCost", "isConfirmed")).alias("latest")
    records = (purchases.where(F.col("purchaseId").isNotNull())
               .groupBy("purchaseId").agg(latest).select("purchaseId", "latest.*"))
    buyers = purchase_refs(clickstream).groupBy("purchaseId").agg(F.min("userId").alias("userId"))
    # A user's list is bounded by the campaigns and channels that exist.
    touch = F.explode(F.array(F.concat(F.lit("campaign="), "campaignId"), F.concat(F.lit("channel="), "channelId")))
    first_touches = (campaign_touches(clickstream, keep_event=True).select("userId", "eventTime", touch.alias("touch"))
                     .groupBy("userId", "touch").agg(F.min("eventTime").alias("since"))
                     .groupBy("userId").agg(F.sort_array(F.collect_list(F.struct("touch", "since"))).alias("known")))
    earlier = F.filter("known", lambda x: x["since"] <= F.col("purchaseTime"))
    no_cost = F.when(F.col("billingCost").isNull(), F.array(F.lit("cost=unknown"))).otherwise(F.array().cast("array<string>"))
    touches = F.concat(F.coalesce(F.transform(earlier, lambda x: x["touch"]), F.array().cast("array<string>")), no_cost)
    return (records.join(buyers, "purchaseId", "left").join(first_touches, "userId", "left")
            .withColumn("touches", touches).drop("userId", "known"))


def _log_loss(scored: DataFrame) -> float:
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    return scored.agg(F.avg(-F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))).first()[0]


def _time_at(labelled: DataFrame, share: float):
    return labelled.agg(F.percentile_approx("purchaseTime", share, 10_000)).first()[0]


def confirmation_propensity(purchases: DataFrame, clickstream: DataFrame, past_share: float = 0.8,
                            reg_params: tuple[float, ...] = REG_PARAMS) -> DataFrame:
    """New purchases, and all whose flag or time is unknown, with their probability of confirmation.

    The first ``past_share`` of the purchases with a known flag, by time, are
    learnt from.  The regularisation strength is the one among ``reg_params``
    with the least log loss on the last quarter of those, after fitting the
    earlier ones.  Columns: purchaseId, purchaseTime, billingCost, isConfirmed,
    confirmProbability, predictedConfirmed.  Where the past holds only one
    outcome, or nothing, both predictions are null.
    """
    spark = purchases.sparkSession
    stored = new_folder(spark, "propensity")
    rows = (purchase_features(purchases, clickstream)
            .withColumn("label", F.col("isConfirmed").cast("double"))
            .withColumn("logCost", F.log1p(F.greatest(F.coalesce("billingCost", F.lit(0.0)), F.lit(0.0)))))
    hashed = HashingTF(inputCol="touches", outputCol="touchVec", numFeatures=TOUCH_FEATURES, binary=True)
    joined = VectorAssembler(inputCols=["logCost", "touchVec"], outputCol="features")
    joined.transform(hashed.transform(rows)).drop("touches", "touchVec", "logCost").write.parquet(stored)
    rows = spark.read.parquet(stored)

    labelled = rows.where(F.col("label").isNotNull())
    now = _time_at(labelled, past_share)
    past = labelled.where(F.col("purchaseTime") <= F.lit(now))
    new = rows.where(F.col("label").isNull() | F.col("purchaseTime").isNull() | (F.col("purchaseTime") > F.lit(now)))
    out = ["purchaseId", "purchaseTime", "billingCost", "isConfirmed"]
    if past.agg(F.count_distinct("label")).first()[0] < 2:
        return new.select(*out, F.lit(None).cast("double").alias("confirmProbability"),
                          F.lit(None).cast("boolean").alias("predictedConfirmed"))

    def fit(data: DataFrame, strength: float):
        return LogisticRegression(regParam=strength, maxIter=50).fit(data)

    turn = F.lit(_time_at(past, 0.75))
    earlier, later = past.where(F.col("purchaseTime") <= turn), past.where(F.col("purchaseTime") > turn)
    losses = {r: _log_loss(fit(earlier, r).transform(later)) for r in reg_params} if later.head(1) else {}
    best = min(losses, key=lambda r: (losses[r], -r)) if losses else max(reg_params)
    return fit(past, best).transform(new).select(
        *out, vector_to_array("probability")[1].alias("confirmProbability"),
        (F.col("prediction") == 1.0).alias("predictedConfirmed"))
