"""Skew handling and bucketing give the same rows as the plain computations."""

import os

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.attributes import is_touch, with_attribute_ids
from touchcredit.operators import attribution as attr
from touchcredit.operators import metrics, rollups, sessions, user_sets
from touchcredit.operators.clickstream import restore_copies
from touchcredit.operators.purchases import conform_purchases
from touchcredit.operators.skew import fan_out_join, heavy_keys
from touchcredit.plans import reports
from touchcredit.streaming import jobs
from tests.frames import multiset_diff, spark_rows
from tests.rows import attrs, clickstream, raw_purchases


def _inputs(spark, data_root):
    d = os.path.join(data_root, "odd")
    return reports.purchases(spark, d), reports.clickstream(spark, d)


def test_split_fanout_join_equals_plain_join(spark, data_root):
    purchases, clicks = _inputs(spark, data_root)
    split = attr.attribute_all_touches(purchases, clicks, pairs_per_part=3)
    matched = attr.matched_purchases(purchases, clicks)
    touches = (with_attribute_ids(clicks.select("userId", "attributes")).where(is_touch())
               .select("userId", "campaignId", "channelId"))
    plain = matched.join(touches, "userId").select(
        *attr.PURCHASE_COLUMNS, F.col("userId").alias("sessionId"), "campaignId", "channelId")
    assert multiset_diff(spark_rows(split), spark_rows(plain)) == ""


def test_key_with_few_rows_but_many_pairs_is_split(spark):
    left = spark.createDataFrame([("k", str(i)) for i in range(40)] + [("j", "x"), (None, "y")], "key string, id string")
    right = spark.createDataFrame([("k", i) for i in range(40)] + [("k", 1), ("j", 3), (None, 4)], "key string, v int")
    one = lambda df: df.withColumn("copies", F.lit(1))
    assert [tuple(r) for r in heavy_keys(one(left), one(right), "key", 100).collect()] == [("k", 4, 5)]
    out = fan_out_join(left, right, "key", 100)
    assert out.columns == ["key", "id", "v"]
    assert multiset_diff(spark_rows(out), spark_rows(left.join(right, "key"))) == ""


@pytest.mark.parametrize("touches, references", [(3, 100_000), (100_000, 2), (400, 500)])
def test_equal_rows_of_one_key_are_split(spark, touches, references):
    left = spark.range(touches).select(F.lit("u").alias("userId"), F.lit("1").alias("campaignId"))
    right = spark.range(references).select(F.lit("u").alias("userId"), F.lit("p").alias("purchaseId"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        out = fan_out_join(left, right, "userId", 10_000)
        by_task = [r["count"] for r in out.groupBy(*out.columns, F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(by_task) == touches * references
    assert len(by_task) > 4 and max(by_task) < 0.6 * sum(by_task)


def test_campaign_revenue_beyond_a_single_amount_ranks(spark):
    touch, buy = '{"campaign_id": "1", "channel_id": "c"}', '{"purchase_id": "p"}'
    clicks = spark.createDataFrame([("u", f"t{i}", touch) for i in range(30)] + [("u", "b", buy)],
                                   "userId string, eventId string, attributes string")
    purchases = spark.createDataFrame([("p", 4e11, True)], "purchaseId string, billingCost double, isConfirmed boolean")
    clicks = clicks.withColumn("eventTime", F.lit(None).cast("timestamp"))
    purchases = purchases.withColumn("purchaseTime", F.lit(None).cast("timestamp"))
    assert rollups.all_touches_top_campaigns(purchases, clicks).first()["billingSum"] == 1.2e13


def test_batch_that_runs_again_replaces_its_rows(spark, data_root, tmp_dir):
    _, clicks = _inputs(spark, data_root)
    log, out = f"{tmp_dir}/log", f"{tmp_dir}/out"
    for batch_id in (0, 0):
        jobs._recompute_buckets(spark, log, out, clicks, batch_id, lambda history: history)
    assert spark.read.parquet(out).where("live").count() == clicks.count()


def test_rollups_equal_metrics_over_materialised_attribution(spark, data_root):
    purchases, clicks = _inputs(spark, data_root)
    rows = attr.attribute_all_touches(purchases, clicks)
    assert multiset_diff(spark_rows(rollups.all_touches_top_campaigns(purchases, clicks)),
                         spark_rows(metrics.top_campaigns(rows))) == ""
    assert multiset_diff(spark_rows(rollups.all_touches_top_channels(purchases, clicks)),
                         spark_rows(metrics.top_channels(rows))) == ""
    assert multiset_diff(spark_rows(rollups.all_touches_fanout(purchases, clicks)),
                         spark_rows(attr.purchase_touch_fanout(rows))) == ""


def test_session_buckets_do_not_change_sessions(spark, data_root):
    _, clicks = _inputs(spark, data_root)
    minute = sessions.sessionize_clickstream(clicks, bucket_seconds=60)
    week = sessions.sessionize_clickstream(clicks, bucket_seconds=7 * 86400)
    assert multiset_diff(spark_rows(minute), spark_rows(week)) == ""


def test_crowded_hours_are_cut_into_slices(spark, data_root):
    _, clicks = _inputs(spark, data_root)
    whole = sessions.sessionize_clickstream(clicks, bucket_seconds=30 * 86400)
    columns = ["userId", "eventId", "eventTime", "eventType"]
    cut = sessions.assign_sessions(clicks, columns, bucket_seconds=30 * 86400, slice_rows=20)
    assert multiset_diff(spark_rows(restore_copies(cut).select(*whole.columns)), spark_rows(whole)) == ""
    slices = sessions._with_slices(clicks.where("eventTime is not null"), 30 * 86400, 20).groupBy("userId", "__bucket", "__slice").count()
    assert slices.agg(F.max("count")).first()[0] <= 40 < clicks.groupBy("userId").count().agg(F.max("count")).first()[0]


def test_sessionizing_shuffles_all_events_once(spark, tmp_dir):
    _clicks(spark).write.parquet(f"{tmp_dir}/clicks")
    sessionized = sessions.sessionize_clickstream(spark.read.parquet(f"{tmp_dir}/clicks"))
    plan = sessionized._jdf.queryExecution().executedPlan().toString()
    # The other two shuffles carry a row for each user and hour.
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("slice_rows", [100_000, 2])
def test_copies_and_events_without_time_or_type_keep_their_rows(spark, slice_rows):
    """Made-up events; all but one come twice."""
    once = [("u", "early", "search_product", "2020-09-01 09:00", None), ("u", "open", "app_open", "2020-09-01 10:00", None),
            ("u", "untimed open", "app_open", None, None), ("u", "untimed close", "app_close", None, None),
            ("u", "untyped", None, "2020-09-01 10:30", None), ("u", "close", "app_close", "2020-09-01 11:10", None),
            ("u", "late", "search_product", "2020-09-01 11:20", None), (None, "no user", "app_open", "2020-09-01 10:00", None)]
    clicks = clickstream(spark, once * 2 + [("v", "untimed open", "app_open", None, None)])
    found = sessions.assign_sessions(clicks, ["userId", "eventId", "eventTime", "eventType"], slice_rows=slice_rows)
    inside = {"open": "open", "untyped": "open", "close": "open", "no user": "no user"}
    assert sorted((r.userId or "", r.eventId, r.copies, r.sessionId or "") for r in found.collect()) == sorted(
        [(user or "", event, 2, inside.get(event, "")) for user, event, *_ in once] + [("v", "untimed open", 1, "")])


def test_pandas_attribute_sets_equal_builtin(spark, data_root):
    _, clicks = _inputs(spark, data_root)
    assert multiset_diff(spark_rows(user_sets.user_attribute_set_pandas(clicks)),
                         spark_rows(user_sets.user_attribute_set(clicks))) == ""


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    purchases, clicks = _inputs(spark, data_root)
    shuffled = clicks.repartition(7, F.rand(3))
    for fn in (attr.attribute_first_touch, attr.attribute_by_session):
        assert multiset_diff(spark_rows(fn(purchases, shuffled)), spark_rows(fn(purchases, clicks))) == ""


def _clicks(spark):
    """Sixty made-up users who come by a campaign and buy."""
    return clickstream(spark, [row for i in range(60) for row in (
        (f"u{i}", f"open{i}", "app_open", "2020-09-01 10:00", attrs(1, "a")),
        (f"u{i}", f"buy{i}", "purchase", "2020-09-01 10:05", attrs(purchase=f"p{i}")))])


def test_attribute_sets_are_merged_without_a_python_call_per_user(spark):
    plan = user_sets.user_attribute_set_pandas(_clicks(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 2 and "AggregatePython" not in plan


@pytest.fixture()
def landed(spark, tmp_dir):
    """A stream of the users' events, read by several tasks."""
    clicks = _clicks(spark)
    clicks.repartition(6).write.parquet(f"{tmp_dir}/landing")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield jobs.read_landing(spark, f"{tmp_dir}/landing", clicks.schema, files_per_batch=None)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _files_by_bucket(folder):
    found = [sum(f.endswith(".parquet") for f in files) for _, _, files in os.walk(folder)]
    return {n for n in found if n}


def test_streamed_sessions_leave_one_file_per_bucket(spark, landed, tmp_dir):
    jobs.stream_sessions(landed, f"{tmp_dir}/log", f"{tmp_dir}/table", f"{tmp_dir}/state").awaitTermination()
    assert _files_by_bucket(f"{tmp_dir}/log") == {1} == _files_by_bucket(f"{tmp_dir}/table")
    assert jobs.read_result(spark, f"{tmp_dir}/table").where("sessionId IS NOT NULL").count() == 120


def test_streamed_session_credits_leave_one_file_per_bucket(spark, landed, tmp_dir):
    purchases = conform_purchases(raw_purchases(spark, [(f"p{i}", "2020-09-01 10:05:00", "5.0", "true") for i in range(60)]))
    jobs.stream_session_attribution(landed, purchases, f"{tmp_dir}/log", f"{tmp_dir}/table", f"{tmp_dir}/state").awaitTermination()
    assert _files_by_bucket(f"{tmp_dir}/log") == {1} == _files_by_bucket(f"{tmp_dir}/table")
    assert jobs.read_result(spark, f"{tmp_dir}/table").count() == 60


def test_touched_buckets_are_known_without_reading_rows(spark, tmp_dir):
    spark.range(6).selectExpr("id", "id % 3 * 100 AS userBucket").write.partitionBy("userBucket").parquet(f"{tmp_dir}/rows")
    spark.range(0).selectExpr("id", "id AS userBucket").write.partitionBy("userBucket").parquet(f"{tmp_dir}/none")
    spark.sparkContext.setJobGroup(tmp_dir, "finding buckets")
    found = jobs._buckets_of(spark, f"{tmp_dir}/rows"), jobs._buckets_of(spark, f"{tmp_dir}/none")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == ([0, 100, 200], []) and not list(started)


@pytest.mark.parametrize(("kinds", "logged", "credited"), [
    (["app_open", "search_product", "gift", "app_close"], {"app_open", "gift", "app_close"}, [("p", "app_open")]),
    (["search_product"], set(), [])])
def test_log_of_session_credits_leaves_out_events_that_decide_none(spark, tmp_dir, kinds, logged, credited):
    """Made-up events, one a minute; the gift refers to a purchase by a key written with an escape."""
    text = {"app_open": attrs(1, "a"), "search_product": '{"product": "x"}', "gift": '{"purchase\\u005fid": "p"}'}
    clicks = clickstream(spark, [("u", kind, kind, f"2020-09-01 10:0{i}", text.get(kind)) for i, kind in enumerate(kinds)])
    clicks.write.parquet(f"{tmp_dir}/landing")
    purchases = conform_purchases(raw_purchases(spark, [("p", "2020-09-01 10:05:00", "5.0", "true")]))
    jobs.stream_session_attribution(jobs.read_landing(spark, f"{tmp_dir}/landing", clicks.schema), purchases,
                                    f"{tmp_dir}/log", f"{tmp_dir}/table", f"{tmp_dir}/state").awaitTermination()
    log = spark.read.schema("eventId string").parquet(f"{tmp_dir}/log")
    assert {r.eventId for r in log.collect()} == logged
    assert [(r.purchaseId, r.sessionId) for r in jobs.read_result(spark, f"{tmp_dir}/table").collect()] == credited
