"""The report catalogue: every report as a function of (spark, data_dir).

``data_dir`` holds the three inputs as Parquet: ``clickstream.parquet``,
``purchases.parquet`` (the billing export, all text) and
``attributed_purchases.parquet`` (a stored attribution hand-off).  Reports that
store tables write them to fresh folders under the session's shared
checkpoint folder and return the stored rows as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas
from touchcredit.operators import approx, attribution as attr, audiences, channels, clickstream as cs, journeys, metrics, rollups
from touchcredit.operators import purchases as pur, sessions, user_sets
from touchcredit.operators.compare import table_diff
from touchcredit.operators.periods import attribution_in_period as _in_period
from touchcredit.plans import jobs
from touchcredit.plans.sql import top_campaigns_sql as sql_top_campaigns
from touchcredit.sources import tables
from touchcredit.workspace import new_folder

SEPTEMBER = ("2020-08-31", "2020-10-01")   # the business's "September": 32 days, bounds inclusive
SINGLES_DAY = ("2020-11-11", "2020-11-11")


# ---------------------------------------------------------------- inputs

def clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_clickstream(spark, f"{data_dir}/clickstream.parquet")


def raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw_purchases(spark, f"{data_dir}/purchases.parquet")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return pur.conform_purchases(raw_purchases(spark, data_dir))


def stored_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_attribution(spark, f"{data_dir}/attributed_purchases.parquet")


# ------------------------------------------------------- clickstream reports

def clickstream_attributes(spark, data_dir):
    return cs.clickstream_attributes(clickstream(spark, data_dir))


def purchase_refs(spark, data_dir):
    return cs.purchase_refs(clickstream(spark, data_dir))


def campaign_touches(spark, data_dir):
    return cs.campaign_touches(clickstream(spark, data_dir))


def deduplicate_clickstream(spark, data_dir):
    return cs.deduplicate_clickstream(clickstream(spark, data_dir))


def clickstream_quality_report(spark, data_dir):
    return cs.clickstream_quality_report(clickstream(spark, data_dir))


def attribute_key_inventory(spark, data_dir):
    return cs.attribute_key_inventory(clickstream(spark, data_dir))


def user_attribute_set(spark, data_dir):
    return user_sets.user_attribute_set(clickstream(spark, data_dir))


def user_attribute_set_pandas(spark, data_dir):
    return user_sets.user_attribute_set_pandas(clickstream(spark, data_dir))


def user_first_touch(spark, data_dir):
    return attr.user_first_touch(clickstream(spark, data_dir))


def sessionize_clickstream(spark, data_dir):
    return sessions.sessionize_clickstream(clickstream(spark, data_dir))


def session_summary(spark, data_dir):
    return sessions.session_summary(clickstream(spark, data_dir))


def session_length_distribution(spark, data_dir):
    return sessions.session_length_distribution(session_summary(spark, data_dir))


def shop_funnel(spark, data_dir):
    return sessions.shop_funnel(clickstream(spark, data_dir))


def campaign_audience_overlap(spark, data_dir):
    return audiences.campaign_audience_overlap(clickstream(spark, data_dir))


def buyer_segments(spark, data_dir):
    return audiences.buyer_segments(purchases(spark, data_dir), clickstream(spark, data_dir))


def conversion_paths(spark, data_dir):
    return journeys.conversion_paths(clickstream(spark, data_dir), purchases(spark, data_dir))


def channel_removal_effect(spark, data_dir):
    return journeys.channel_removal_effect(conversion_paths(spark, data_dir))


def first_touch_lag(spark, data_dir):
    return journeys.first_touch_lag(clickstream(spark, data_dir))


def split_touch_revenue(spark, data_dir):
    return journeys.split_touch_revenue(clickstream(spark, data_dir), purchases(spark, data_dir))


def channel_cohort_activity(spark, data_dir):
    return journeys.channel_cohort_activity(clickstream(spark, data_dir))


def channel_spelling_map(spark, data_dir):
    return channels.channel_spelling_map(clickstream(spark, data_dir))


def session_conversion_by_channel(spark, data_dir):
    return sessions.session_conversion_by_channel(session_summary(spark, data_dir))


def daily_channel_sessions(spark, data_dir):
    return sessions.daily_channel_sessions(session_summary(spark, data_dir))


def user_activity_profile(spark, data_dir):
    return sessions.user_activity_profile(clickstream(spark, data_dir))


def top_channels_all_sessions(spark, data_dir):
    openings = sessions.session_openings(clickstream(spark, data_dir))
    counts = (openings.groupBy("campaignId", "channelId")
              .agg(F.count_distinct("sessionId").alias("sessionNum")))
    return metrics.keep_group_max(counts)


def approx_distinct_users_per_campaign(spark, data_dir):
    return approx.approx_distinct_users_per_campaign(cs.campaign_touches(clickstream(spark, data_dir)))


def clickstream_to_dated_parquet(spark, data_dir):
    out = new_folder(spark, "clickstream_by_date")
    tables.write_date_partitioned(cs.with_event_date(clickstream(spark, data_dir)), out, "eventDate")
    return tables.read_date_partitioned(
        spark, out, schemas.with_field(schemas.CLICKSTREAM, "eventDate", T.DateType()))


# --------------------------------------------------------- billing reports

def conform_purchases(spark, data_dir):
    return purchases(spark, data_dir)


def invalid_purchase_rows(spark, data_dir):
    out = new_folder(spark, "invalid_purchase_rows")
    tables.write_parquet(pur.invalid_purchase_rows(raw_purchases(spark, data_dir)), out)
    return spark.read.parquet(out)


def conflicting_purchase_records(spark, data_dir):
    return pur.conflicting_purchase_records(raw_purchases(spark, data_dir))


def distinct_purchases(spark, data_dir):
    return pur.distinct_purchases(raw_purchases(spark, data_dir))


def purchases_to_dated_parquet(spark, data_dir):
    out = new_folder(spark, "purchases_by_date")
    dated = tables.with_utc_date(purchases(spark, data_dir), "purchaseTime", "purchaseDate")
    tables.write_date_partitioned(dated, out, "purchaseDate")
    return tables.read_date_partitioned(spark, out, schemas.with_field(schemas.PURCHASES, "purchaseDate", T.DateType()))


# ------------------------------------------------ attribution from raw inputs

def matched_purchases(spark, data_dir):
    return attr.matched_purchases(purchases(spark, data_dir), clickstream(spark, data_dir))


def attribution_job(spark, data_dir):
    out = new_folder(spark, "attribution")
    return jobs.attribution_job(spark, clickstream(spark, data_dir), raw_purchases(spark, data_dir),
                                f"{out}/parquet", f"{out}/csv")


def first_touch_job(spark, data_dir):
    out = new_folder(spark, "first_touch")
    return jobs.first_touch_job(spark, clickstream(spark, data_dir), raw_purchases(spark, data_dir), out)


def session_attribution(spark, data_dir):
    return attr.attribute_by_session(purchases(spark, data_dir), clickstream(spark, data_dir))


def unattributed_purchases(spark, data_dir):
    return attr.unattributed_purchases(purchases(spark, data_dir), clickstream(spark, data_dir))


def orphan_purchase_refs(spark, data_dir):
    return attr.orphan_purchase_refs(raw_purchases(spark, data_dir), clickstream(spark, data_dir))


def purchase_touch_fanout(spark, data_dir):
    return rollups.all_touches_fanout(purchases(spark, data_dir), clickstream(spark, data_dir))


def raw_top_campaigns(spark, data_dir):
    return rollups.all_touches_top_campaigns(purchases(spark, data_dir), clickstream(spark, data_dir))


def all_touches_revenue_by_user(spark, data_dir):
    return rollups.all_touches_revenue_by_user(purchases(spark, data_dir), clickstream(spark, data_dir))


def raw_top_channels(spark, data_dir):
    return rollups.all_touches_top_channels(purchases(spark, data_dir), clickstream(spark, data_dir))


def raw_period_top_campaigns(spark, data_dir):
    return rollups.all_touches_top_campaigns(purchases(spark, data_dir), clickstream(spark, data_dir),
                                             start=SEPTEMBER[0], end=SEPTEMBER[1])


def first_touch_top_campaigns(spark, data_dir):
    credited = attr.attribute_first_touch(purchases(spark, data_dir), clickstream(spark, data_dir))
    return metrics.top_campaigns(credited)


def session_top_campaigns(spark, data_dir):
    return metrics.top_campaigns(session_attribution(spark, data_dir))


def session_top_channels(spark, data_dir):
    return metrics.top_channels(session_attribution(spark, data_dir), count="sessions")


def confirmation_propensity(spark, data_dir):
    """Confirmation probability of new purchases, learnt from past ones."""
    from touchcredit.operators.propensity import confirmation_propensity as fit_and_score
    return fit_and_score(purchases(spark, data_dir), clickstream(spark, data_dir))


def attribution_model_comparison(spark, data_dir):
    p, c = purchases(spark, data_dir), clickstream(spark, data_dir)
    all_touch = rollups.all_touches_campaign_revenue(p, c).select(
        "campaignId", F.col("billingSum").alias("allTouches"))
    first = metrics.campaign_revenue(attr.attribute_first_touch(p, c)).select(
        "campaignId", F.col("billingSum").alias("firstTouch"))
    session = metrics.campaign_revenue(attr.attribute_by_session(p, c)).select(
        "campaignId", F.col("billingSum").alias("session"))
    return (all_touch.join(first, "campaignId", "full").join(session, "campaignId", "full")
            .select("campaignId", "allTouches", "firstTouch", "session"))


# ------------------------------------------- reports on the stored attribution

def _metric_job(spark, data_dir, metric, order=None):
    out = new_folder(spark, metric)
    stored = jobs.metric_job(spark, stored_attribution(spark, data_dir), metric, out)
    return stored.orderBy(*order) if order else stored


def top_campaigns_job(spark, data_dir):
    return _metric_job(spark, data_dir, "top_campaigns", [F.col("billingSum").desc_nulls_last()])


def top_campaigns_all_purchases_job(spark, data_dir):
    return _metric_job(spark, data_dir, "top_campaigns_all_purchases",
                       [F.col("billingSum").desc_nulls_last()])


def top_channels_job(spark, data_dir):
    return _metric_job(spark, data_dir, "top_channels", [F.col("sessionNum")])


def top_channels_billed_job(spark, data_dir):
    return _metric_job(spark, data_dir, "top_channels_billed")


def campaign_confirmed_revenue(spark, data_dir):
    return metrics.campaign_confirmed_revenue(stored_attribution(spark, data_dir))


def campaign_revenue_ranking(spark, data_dir):
    return metrics.campaign_revenue_ranking(stored_attribution(spark, data_dir))


def campaign_channel_row_counts(spark, data_dir):
    return metrics.channel_counts(stored_attribution(spark, data_dir), "rows")


def campaign_channel_billed_counts(spark, data_dir):
    return metrics.channel_counts(stored_attribution(spark, data_dir), "billed")


def unbeaten_channels(spark, data_dir):
    """Per campaign, the channels that no other channel of it beats in attribution rows."""
    return metrics.unbeaten_channels(metrics.channel_counts(stored_attribution(spark, data_dir)))


def distinct_attribution_rows(spark, data_dir):
    return stored_attribution(spark, data_dir).distinct()


def confirmed_attribution_rows(spark, data_dir):
    return metrics.confirmed_rows(stored_attribution(spark, data_dir))


def daily_campaign_revenue(spark, data_dir):
    return metrics.daily_campaign_revenue(stored_attribution(spark, data_dir)).select(
        "date", "campaignId", "billingSum", "rowsCount", "purchases")


def daily_top_campaigns(spark, data_dir):
    return metrics.daily_top_campaigns(stored_attribution(spark, data_dir))


def daily_top_channels(spark, data_dir):
    return metrics.daily_top_channels(stored_attribution(spark, data_dir))


def campaign_channel_revenue(spark, data_dir):
    return metrics.campaign_channel_revenue(stored_attribution(spark, data_dir))


def channel_revenue_share(spark, data_dir):
    return metrics.channel_revenue_share(stored_attribution(spark, data_dir))


def approx_unique_sessions_per_channel(spark, data_dir):
    return approx.approx_unique_sessions_per_channel(stored_attribution(spark, data_dir))


def campaign_cost_quantiles(spark, data_dir):
    return approx.campaign_cost_quantiles(stored_attribution(spark, data_dir))


def top_campaigns_sql(spark, data_dir):
    return sql_top_campaigns(spark, stored_attribution(spark, data_dir))


# ------------------------------------------------------------ stored tables

def partition_attribution_by_date(spark, data_dir):
    out = new_folder(spark, "attribution_by_date")
    jobs.build_dated_attribution(stored_attribution(spark, data_dir), out)
    return tables.read_date_partitioned(spark, out, schemas.DATED_ATTRIBUTION)


def attribution_csv_round_trip(spark, data_dir):
    out = new_folder(spark, "attribution_csv")
    tables.write_csv(stored_attribution(spark, data_dir), out)
    return tables.read_attribution_csv(spark, out)


def attribution_in_period(spark, data_dir):
    return _in_period(stored_attribution(spark, data_dir), *SEPTEMBER)


def _period_report(spark, data_dir, metric, period, fmt, order=None):
    work = new_folder(spark, f"period_{metric}")
    source = f"{work}/source"
    if fmt == "parquet":
        jobs.build_dated_attribution(stored_attribution(spark, data_dir), source)
    else:
        tables.write_csv(stored_attribution(spark, data_dir), source)
    out = jobs.period_metric(spark, fmt, source, metric, period[0], period[1], f"{work}/reports")
    return out.orderBy(*order) if order else out


def _by_revenue():
    return [F.col("billingSum").desc_nulls_last()]


def period_top_campaigns_september(spark, data_dir):
    return _period_report(spark, data_dir, "top_campaigns", SEPTEMBER, "parquet", _by_revenue())


def period_top_campaigns_nov11(spark, data_dir):
    return _period_report(spark, data_dir, "top_campaigns", SINGLES_DAY, "parquet", _by_revenue())


def period_top_channels_september(spark, data_dir):
    return _period_report(spark, data_dir, "top_channels", SEPTEMBER, "parquet")


def period_top_channels_nov11(spark, data_dir):
    return _period_report(spark, data_dir, "top_channels", SINGLES_DAY, "parquet")


def period_top_campaigns_csv(spark, data_dir):
    return _period_report(spark, data_dir, "top_campaigns", SEPTEMBER, "csv", _by_revenue())


def period_top_channels_csv(spark, data_dir):
    return _period_report(spark, data_dir, "top_channels", SINGLES_DAY, "csv")


def period_metric(spark, data_dir):
    """A caller-supplied metric (revenue, rows and purchases per campaign and
    channel) over September, from the date-partitioned table."""
    work = new_folder(spark, "period_metric")
    jobs.build_dated_attribution(stored_attribution(spark, data_dir), f"{work}/source")
    return jobs.period_metric(spark, "parquet", f"{work}/source", metrics.campaign_channel_revenue,
                              SEPTEMBER[0], SEPTEMBER[1], f"{work}/reports",
                              metric_name="campaign_channel_revenue")


def reconcile_csv_parquet_report(spark, data_dir):
    csv = period_top_campaigns_csv(spark, data_dir)
    parquet = period_top_campaigns_september(spark, data_dir)
    return table_diff(csv.select("campaignId", "billingSum", "rank"),
                      parquet.select("campaignId", "billingSum", "rank"),
                      "csv_only", "parquet_only")
