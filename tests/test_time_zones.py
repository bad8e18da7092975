"""Dates and times are UTC whatever the session time zone."""

import os

from touchcredit.plans import reports
from tests.frames import multiset_diff, spark_rows

NAMES = ("conform_purchases", "daily_campaign_revenue", "period_top_campaigns_nov11",
         "attribution_csv_round_trip", "daily_channel_sessions")


def test_reports_ignore_session_time_zone(spark, data_root):
    d = os.path.join(data_root, "odd")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: spark_rows(getattr(reports, n)(spark, d)) for n in NAMES}
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for n in NAMES:
            assert multiset_diff(spark_rows(getattr(reports, n)(spark, d)), utc[n]) == "", n
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
