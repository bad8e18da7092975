"""The SQL form of top campaigns leaves no view behind unless asked to register one."""

import os

from touchcredit.operators import metrics
from touchcredit.plans import reports
from touchcredit.plans.sql import top_campaigns_sql
from tests.frames import multiset_diff, spark_rows


def test_sql_top_campaigns_views(spark, data_root):
    stored = reports.stored_attribution(spark, os.path.join(data_root, "sf0.001"))
    before = {t.name for t in spark.catalog.listTables()}
    anonymous = top_campaigns_sql(spark, stored)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert multiset_diff(spark_rows(anonymous), spark_rows(metrics.top_campaigns(stored))) == ""
    named = top_campaigns_sql(spark, stored, view="attribution_view")
    assert "attribution_view" in {t.name for t in spark.catalog.listTables()}
    assert multiset_diff(spark_rows(named), spark_rows(anonymous)) == ""
    spark.catalog.dropTempView("attribution_view")
