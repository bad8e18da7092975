"""Jobs: read the inputs, run an operator and store the result.

* :func:`attribution_job` and :func:`first_touch_job` build an attribution from
  the raw clickstream and billing export.
* :func:`metric_job` runs one campaign or channel metric over a stored
  attribution.
* :func:`period_metric` runs any metric over the attribution rows of a date
  range, read either from the CSV copy or from the date-partitioned Parquet
  table, and stores it at a path naming metric, range and format.

Each job writes once and returns the stored rows as read back, so callers
never recompute the plan that produced them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchcredit import schemas
from touchcredit.operators import attribution as attr
from touchcredit.operators import metrics
from touchcredit.operators.periods import in_period, in_period_partitioned
from touchcredit.operators.purchases import conform_purchases
from touchcredit.sources import tables

Metric = Callable[[DataFrame], DataFrame]

METRICS: dict[str, Metric] = {
    "top_campaigns": lambda df: metrics.top_campaigns(df),
    "top_campaigns_all_purchases": lambda df: metrics.top_campaigns(df, confirmed_only=False),
    "top_channels": lambda df: metrics.top_channels(df),
    "top_channels_billed": lambda df: metrics.top_channels(df, count="billed"),
}
FORMATS = ("csv", "parquet")


def metric_by_name(name: str) -> Metric:
    """The metric registered under ``name``; unknown names list the valid ones."""
    try:
        return METRICS[name]
    except KeyError:
        raise ValueError(f"unknown metric {name!r}; choose one of {sorted(METRICS)}") from None


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; choose one of {list(FORMATS)}")
    return fmt


def attribution_job(spark: SparkSession, clickstream: DataFrame, raw_purchases: DataFrame,
                    parquet_out: str, csv_out: str | None = None,
                    by_purchase: bool = False) -> DataFrame:
    """All-touches attribution from raw inputs, stored as Parquet (and CSV).

    With ``by_purchase`` the rows are stored and returned sorted by purchase id.
    The attribution is computed once: the CSV copy is written from the stored
    Parquet, not by running the joins again.
    """
    result = attr.attribute_all_touches(conform_purchases(raw_purchases), clickstream)
    tables.write_parquet(result.orderBy("purchaseId") if by_purchase else result, parquet_out)
    stored = tables.read_attribution(spark, parquet_out)
    if by_purchase:
        stored = stored.orderBy("purchaseId")
    if csv_out is not None:
        tables.write_csv(stored, csv_out)
    return stored


def first_touch_job(spark: SparkSession, clickstream: DataFrame, raw_purchases: DataFrame,
                    parquet_out: str) -> DataFrame:
    """First-touch attribution from raw inputs, stored as Parquet."""
    result = attr.attribute_first_touch(conform_purchases(raw_purchases), clickstream)
    tables.write_parquet(result, parquet_out)
    return tables.read_attribution(spark, parquet_out)


def metric_job(spark: SparkSession, attribution: DataFrame, metric: str | Metric, out: str) -> DataFrame:
    """Run a metric (by name or as a function) over a stored attribution; store it as Parquet."""
    fn = metric_by_name(metric) if isinstance(metric, str) else metric
    tables.write_parquet(fn(attribution), out)
    return spark.read.parquet(out)


def build_dated_attribution(attribution: DataFrame, path: str) -> None:
    """Store an attribution partitioned by the UTC date of its purchase."""
    tables.write_date_partitioned(tables.with_utc_date(attribution, "purchaseTime"), path)


def report_path(root: str, metric: str, start, end, fmt: str) -> str:
    """The result path of a period report: one per metric, range and format."""
    return f"{root}/{metric}/{start}_{end}/{fmt}"


def period_rows(spark: SparkSession, fmt: str, source: str, start, end) -> DataFrame:
    """Attribution rows of a period, from the CSV copy or the date-partitioned table."""
    check_format(fmt)
    if fmt == "csv":
        return in_period(tables.read_attribution_csv(spark, source), start, end)
    dated = tables.read_date_partitioned(spark, source, schemas.DATED_ATTRIBUTION)
    return in_period_partitioned(dated, start, end).select(*schemas.ATTRIBUTION.fieldNames())


def period_metric(spark: SparkSession, fmt: str, source: str, metric: str | Metric, start, end,
                  out_root: str, metric_name: str | None = None) -> DataFrame:
    """Apply ``metric`` to the attribution rows of [start, end] and store the result.

    ``source`` is a CSV attribution folder (``fmt='csv'``) or a table written by
    :func:`build_dated_attribution` (``fmt='parquet'``), whose scan then reads
    only the partitions of the period.  The result goes to
    ``out_root/<metric>/<start>_<end>/<fmt>`` and is returned as read back.
    """
    check_format(fmt)
    if isinstance(metric, str):
        fn, name = metric_by_name(metric), metric
    else:
        fn, name = metric, metric_name or getattr(metric, "__name__", "custom")
    out = report_path(out_root, name, start, end, fmt)
    tables.write_parquet(fn(period_rows(spark, fmt, source, start, end)), out)
    return spark.read.parquet(out)
