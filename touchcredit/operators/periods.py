"""Selecting attribution rows by the UTC date of their purchase.

Both bounds are inclusive and a period with equal bounds is one day.  Rows
with a null purchase time are never selected.  The period applies to the
purchase only: touches outside it still count.

* On a plain table the filter is a half-open UTC timestamp range,
  ``[start 00:00, end + 1 day 00:00)``, which Parquet scans apply as pushed
  filters (row groups outside the range are skipped).
* On a date-partitioned table the filter is on the partition column, so only
  the folders of the period's dates are listed and read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.parsing import as_date, utc_date, utc_day_start


def _bounds(start, end) -> tuple[dt.date, dt.date]:
    a, b = as_date(start), as_date(end)
    if b < a:
        raise ValueError(f"period end {b} is before its start {a}")
    return a, b


def in_period(attribution: DataFrame, start, end, ts_col: str = "purchaseTime") -> DataFrame:
    """Rows whose ``ts_col`` falls on a UTC date from ``start`` to ``end``, inclusive."""
    a, b = _bounds(start, end)
    ts = F.col(ts_col)
    return attribution.where((ts >= utc_day_start(a)) & (ts < utc_day_start(b + dt.timedelta(days=1))))


def attribution_in_period(attribution: DataFrame, start, end) -> DataFrame:
    """:func:`in_period` plus the ``date`` column (UTC date of the purchase)."""
    return in_period(attribution, start, end).withColumn("date", utc_date("purchaseTime"))


def in_period_partitioned(dated: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Rows of a date-partitioned table whose partition date lies in the period."""
    a, b = _bounds(start, end)
    return dated.where(F.col(date_col).between(F.lit(a), F.lit(b)))
