"""Parsing the billing export's text fields, and UTC calendar dates.

The export holds every field as text.  Values that do not match the declared
format become null rather than failing the job (Spark 4 is ANSI by default, so
plain casts would throw).  Every function here is independent of the session
time zone: times are read and dated in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', optionally followed by a fraction of 1 to 6 digits.
PURCHASE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss[.ffffff]' text as a UTC instant; anything else is null."""
    t = _col(text)
    return F.when(
        t.rlike(PURCHASE_TIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")),
    )


def parse_cost(text: Column | str) -> Column:
    """The decimal number a text states, as a double; other text is null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_flag(text: Column | str) -> Column:
    """'true' / 'false' in any letter case as a boolean; anything else is null."""
    t = F.lower(_col(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: _dt.date | str) -> Column:
    """A timestamp literal for 00:00 UTC of ``day`` (a date or 'yyyy-MM-dd')."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    epoch_days = (day - _dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(epoch_days * _MICROS_PER_DAY))


def as_date(day: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day
