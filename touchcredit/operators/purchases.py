"""Operators over the billing export: typing, quarantine, conflicts, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.parsing import parse_cost, parse_flag, parse_utc_time


def conform_purchases(raw: DataFrame) -> DataFrame:
    """Typed purchase records: one row per export row, unreadable values as null.

    ``purchaseTime`` is 'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit
    fraction, read as UTC; ``billingCost`` is a decimal number as double;
    ``isConfirmed`` is 'true'/'false' in any letter case.
    """
    return raw.select(
        F.col("purchaseId"),
        parse_utc_time("purchaseTime").alias("purchaseTime"),
        parse_cost("billingCost").alias("billingCost"),
        parse_flag("isConfirmed").alias("isConfirmed"),
    )


def invalid_purchase_rows(raw: DataFrame) -> DataFrame:
    """Export rows with an unreadable time, cost or flag, kept as text with the reasons."""
    flagged = raw.select(
        "purchaseId", "purchaseTime", "billingCost", "isConfirmed",
        parse_utc_time("purchaseTime").isNull().alias("badTime"),
        parse_cost("billingCost").isNull().alias("badCost"),
        parse_flag("isConfirmed").isNull().alias("badFlag"),
    )
    return flagged.where(F.col("badTime") | F.col("badCost") | F.col("badFlag"))


def conflicting_purchase_records(raw: DataFrame) -> DataFrame:
    """Purchase ids given with more than one differing typed record.

    Two records are the same version when their typed time, cost and flag are
    equal (null equal to null), so '481.8' and '481.80' do not differ.  The
    versions are counted in two aggregation steps, each partially combined
    before its shuffle, so a purchase id with many rows never gathers them in
    one place.
    """
    typed = conform_purchases(raw)
    versions = (typed.groupBy("purchaseId", "purchaseTime", "billingCost", "isConfirmed")
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("purchaseId")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("long").alias("records"))
            .where(F.col("versions") >= 2))


def distinct_purchases(raw: DataFrame) -> DataFrame:
    """One row per distinct export row, comparing the four raw texts exactly."""
    return raw.select("purchaseId", "purchaseTime", "billingCost", "isConfirmed").distinct()
