"""Comparing two tables of the same columns, for example a CSV-based report
and its Parquet-based twin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_missing_from(a: DataFrame, b: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Rows of ``a`` absent from ``b`` (distinct rows, or as multisets with ``keep_duplicates``).

    Null equals null, as in SQL ``EXCEPT``.
    """
    b = b.select(*a.columns)
    return a.exceptAll(b) if keep_duplicates else a.subtract(b)


def table_diff(a: DataFrame, b: DataFrame, a_name: str = "left", b_name: str = "right") -> DataFrame:
    """Symmetric difference of distinct rows, with a ``side`` column; empty means equal."""
    b = b.select(*a.columns)
    return (rows_missing_from(a, b).withColumn("side", F.lit(a_name))
            .unionByName(rows_missing_from(b, a).withColumn("side", F.lit(b_name))))
