"""Declared schemas of the three inputs and of the result tables.

Column names are camelCase, as in the source systems.  Readers select columns
by name and cast to these types, so column order in the files never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICKSTREAM = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTime", T.TimestampType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

# The billing export arrives as text; conform_purchases types it.
RAW_PURCHASES = T.StructType([
    T.StructField("purchaseId", T.StringType()),
    T.StructField("purchaseTime", T.StringType()),
    T.StructField("billingCost", T.StringType()),
    T.StructField("isConfirmed", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("purchaseId", T.StringType()),
    T.StructField("purchaseTime", T.TimestampType()),
    T.StructField("billingCost", T.DoubleType()),
    T.StructField("isConfirmed", T.BooleanType()),
])

ATTRIBUTION = T.StructType(list(PURCHASES.fields) + [
    T.StructField("sessionId", T.StringType()),
    T.StructField("campaignId", T.StringType()),
    T.StructField("channelId", T.StringType()),
])



def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A new schema: ``schema`` plus one nullable column (``schema`` is left unchanged)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


DATED_ATTRIBUTION = with_field(ATTRIBUTION, "date", T.DateType())

TOP_CAMPAIGNS = T.StructType([
    T.StructField("campaignId", T.StringType()),
    T.StructField("billingSum", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

TOP_CHANNELS = T.StructType([
    T.StructField("campaignId", T.StringType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("sessionNum", T.LongType()),
])

SESSIONIZED = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTime", T.TimestampType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("sessionId", T.StringType()),
])


def _cast(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return column
    if isinstance(target, (T.TimestampType, T.TimestampNTZType)) and isinstance(
        source, (T.TimestampType, T.TimestampNTZType)
    ):
        # Leave timestamps alone: converting between the two kinds would shift
        # them by the session time zone.
        return column
    return column.try_cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in its order, cast to its types.

    Unreadable values become null (``try_cast``) instead of failing the job.
    A column missing from ``df`` is an error.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in types]
    if missing:
        raise ValueError(f"missing columns {missing}; have {sorted(types)}")
    return df.select(*[
        _cast(F.col(f.name), types[f.name], f.dataType).alias(f.name) for f in schema.fields
    ])


def empty(spark, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)
