"""Readers and writers for the three inputs and the attribution hand-off.

* Parquet is the default format: it is columnar, splittable and lets Catalyst
  push filters and column pruning into the scan.
* CSV is supported for the raw exports and for the attribution hand-off.  Every
  CSV column is read as text and typed by name, never by position, so ids keep
  their exact text ('007' stays '007').  Times are written with six fractional
  digits and a UTC offset, so a round trip keeps every microsecond whatever the
  session time zone.
* Date-partitioned tables put one folder per UTC date.  Readers that filter on
  the partition column read only the folders of the requested dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas
from touchcredit.functions.parsing import parse_flag, parse_utc_time, utc_date

# CSV options shared by every CSV read and write.  Whitespace is significant
# (' Search Ads' is its own channel) and quotes inside values are doubled.
# Null is written as nothing and an empty string as "" (Spark's default), so
# the two stay distinct.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "",
}


# --------------------------------------------------------------------- Parquet

def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema``, select and type its columns by name."""
    df = spark.read.parquet(path)
    return schemas.conform(df, schema) if schema is not None else df


def read_clickstream(spark: SparkSession, path: str) -> DataFrame:
    """The clickstream with its declared column types."""
    return read_parquet(spark, path, schemas.CLICKSTREAM)


def read_raw_purchases(spark: SparkSession, path: str) -> DataFrame:
    """The billing export with every field as text."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in schemas.RAW_PURCHASES])


def read_attribution(spark: SparkSession, path: str) -> DataFrame:
    """A stored attribution table with its declared column types."""
    return read_parquet(spark, path, schemas.ATTRIBUTION)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output there."""
    df.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------------------- CSV

# Line breaks inside a text are written as these marks, so that every row is one
# line and the files can be read in parts.  A backslash has a mark of its own;
# it comes first on writing and last on reading.
_LINE_MARKS = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, one row a line, replacing earlier output.

    In texts, a line feed is written as ``\\n``, a carriage return as ``\\r``
    and a backslash as ``\\s``; ``read_attribution_csv`` restores them.
    """
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def marked(name: str) -> Column:
        c = F.col(name)
        for char, mark in _LINE_MARKS:
            c = F.replace(c, F.lit(char), F.lit(mark))
        return c.alias(name)

    (df.select(*[marked(c) if c in texts else F.col(c) for c in df.columns])
       .write.mode("overwrite").options(**_CSV_OPTIONS).csv(path))


# On read, Spark turns a quoted empty field into the same value as an unquoted
# one (null).  Reading quoted empties as a NUL character first and mapping it
# back to '' keeps empty strings apart from nulls.
_EMPTY_MARK = "\u0000"


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header, every column as text, named by the header.

    Null fields (written as nothing) read as null and empty strings (written
    as "") read as ''.  With ``multi_line`` quoted fields may hold line breaks,
    and each file is read by one task, as gzipped files always are.
    """
    df = (spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false")
          .option("emptyValue", _EMPTY_MARK).option("multiLine", multi_line).csv(path))
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       for c in df.columns])


def _typed_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Type text columns selected by name, parsing values written by ``write_csv``."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.try_to_timestamp(c, F.lit(CSV_TIMESTAMP_FORMAT))
        elif isinstance(f.dataType, T.DoubleType):
            c = c.try_cast("double")
        elif isinstance(f.dataType, T.BooleanType):
            c = parse_flag(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.try_to_date(c, F.lit("yyyy-MM-dd"))
        elif isinstance(f.dataType, T.StringType):
            for char, mark in reversed(_LINE_MARKS):
                c = F.replace(c, F.lit(mark), F.lit(char))
        else:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV lacks columns {missing}; header has {df.columns}")
    return df.select(*cols)


def read_attribution_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back an attribution table written by ``write_csv``, typed by column name."""
    return _typed_from_text(read_csv_text(spark, path), schemas.ATTRIBUTION)


def read_clickstream_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw clickstream export (CSV with a header, possibly gzipped).

    Times without an offset are UTC, whatever the session's time zone.
    """
    text = read_csv_text(spark, path, multi_line=True)
    return text.select(
        F.col("userId"), F.col("eventId"),
        F.coalesce(F.try_to_timestamp(F.col("eventTime"), F.lit(CSV_TIMESTAMP_FORMAT)),
                   parse_utc_time("eventTime"),
                   F.try_to_timestamp(F.col("eventTime"))).alias("eventTime"),
        F.col("eventType"), F.col("attributes"),
    )


def read_purchases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw billing export (CSV with a header), every field as text."""
    return read_csv_text(spark, path, multi_line=True).select(*[f.name for f in schemas.RAW_PURCHASES])


# ------------------------------------------------------- date-partitioned data

def with_utc_date(df: DataFrame, ts_col: str, date_col: str = "date") -> DataFrame:
    """Add ``date_col``: the UTC calendar date of ``ts_col``, null when it is null."""
    return df.withColumn(date_col, utc_date(ts_col))


def write_date_partitioned(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Write ``df`` as Parquet partitioned by ``date_col``, replacing the whole table.

    Rows are rebalanced by date before the write, so each task writes few
    dates; adaptive execution splits an unusually large date over several
    tasks instead of sending it to one.  Null dates go to Hive's default
    partition and read back as null.
    """
    (df.hint("rebalance", date_col)
       .write.mode("overwrite")
       .partitionBy(date_col)
       .parquet(path))


def read_date_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)


# ----------------------------------------------------------------------- views

def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to SQL as temporary views named by the keywords."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
