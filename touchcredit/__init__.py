"""touchcredit: marketing attribution on Spark DataFrames.

From an app clickstream and a billing export, touchcredit credits purchases to
campaigns and channels, ranks campaigns by confirmed revenue, finds each
campaign's most popular channel and reports those metrics for any date range,
over CSV or date-partitioned Parquet.  Every operator is a function from
DataFrames to a DataFrame; the caller owns the session and the paths.
"""

__version__ = "0.1.0"
