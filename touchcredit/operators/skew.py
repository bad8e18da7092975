"""Joins and running sums whose hot keys are split over many tasks.

One key may own any share of both sides of a join, even in rows that are all
equal.  A plain equi-join sends all rows of such a key, and all the pairs they
produce, to one task.  ``fan_out_join`` therefore joins distinct rows with their
counts and repeats each pair afterwards.  A key with more than
``pairs_per_part`` pairs is laid out as a grid: the copies of each side are
dealt over the grid's rows or columns, so that every pair of copies meets in
exactly one cell and each cell is a task's worth of output.

``running_sums`` adds up a key's timeline day by day, and carries each day's
total into the next, so that no task holds a whole timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.clickstream import restore_copies

PAIRS_PER_PART = 5_000_000


def heavy_keys(left: DataFrame, right: DataFrame, key: str, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """(key, __rows, __columns) of every key with more than ``pairs_per_part`` pairs: the size of its grid.

    ``left`` and ``right`` hold distinct rows with their ``copies``.
    """
    size = lambda df, name: df.groupBy(key).agg(F.sum("copies").cast("double").alias(name))
    left_size, right_size = F.col("__left"), F.col("__right")
    # A cell holds a copies of the left side and b of the right, a * b pairs in all.
    b = F.least(right_size, pairs_per_part / F.least(left_size, F.lit(pairs_per_part ** 0.5)))
    return (size(left, "__left").join(size(right, "__right"), key).where(left_size * right_size > pairs_per_part)
            .select(key, F.ceil(left_size * b / pairs_per_part).cast("int").alias("__rows"),
                    F.ceil(right_size / b).cast("int").alias("__columns")))


def fan_out_join(left: DataFrame, right: DataFrame, key: str, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """The rows of ``left.join(right, key)``, with equal rows counted before the join and heavy keys split.

    Both sides are read several times, so pass stored tables.
    """
    counted = lambda df: df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    left, right = counted(left), counted(right)
    heavy = heavy_keys(left, right, key, pairs_per_part)

    def dealt(df: DataFrame, own: str, other: str, copies: str) -> DataFrame:
        """The copies of each row shared out over the grid's ``own`` side, and the shares put everywhere along ``other``."""
        lanes, across = (F.coalesce(F.col(f"__{side}"), F.lit(1)) for side in (own, other))
        every = lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
        hashed: Column = F.xxhash64(*df.columns)
        return (df.join(heavy, key, "left").withColumn("__share", every(F.least("copies", lanes)))
                .withColumn(f"__{own}_at", F.pmod(hashed + F.col("__share"), lanes).cast("int"))
                .withColumn(copies, F.floor(F.col("copies") / lanes) + (F.col("__share") < F.col("copies") % lanes).cast("int"))
                .withColumn(f"__{other}_at", every(across))
                .drop("__share", "__rows", "__columns", *({"copies"} - {copies})))

    cell = ["__rows_at", "__columns_at"]
    pairs = dealt(left, "rows", "columns", "__a").join(dealt(right, "columns", "rows", "__b"), [key, *cell]).drop(*cell)
    return restore_copies(restore_copies(pairs, "__a"), "__b")


def running_sums(rows: DataFrame, key: str, time: str, values: list[str], then_by: str, backwards: bool = False) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum over the key's rows up to and including this one.

    Rows are ordered by ``time``, which must not be null, then by ``then_by``;
    ``backwards`` runs from the latest time to the earliest.
    """
    way = F.desc if backwards else F.asc
    day = [key, "__day"]
    rows = rows.withColumn("__day", F.floor(F.unix_micros(time) / F.lit(86_400_000_000)))
    within = Window.partitionBy(*day).orderBy(way(time), then_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy(way("__day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*day).agg(*[F.sum(v).alias(v) for v in values])
               .select(*day, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__{v}") for v in values]))
    sums = {v: F.sum(v).over(within) for v in values}
    return (rows.withColumns(sums).join(carried, day)
            .select(*[(F.col(c) + F.col(f"__{c}")).alias(c) if c in values else c for c in rows.columns if c != "__day"]))
