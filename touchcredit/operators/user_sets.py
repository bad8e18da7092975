"""Each user's set of campaign, channel and purchase ids.

An event contributes its campaign id and (when present) its channel id if it
has a campaign id; otherwise its purchase id if present; otherwise nothing.
Campaign, channel and purchase ids share one set, sorted by code point.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.attributes import with_attribute_ids


PARTIAL_IDS = 1_000_000
MERGED_ROWS = 1000


def _contributions(clickstream: DataFrame) -> DataFrame:
    ids = with_attribute_ids(clickstream.select("userId", "attributes"))
    ids_of_event = (F.when(F.col("campaignId").isNotNull(),
                           F.array_compact(F.array("campaignId", "channelId")))
                    .when(F.col("purchaseId").isNotNull(), F.array("purchaseId"))
                    .otherwise(F.array().cast("array<string>")))
    return ids.select("userId", ids_of_event.alias("ids"))


def user_attribute_set(clickstream: DataFrame) -> DataFrame:
    """One row per user with ``attributeSet``: distinct contributed ids, sorted, maybe empty.

    ``collect_set`` runs map-side first, so each task ships one partial set per
    user (the distinct arrays it saw), never the user's rows.
    """
    return (_contributions(clickstream).groupBy("userId")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("attributeSet")))


def _partial_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(userId, initial, ids) of a task's users: their distinct ids by first character, passed on when they grow many."""
    sets: dict[tuple[str | None, str], set[str]] = defaultdict(set)

    def rows() -> pa.RecordBatch:
        keys = list(sets)
        return pa.record_batch([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                                pa.array([list(sets[k]) for k in keys], pa.list_(pa.string()))], names=["userId", "initial", "ids"])

    size = 0
    for batch in batches:
        for user, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for i in ids or [""]:
                held = sets[user, i[:1]]
                size -= len(held)
                held.update(ids and [i])
                size += len(held)
        if size > PARTIAL_IDS:
            yield rows()
            sets.clear()
            size = 0
    yield rows()


def _merged_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each (userId, initial) with all its ids, sorted; the rows come ordered by these two."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    merged = ((*key, sorted(set(chain.from_iterable(ids for _, _, ids in same)))) for key, same in groupby(rows, lambda r: r[:2]))
    for some in batched(merged, MERGED_ROWS):
        users, initials, ids = zip(*some, strict=True)
        yield pa.record_batch([pa.array(users, pa.string()), pa.array(initials, pa.string()),
                               pa.array(ids, pa.list_(pa.string()))], names=["userId", "initial", "ids"])


def user_attribute_set_pandas(clickstream: DataFrame) -> DataFrame:
    """The same sets, gathered in Python step by step.

    Each task first gathers its own rows' ids per user.  Those partial sets are
    merged per user and first character of the ids, so that no group holds all
    ids of a large account; the merged parts, in order, make up the user's set.
    Python reads them as one sorted stream per task, not in a call for each.
    """
    kind = "userId string, initial string, ids array<string>"
    partial = _contributions(clickstream).mapInArrow(_partial_sets, kind)
    merged = (partial.repartition("userId", "initial").sortWithinPartitions("userId", "initial")
              .mapInArrow(_merged_sets, kind))
    parts = F.array_sort(F.collect_list(F.struct("initial", "ids")))
    return merged.groupBy("userId").agg(F.flatten(parts["ids"]).alias("attributeSet"))
