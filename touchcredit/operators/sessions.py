"""App sessions: from an ``app_open`` through the first ``app_close``.

Per user, events with a non-null ``eventTime`` are ordered by eventTime, then
``app_open`` < other types < ``app_close``, then eventId.  Each ``app_open``
starts a session that takes the following events up to and including the
first ``app_close``, stopping just before the next ``app_open`` or at the
user's last event.  The session id is the open's ``eventId``.  Events before a
user's first open, between a close and the next open, or without a time get a
null session.  Only the exact types 'app_open' and 'app_close' mark sessions.

Scale: sessionizing is a running scan over each user's timeline.  A window
partitioned by user alone would put a hot user's whole timeline (a tenth of
the data for the demo account) into one task.  Instead the timeline is cut
into time buckets (an hour by default):

1. within each (user, bucket), a window finds the last session marker before
   every event;
2. each bucket is summarised by the state it leaves behind (inside a session
   or not), and a window over the small per-(user, bucket) summary carries that
   state into the next bucket;
3. an event's state is its in-bucket marker if any, else the carried state.

A bucket in which a user has more than ``SLICE_ROWS`` rows is cut further, into
slices between quantiles of its event times, and the state is carried from slice
to slice.  So work per task is bounded however crowded an hour is, and the carry
table has one row per active (user, bucket) or slice.  Copies of an event (same
``eventId``) are collapsed first and restored at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.attributes import is_purchase_reference, is_touch, with_attribute_ids
from touchcredit.functions.parsing import utc_date
from touchcredit.operators.clickstream import count_where, restore_copies
from touchcredit.workspace import stored

DEFAULT_BUCKET_SECONDS = 3600
SLICE_ROWS = 100_000
_CUTS = [i / 256 for i in range(1, 256)]
_OPEN, _OTHER, _CLOSE = 0, 1, 2


def _kind() -> F.Column:
    return (F.when(F.col("eventType") == "app_open", F.lit(_OPEN))
            .when(F.col("eventType") == "app_close", F.lit(_CLOSE))
            .otherwise(F.lit(_OTHER)))


def _distinct_events(clickstream: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event with ``copies``; copies of an event are identical rows.

    Grouping on every column (rather than taking ``first`` per eventId) keeps
    the aggregation buffer a single count, so Spark uses a hash aggregate.
    """
    return clickstream.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def _with_slices(df: DataFrame, bucket_seconds: int, slice_rows: int) -> DataFrame:
    """``df`` with ``__bucket`` and, if a bucket is crowded, ``__slice``, counted from 0 within each bucket.

    Rows of equal time share a slice.  Only crowded buckets have more than one.
    Rows without a time belong to no hour and are dealt out by their event's id.
    """
    bucket_micros = int(bucket_seconds) * 1_000_000
    bucket, micros = ["userId", "__bucket"], F.unix_micros("eventTime")
    df = df.withColumn("__bucket", F.coalesce(F.floor(micros / F.lit(bucket_micros)), F.xxhash64("eventId")))
    crowded = (df.where(F.col("eventTime").isNotNull()).groupBy(*bucket)
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > slice_rows))
    if crowded.isEmpty():
        # No constant slice: Spark drops constants from some of a plan's keys,
        # and then shuffles all rows again wherever the keys differ.
        return df
    cuts = stored(df.join(crowded, bucket, "left_semi").groupBy(*bucket)
                  .agg(F.percentile_approx(micros, _CUTS, 10_000).alias("__cuts")), "slices")
    passed = F.size(F.filter(F.coalesce("__cuts", F.array().cast("array<bigint>")), lambda cut: cut < micros))
    return df.join(cuts, bucket, "left").withColumn("__slice", passed).drop("__cuts")


def assign_sessions(rows: DataFrame, columns: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Distinct events of ``rows`` (copies collapsed, counted in ``copies``) with ``sessionId``.

    ``rows`` are clickstream rows holding at least userId, eventId, eventTime
    and eventType; ``columns`` are the columns kept.  Copies share userId and
    eventTime, so they land in the same slice of a bucket and are collapsed
    there without a shuffle of their own.  Events without a time go along, but
    neither mark a session nor get one.
    """
    order = ["eventTime", "__kind", "eventId"]
    # State left by a marker: inside the session it opened, or outside ('').
    has_time = F.col("eventTime").isNotNull()
    marker = (F.when(has_time & (F.col("__kind") == _OPEN), F.col("eventId"))
              .when(has_time & (F.col("__kind") == _CLOSE), F.lit("")))
    sliced = _with_slices(rows.select(*columns), bucket_seconds, slice_rows)
    part = [c for c in ("userId", "__bucket", "__slice") if c in sliced.columns]

    # Ordered by every column, copies are neighbours of equal rank; the first stands for all.
    # Rows are dealt out before columns are added, so that fewer bytes are shuffled.
    timeline = Window.partitionBy(*part).orderBy(*order, *[c for c in columns if c not in (*part, *order)])
    events = (sliced.repartition(*part)
              .withColumn("__kind", _kind())
              .withColumn("__marker", marker)
              .withColumns({
                  "copies": F.count(F.lit(1)).over(timeline.rangeBetween(Window.currentRow, Window.currentRow)),
                  "__first": F.row_number().over(timeline) == F.rank().over(timeline),
                  "__prev": F.last("__marker", ignorenulls=True).over(
                      timeline.rowsBetween(Window.unboundedPreceding, -1))})
              .where("__first"))

    # The state each slice leaves behind (null: the slice has no marker),
    # carried into the user's next slice.  Copies do not change it, so the
    # summary is taken over raw rows and combined map-side.
    carry_out = (sliced.where(has_time).select(*part, "eventId", "eventTime", "eventType")
                 .withColumn("__kind", _kind())
                 .groupBy(*part)
                 .agg(F.max_by(marker, F.when(marker.isNotNull(), F.struct(*order))).alias("__out")))
    earlier = (Window.partitionBy("userId").orderBy(*part[1:])
               .rowsBetween(Window.unboundedPreceding, -1))
    carry_in = (carry_out.withColumn("__in", F.last("__out", ignorenulls=True).over(earlier))
                .select(*part, "__in"))

    state = F.coalesce(F.col("__prev"), F.col("__in"))
    session = F.when(has_time, F.when(F.col("__kind") == _OPEN, F.col("eventId")).when(state != "", state))
    return (events.join(carry_in, part, "left")
            .withColumn("sessionId", session)
            .select(*columns, "copies", "sessionId"))


def sessionized_events(clickstream: DataFrame, with_ids: bool = False,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct events with ``sessionId`` and ``copies``; with ``with_ids`` also the attribute ids."""
    cols = ["userId", "eventId", "eventTime", "eventType"]
    if with_ids:
        # The ids are read first, so that the long attributes text is never shuffled.
        clickstream = with_attribute_ids(clickstream.select(*cols, "attributes"))
        cols = clickstream.columns
    return assign_sessions(clickstream, cols, bucket_seconds)


def sessionize_clickstream(clickstream: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every clickstream row with the ``sessionId`` of its event (copies share it)."""
    events = sessionized_events(clickstream, bucket_seconds=bucket_seconds)
    return restore_copies(events.select("userId", "eventId", "eventTime", "eventType", "sessionId", "copies"))


def session_summary(clickstream: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session: user, start, end, distinct events, closed, opening touch, purchases."""
    events = sessionized_events(clickstream, with_ids=True, bucket_seconds=bucket_seconds)
    in_session = events.where(F.col("sessionId").isNotNull())
    # Numbers per session come from a hash aggregate; the opening touch (one
    # row per session, the open event itself) needs no sessionizing: every
    # distinct timed open starts a session that bears its id.
    per_session = (in_session.groupBy("sessionId", "userId")
                   .agg(F.max("eventTime").alias("sessionEnd"),
                        F.count(F.lit(1)).alias("events"),
                        F.max(F.col("eventType") == "app_close").alias("closed"),
                        F.count_distinct("purchaseId").alias("purchaseRefs")))
    opens = clickstream.where((F.col("eventType") == "app_open") & F.col("eventTime").isNotNull())
    openers = (with_attribute_ids(opens.select("eventId", "eventTime", "attributes"))
               .select(F.col("eventId").alias("sessionId"), F.col("eventTime").alias("sessionStart"),
                       F.when(is_touch(), F.col("campaignId")).alias("campaignId"),
                       F.when(is_touch(), F.col("channelId")).alias("channelId")).distinct())
    return per_session.join(openers, "sessionId").select(
        "sessionId", "userId", "sessionStart", "sessionEnd", "events", "closed",
        "campaignId", "channelId", "purchaseRefs")


def session_conversion_by_channel(summary: DataFrame) -> DataFrame:
    """Per (campaign, channel) of touch-opened sessions: sessions, converted, conversion rate."""
    opened = summary.where(F.col("campaignId").isNotNull())
    return (opened.groupBy("campaignId", "channelId")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 count_where(F.col("purchaseRefs") >= 1).alias("converted"))
            .withColumn("conversionRate", F.col("converted") / F.col("sessions")))


def daily_channel_sessions(summary: DataFrame) -> DataFrame:
    """Touch-opened sessions per UTC start date, campaign and channel."""
    opened = summary.where(F.col("campaignId").isNotNull())
    return (opened.groupBy(utc_date("sessionStart").alias("date"), "campaignId", "channelId")
            .agg(F.count(F.lit(1)).alias("sessions")))


def session_openings(clickstream: DataFrame) -> DataFrame:
    """(sessionId, campaignId, channelId) of every session opened by a touch.

    A session exists for every distinct ``app_open`` event with a time, and
    its id is that event's id, so no ordering is needed to list them.
    """
    opens = clickstream.where(F.col("eventType") == "app_open")
    return touch_openings(with_attribute_ids(opens.select("eventId", "eventTime", "eventType", "attributes")))


def touch_openings(events: DataFrame) -> DataFrame:
    """:func:`session_openings` of events whose attribute ids are read already."""
    # Copies of an event are identical rows, so a distinct keeps one row per
    # open event with a hash aggregate.
    opens = events.where((F.col("eventType") == "app_open") & F.col("eventTime").isNotNull() & is_touch())
    return opens.select(F.col("eventId").alias("sessionId"), "campaignId", "channelId").distinct()


def session_marks_and_references(clickstream: DataFrame) -> DataFrame:
    """All timed opens, closes and purchase references, with their attribute ids instead of the text.

    These alone decide which session a reference is in: other events neither
    start nor end one.  They are told before the JSON is parsed, so a few others
    may stay; a key can be written with escapes, hence the backslash.
    """
    text = F.col("attributes")
    marks = F.col("eventType").isin("app_open", "app_close") | text.contains("purchase_id") | text.contains("\\")
    rows = clickstream.where(F.col("eventTime").isNotNull() & marks)
    return with_attribute_ids(rows.select("userId", "eventId", "eventTime", "eventType", "attributes"))


def user_activity_profile(clickstream: DataFrame) -> DataFrame:
    """Per user: distinct events, sessions, touch and reference events, first and last time.

    Every session is opened by a distinct timed ``app_open`` of its user, so
    sessions are counted from the distinct events without sessionizing.
    """
    rows = with_attribute_ids(clickstream.select("userId", "eventId", "eventTime", "eventType", "attributes"))
    events = _distinct_events(rows, rows.columns)
    opens = (F.col("eventType") == "app_open") & F.col("eventTime").isNotNull()
    return (events.groupBy("userId")
            .agg(F.count(F.lit(1)).alias("events"),
                 count_where(opens).alias("sessions"),
                 count_where(is_touch()).alias("touches"),
                 count_where(is_purchase_reference()).alias("references"),
                 F.min("eventTime").alias("firstEvent"),
                 F.max("eventTime").alias("lastEvent")))


def session_length_distribution(summary: DataFrame) -> DataFrame:
    """Per campaign and channel: touch-opened sessions and quartiles of their duration in seconds.

    The quartiles are durations that occur, within 0.01 % of the exact rank.
    """
    seconds = (F.unix_micros("sessionEnd") - F.unix_micros("sessionStart")) / F.lit(1e6)
    quartiles = F.percentile_approx(seconds, [0.25, 0.5, 0.75], 10_000)
    return (summary.where(F.col("campaignId").isNotNull()).groupBy("campaignId", "channelId")
            .agg(F.count(F.lit(1)).alias("sessions"), quartiles.alias("q"))
            .select("campaignId", "channelId", "sessions", *[F.col("q")[i].alias(f"p{25 * (i + 1)}") for i in range(3)]))


def shop_funnel(clickstream: DataFrame) -> DataFrame:
    """Per campaign and channel that opened them: sessions, and those that searched, then viewed, then bought.

    A step counts only after the one before it in the same session; other events
    may lie between.  Sessions not opened by a touch have null campaign and channel.
    """
    events = sessionized_events(clickstream, with_ids=True).where(F.col("sessionId").isNotNull())
    earlier = (Window.partitionBy("sessionId").orderBy("eventTime", _kind(), "eventId")
               .rowsBetween(Window.unboundedPreceding, -1))
    after = lambda step: F.coalesce(F.max(step).over(earlier), F.lit(False))
    steps = (events.withColumn("searched", F.coalesce(F.col("eventType") == "search_product", F.lit(False)))
             .withColumn("viewed", F.coalesce(F.col("eventType") == "view_product_details", F.lit(False)) & after("searched"))
             .withColumn("purchased", is_purchase_reference() & after("viewed"))
             .groupBy("sessionId").agg(*[F.max(step).alias(step) for step in ("searched", "viewed", "purchased")]))
    return (steps.join(session_openings(clickstream), "sessionId", "left").groupBy("campaignId", "channelId")
            .agg(F.count(F.lit(1)).alias("sessions"), *[count_where(F.col(step)).alias(step) for step in ("searched", "viewed", "purchased")]))
