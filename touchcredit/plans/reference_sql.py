r"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is one statement over views named ``clickstream``,
``purchases`` and ``attributed_purchases`` (the three inputs as stored).  The
tests run a statement in DuckDB and compare its rows with the Spark report of
the same name, so each statement is written independently of the Spark code:
plain joins, windows over whole users and ``GROUP BY``s, no skew handling.

DuckDB's JSON functions need double quotes, so single-quoted attribute text is
read after swapping the quote character; values that hold the other quote
character are not needed by any report.
"""

# Clickstream rows with the three ids read from the attributes.
_IDS = r"""
ev AS (
  SELECT userId, eventId, eventTime, eventType, attributes,
    CASE WHEN json_valid(attributes)
           THEN CASE WHEN json_type(attributes) = 'OBJECT' THEN attributes END
         WHEN json_valid(replace(attributes, '''', '"'))
           THEN CASE WHEN json_type(replace(attributes, '''', '"')) = 'OBJECT'
                     THEN replace(attributes, '''', '"') END
    END AS j
  FROM clickstream),
ids AS (
  SELECT userId, eventId, eventTime, eventType, attributes,
    json_extract_string(j, '$.campaign_id') AS campaignId,
    json_extract_string(j, '$.channel_id') AS channelId,
    json_extract_string(j, '$.purchase_id') AS purchaseId,
    (attributes IS NOT NULL AND attributes <> '' AND j IS NULL) AS unreadable
  FROM ev)"""

# Typed purchase records.
_PURCHASES = r"""
p AS (
  SELECT purchaseId,
    CASE WHEN regexp_full_match(purchaseTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(purchaseTime AS TIMESTAMP) AT TIME ZONE 'UTC' END AS purchaseTime,
    CASE WHEN regexp_full_match(billingCost, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(billingCost AS DOUBLE) END AS billingCost,
    CASE lower(isConfirmed) WHEN 'true' THEN true WHEN 'false' THEN false END AS isConfirmed
  FROM purchases)"""

# All-touches attribution rows (needs ids and p).
_ALL_TOUCHES_BODY = r"""
refs AS (SELECT userId, purchaseId FROM ids WHERE purchaseId IS NOT NULL),
touches AS (SELECT userId, campaignId, channelId FROM ids
            WHERE campaignId IS NOT NULL AND channelId IS NOT NULL),
attribution AS (
  SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed,
         r.userId AS sessionId, t.campaignId, t.channelId
  FROM p JOIN refs r ON r.purchaseId = p.purchaseId
         JOIN touches t ON t.userId = r.userId)"""
_ALL_TOUCHES = _IDS + "," + _PURCHASES + "," + _ALL_TOUCHES_BODY

# Sessions over distinct events, one user timeline at a time (needs ids).
_SESSIONS_BODY = r"""
de AS (SELECT eventId, any_value(userId) AS userId, any_value(eventTime) AS eventTime,
              any_value(eventType) AS eventType, any_value(campaignId) AS campaignId,
              any_value(channelId) AS channelId, any_value(purchaseId) AS purchaseId
       FROM ids GROUP BY eventId),
marked AS (
  SELECT *, CASE WHEN eventType = 'app_open' THEN 0 WHEN eventType = 'app_close' THEN 2 ELSE 1 END AS k
  FROM de WHERE eventTime IS NOT NULL),
scanned AS (
  SELECT *, last_value(CASE WHEN k = 0 THEN eventId WHEN k = 2 THEN '' END IGNORE NULLS) OVER (
           PARTITION BY userId ORDER BY eventTime, k, eventId
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM marked),
sess AS (
  SELECT eventId, userId, eventTime, eventType, campaignId, channelId, purchaseId,
         CASE WHEN k = 0 THEN eventId WHEN prev <> '' THEN prev END AS sessionId
  FROM scanned
  UNION ALL
  SELECT eventId, userId, eventTime, eventType, campaignId, channelId, purchaseId, NULL
  FROM de WHERE eventTime IS NULL)"""
_SESSIONS = _IDS + "," + _SESSIONS_BODY

_SESSION_SUMMARY = _SESSIONS + r""",
summary AS (
  SELECT s.sessionId, any_value(s.userId) AS userId,
         max(CASE WHEN s.eventId = s.sessionId THEN s.eventTime END) AS sessionStart,
         max(s.eventTime) AS sessionEnd, count(*) AS events,
         bool_or(s.eventType = 'app_close') AS closed,
         max(CASE WHEN s.eventId = s.sessionId AND s.campaignId IS NOT NULL AND s.channelId IS NOT NULL
                  THEN s.campaignId END) AS campaignId,
         max(CASE WHEN s.eventId = s.sessionId AND s.campaignId IS NOT NULL AND s.channelId IS NOT NULL
                  THEN s.channelId END) AS channelId,
         count(DISTINCT s.purchaseId) AS purchaseRefs
  FROM sess s WHERE s.sessionId IS NOT NULL GROUP BY s.sessionId)"""

_SESSION_ATTRIBUTION_BODY = r"""
opens AS (SELECT sessionId, campaignId, channelId FROM sess
          WHERE eventType = 'app_open' AND sessionId IS NOT NULL
            AND campaignId IS NOT NULL AND channelId IS NOT NULL),
srefs AS (SELECT sessionId, purchaseId FROM sess WHERE purchaseId IS NOT NULL AND sessionId IS NOT NULL),
session_attr AS (
  SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed, o.sessionId, o.campaignId, o.channelId
  FROM p JOIN srefs r ON r.purchaseId = p.purchaseId JOIN opens o ON o.sessionId = r.sessionId)"""
_SESSION_ATTRIBUTION = _SESSIONS + "," + _PURCHASES + "," + _SESSION_ATTRIBUTION_BODY

_FIRST_TOUCH_BODY = r"""
cand AS (SELECT * FROM ids WHERE eventTime IS NOT NULL),
ft AS (SELECT userId, arg_min(struct_pack(eventId, eventTime, campaignId, channelId), struct_pack(eventTime, eventId)) AS t
       FROM cand WHERE campaignId IS NOT NULL AND channelId IS NOT NULL GROUP BY userId),
fr AS (SELECT userId, arg_min(purchaseId, struct_pack(eventTime, eventId)) AS firstPurchaseId
       FROM cand WHERE purchaseId IS NOT NULL GROUP BY userId),
uft AS (SELECT ft.userId, t.eventId AS firstTouchEventId, t.eventTime AS firstTouchTime,
               t.campaignId, t.channelId, fr.firstPurchaseId
        FROM ft LEFT JOIN fr ON fr.userId = ft.userId),
first_attr AS (
  SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed, u.userId AS sessionId,
         u.campaignId, u.channelId
  FROM p JOIN uft u ON u.firstPurchaseId = p.purchaseId)"""
_FIRST_TOUCH = _IDS + "," + _PURCHASES + "," + _FIRST_TOUCH_BODY


def _top_campaigns(source: str, confirmed: bool = True) -> str:
    where = "WHERE isConfirmed" if confirmed else ""
    return f"""
SELECT campaignId, CAST(rev AS DOUBLE) AS billingSum, rank FROM (
  SELECT campaignId, rev, CAST(dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT campaignId, sum(CAST(billingCost AS DECIMAL(18, 6))) AS rev
        FROM {source} {where} GROUP BY campaignId))
WHERE rank <= 10"""


def _top_channels(source: str, measure: str = "count(*)") -> str:
    return f"""
SELECT campaignId, channelId, n AS sessionNum FROM (
  SELECT campaignId, channelId, n, max(n) OVER (PARTITION BY campaignId) AS m
  FROM (SELECT campaignId, channelId, {measure} AS n FROM {source} GROUP BY campaignId, channelId))
WHERE n = m"""


_SEPTEMBER = """(CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2020-08-31' AND DATE '2020-10-01')"""
_NOV11 = """(CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) = DATE '2020-11-11')"""
_DATED = """(SELECT *, CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS date FROM attributed_purchases)"""

CLICKSTREAM_ATTRIBUTES = "WITH" + _IDS + """
SELECT userId, eventId, eventTime, eventType, campaignId, channelId, purchaseId FROM ids"""

CONFORM_PURCHASES = "WITH" + _PURCHASES + " SELECT * FROM p"

PURCHASE_REFS = "WITH" + _IDS + " SELECT userId, purchaseId FROM ids WHERE purchaseId IS NOT NULL"

CAMPAIGN_TOUCHES = "WITH" + _IDS + """
SELECT userId, campaignId, channelId FROM ids WHERE campaignId IS NOT NULL AND channelId IS NOT NULL"""

MATCHED_PURCHASES = "WITH" + _ALL_TOUCHES + """
SELECT p.purchaseId, p.purchaseTime, p.billingCost, p.isConfirmed, r.userId
FROM p JOIN refs r ON r.purchaseId = p.purchaseId"""

ATTRIBUTION_JOB = "WITH" + _ALL_TOUCHES + " SELECT * FROM attribution"

FIRST_TOUCH_JOB = "WITH" + _FIRST_TOUCH + " SELECT * FROM first_attr"

USER_FIRST_TOUCH = "WITH" + _FIRST_TOUCH + " SELECT * FROM uft"

SESSIONIZE_CLICKSTREAM = "WITH" + _SESSIONS + """
SELECT c.userId, c.eventId, c.eventTime, c.eventType, s.sessionId
FROM clickstream c JOIN sess s ON s.eventId = c.eventId"""

SESSION_ATTRIBUTION = "WITH" + _SESSION_ATTRIBUTION + " SELECT * FROM session_attr"

SESSION_SUMMARY = "WITH" + _SESSION_SUMMARY + """
SELECT sessionId, userId, sessionStart, sessionEnd, events, closed, campaignId, channelId, purchaseRefs
FROM summary"""

SESSION_CONVERSION_BY_CHANNEL = "WITH" + _SESSION_SUMMARY + """
SELECT campaignId, channelId, count(*) AS sessions, count(*) FILTER (WHERE purchaseRefs >= 1) AS converted,
       count(*) FILTER (WHERE purchaseRefs >= 1) / count(*) AS conversionRate
FROM summary WHERE campaignId IS NOT NULL GROUP BY campaignId, channelId"""

DAILY_CHANNEL_SESSIONS = "WITH" + _SESSION_SUMMARY + """
SELECT CAST(sessionStart AT TIME ZONE 'UTC' AS DATE) AS date, campaignId, channelId, count(*) AS sessions
FROM summary WHERE campaignId IS NOT NULL GROUP BY ALL"""

TOP_CHANNELS_ALL_SESSIONS = "WITH" + _SESSIONS + ", opened AS (" + """
  SELECT sessionId, campaignId, channelId FROM sess
  WHERE eventType = 'app_open' AND sessionId IS NOT NULL AND campaignId IS NOT NULL AND channelId IS NOT NULL)
""" + _top_channels("opened", "count(DISTINCT sessionId)")

USER_ACTIVITY_PROFILE = "WITH" + _SESSIONS + """
SELECT userId, count(*) AS events, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE campaignId IS NOT NULL AND channelId IS NOT NULL) AS touches,
       count(*) FILTER (WHERE purchaseId IS NOT NULL) AS "references",
       min(eventTime) AS firstEvent, max(eventTime) AS lastEvent
FROM sess GROUP BY userId"""

USER_ATTRIBUTE_SET = "WITH" + _IDS + """,
contrib AS (
  SELECT userId, CASE WHEN campaignId IS NOT NULL THEN list_filter([campaignId, channelId], lambda x: x IS NOT NULL)
                      WHEN purchaseId IS NOT NULL THEN [purchaseId] ELSE [] END AS vals
  FROM ids),
flat AS (SELECT userId, unnest(CASE WHEN len(vals) = 0 THEN [NULL] ELSE vals END) AS v FROM contrib)
SELECT userId, coalesce(list_sort(list_distinct(list(v) FILTER (WHERE v IS NOT NULL))), []) AS attributeSet
FROM flat GROUP BY userId"""

CLICKSTREAM_QUALITY_REPORT = "WITH" + _IDS + """
SELECT eventType, count(*) AS rowsCount, count(DISTINCT eventId) AS events,
       count(*) FILTER (WHERE eventTime IS NULL) AS nullTime,
       count(*) FILTER (WHERE unreadable) AS unreadable,
       count(*) FILTER (WHERE campaignId IS NOT NULL AND channelId IS NOT NULL) AS touches,
       count(*) FILTER (WHERE purchaseId IS NOT NULL) AS "references"
FROM ids GROUP BY eventType"""

DEDUPLICATE_CLICKSTREAM = """
SELECT any_value(userId) AS userId, eventId, any_value(eventTime) AS eventTime,
       any_value(eventType) AS eventType, any_value(attributes) AS attributes
FROM clickstream GROUP BY eventId"""

CLICKSTREAM_TO_DATED_PARQUET = """
SELECT *, CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS eventDate FROM clickstream"""

INVALID_PURCHASE_ROWS = "WITH" + _PURCHASES + """,
flagged AS (
  SELECT r.purchaseId, r.purchaseTime, r.billingCost, r.isConfirmed,
    NOT coalesce(regexp_full_match(r.purchaseTime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                 AND try_cast(r.purchaseTime AS TIMESTAMP) IS NOT NULL, false) AS badTime,
    NOT coalesce(regexp_full_match(r.billingCost, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?'), false) AS badCost,
    coalesce(lower(r.isConfirmed) NOT IN ('true', 'false'), true) AS badFlag
  FROM purchases r)
SELECT * FROM flagged WHERE badTime OR badCost OR badFlag"""

CONFLICTING_PURCHASE_RECORDS = "WITH" + _PURCHASES + """
SELECT purchaseId, count(DISTINCT (purchaseTime, billingCost, isConfirmed)) AS versions, count(*) AS records
FROM p GROUP BY purchaseId HAVING count(DISTINCT (purchaseTime, billingCost, isConfirmed)) >= 2"""

DISTINCT_PURCHASES = "SELECT DISTINCT purchaseId, purchaseTime, billingCost, isConfirmed FROM purchases"

PURCHASES_TO_DATED_PARQUET = "WITH" + _PURCHASES + """
SELECT *, CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS purchaseDate FROM p"""

UNATTRIBUTED_PURCHASES = "WITH" + _ALL_TOUCHES + """,
credited AS (SELECT DISTINCT purchaseId FROM attribution),
referenced AS (SELECT DISTINCT purchaseId FROM refs)
SELECT p.purchaseId,
       CASE WHEN p.purchaseId IN (SELECT purchaseId FROM referenced) THEN 'no_touch' ELSE 'no_reference' END AS reason,
       count(*) AS records,
       CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) FILTER (WHERE isConfirmed) AS DOUBLE) AS confirmedCost
FROM p WHERE p.purchaseId NOT IN (SELECT purchaseId FROM credited)
GROUP BY p.purchaseId"""

ORPHAN_PURCHASE_REFS = "WITH" + _IDS + """
SELECT purchaseId, userId, count(*) AS "references" FROM ids
WHERE purchaseId IS NOT NULL AND purchaseId NOT IN (SELECT purchaseId FROM purchases)
GROUP BY purchaseId, userId"""

PURCHASE_TOUCH_FANOUT = "WITH" + _ALL_TOUCHES + """
SELECT purchaseId, count(*) AS attributionRows, count(DISTINCT (campaignId, channelId)) AS distinctTouches,
       count(DISTINCT sessionId) AS users
FROM attribution GROUP BY purchaseId"""

RAW_TOP_CAMPAIGNS = "WITH" + _ALL_TOUCHES + _top_campaigns("attribution")

RAW_TOP_CHANNELS = "WITH" + _ALL_TOUCHES + _top_channels("attribution")

RAW_PERIOD_TOP_CAMPAIGNS = "WITH" + _ALL_TOUCHES + ", period AS (SELECT * FROM attribution WHERE " + \
    _SEPTEMBER + ")" + _top_campaigns("period")

FIRST_TOUCH_TOP_CAMPAIGNS = "WITH" + _FIRST_TOUCH + _top_campaigns("first_attr")

SESSION_TOP_CAMPAIGNS = "WITH" + _SESSION_ATTRIBUTION + _top_campaigns("session_attr")

SESSION_TOP_CHANNELS = "WITH" + _SESSION_ATTRIBUTION + _top_channels("session_attr", "count(DISTINCT sessionId)")

ATTRIBUTION_MODEL_COMPARISON = "WITH" + ",".join(
    [_IDS, _PURCHASES, _ALL_TOUCHES_BODY, _FIRST_TOUCH_BODY, _SESSIONS_BODY, _SESSION_ATTRIBUTION_BODY]) + r""",
a AS (SELECT campaignId, CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) AS DOUBLE) AS r
      FROM attribution WHERE isConfirmed GROUP BY campaignId),
f AS (SELECT campaignId, CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) AS DOUBLE) AS r
      FROM first_attr WHERE isConfirmed GROUP BY campaignId),
s AS (SELECT campaignId, CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) AS DOUBLE) AS r
      FROM session_attr WHERE isConfirmed GROUP BY campaignId)
SELECT coalesce(a.campaignId, f.campaignId, s.campaignId) AS campaignId,
       a.r AS allTouches, f.r AS firstTouch, s.r AS session
FROM a FULL JOIN f ON f.campaignId = a.campaignId
       FULL JOIN s ON s.campaignId = coalesce(a.campaignId, f.campaignId)"""

APPROX_DISTINCT_USERS_PER_CAMPAIGN = "WITH" + _IDS + """
SELECT campaignId, CAST(count(DISTINCT userId) AS DOUBLE) AS estimatedUsers FROM ids
WHERE campaignId IS NOT NULL AND channelId IS NOT NULL GROUP BY campaignId"""

# --------------------------------------------------- stored attribution

TOP_CAMPAIGNS_JOB = _top_campaigns("attributed_purchases")
TOP_CAMPAIGNS_SQL = TOP_CAMPAIGNS_JOB
TOP_CAMPAIGNS_ALL_PURCHASES_JOB = _top_campaigns("attributed_purchases", confirmed=False)
TOP_CHANNELS_JOB = _top_channels("attributed_purchases")
TOP_CHANNELS_BILLED_JOB = _top_channels("attributed_purchases", "count(billingCost)")

CAMPAIGN_CONFIRMED_REVENUE = """
SELECT campaignId, CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) AS DOUBLE) AS billingSum, count(*) AS rowsCount
FROM attributed_purchases WHERE isConfirmed GROUP BY campaignId"""

CAMPAIGN_REVENUE_RANKING = """
SELECT campaignId, CAST(rev AS DOUBLE) AS billingSum,
       CAST(dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT campaignId, sum(CAST(billingCost AS DECIMAL(18, 6))) AS rev
      FROM attributed_purchases WHERE isConfirmed GROUP BY campaignId)"""

CAMPAIGN_CHANNEL_ROW_COUNTS = """
SELECT campaignId, channelId, count(*) AS sessionNum FROM attributed_purchases GROUP BY campaignId, channelId"""

CAMPAIGN_CHANNEL_BILLED_COUNTS = """
SELECT campaignId, channelId, count(billingCost) AS sessionNum FROM attributed_purchases
GROUP BY campaignId, channelId"""

DISTINCT_ATTRIBUTION_ROWS = "SELECT DISTINCT * FROM attributed_purchases"

CONFIRMED_ATTRIBUTION_ROWS = "SELECT * FROM attributed_purchases WHERE isConfirmed"

PARTITION_ATTRIBUTION_BY_DATE = "SELECT * FROM " + _DATED

ATTRIBUTION_CSV_ROUND_TRIP = "SELECT * FROM attributed_purchases"

ATTRIBUTION_IN_PERIOD = "SELECT * FROM " + _DATED + " WHERE " + _SEPTEMBER

PERIOD_TOP_CAMPAIGNS_SEPTEMBER = _top_campaigns("(SELECT * FROM attributed_purchases WHERE " + _SEPTEMBER + ")")
PERIOD_TOP_CAMPAIGNS_CSV = PERIOD_TOP_CAMPAIGNS_SEPTEMBER
PERIOD_TOP_CAMPAIGNS_NOV11 = _top_campaigns("(SELECT * FROM attributed_purchases WHERE " + _NOV11 + ")")
PERIOD_TOP_CHANNELS_SEPTEMBER = _top_channels("(SELECT * FROM attributed_purchases WHERE " + _SEPTEMBER + ")")
PERIOD_TOP_CHANNELS_NOV11 = _top_channels("(SELECT * FROM attributed_purchases WHERE " + _NOV11 + ")")
PERIOD_TOP_CHANNELS_CSV = PERIOD_TOP_CHANNELS_NOV11

DAILY_CAMPAIGN_REVENUE = """
SELECT CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS date, campaignId,
       CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) AS DOUBLE) AS billingSum,
       count(*) AS rowsCount, count(DISTINCT purchaseId) AS purchases
FROM attributed_purchases WHERE isConfirmed AND purchaseTime IS NOT NULL GROUP BY ALL"""

DAILY_TOP_CAMPAIGNS = """
SELECT date, campaignId, CAST(rev AS DOUBLE) AS billingSum, rank FROM (
  SELECT date, campaignId, rev,
         CAST(dense_rank() OVER (PARTITION BY date ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS date, campaignId,
               sum(CAST(billingCost AS DECIMAL(18, 6))) AS rev
        FROM attributed_purchases WHERE isConfirmed AND purchaseTime IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""

DAILY_TOP_CHANNELS = """
SELECT date, campaignId, channelId, n AS sessionNum FROM (
  SELECT *, max(n) OVER (PARTITION BY date, campaignId) AS m FROM (
    SELECT CAST(purchaseTime AT TIME ZONE 'UTC' AS DATE) AS date, campaignId, channelId, count(*) AS n
    FROM attributed_purchases WHERE purchaseTime IS NOT NULL GROUP BY ALL))
WHERE n = m"""

CAMPAIGN_CHANNEL_REVENUE = """
SELECT campaignId, channelId,
       CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) FILTER (WHERE isConfirmed) AS DOUBLE) AS confirmedRevenue,
       count(*) AS rowsCount, count(DISTINCT purchaseId) AS purchases
FROM attributed_purchases GROUP BY campaignId, channelId"""

CHANNEL_REVENUE_SHARE = """
SELECT channelId, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER () <> 0 THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) END AS share
FROM (SELECT channelId, sum(CAST(billingCost AS DECIMAL(18, 6))) AS rev FROM attributed_purchases
      WHERE isConfirmed AND billingCost IS NOT NULL GROUP BY channelId)"""

APPROX_UNIQUE_SESSIONS_PER_CHANNEL = """
SELECT campaignId, channelId, CAST(count(DISTINCT sessionId) AS DOUBLE) AS estimatedSessions
FROM attributed_purchases GROUP BY campaignId, channelId"""

RECONCILE_CSV_PARQUET_REPORT = """
SELECT CAST(NULL AS VARCHAR) AS campaignId, CAST(NULL AS DOUBLE) AS billingSum,
       CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS side WHERE false"""

UNBEATEN_CHANNELS = """
WITH counts AS (SELECT campaignId, channelId, count(*) AS sessionNum FROM attributed_purchases GROUP BY ALL)
SELECT * FROM counts c
WHERE sessionNum >= ALL (SELECT sessionNum FROM counts o WHERE o.campaignId IS NOT DISTINCT FROM c.campaignId)"""

ATTRIBUTE_KEY_INVENTORY = f"""
WITH {_IDS},
entries AS (SELECT userId, eventId, eventType, j, unnest(json_keys(j)) AS attributeKey FROM ev WHERE j IS NOT NULL),
vals AS (SELECT *, json_extract_string(j, '$."' || attributeKey || '"') AS v FROM entries)
SELECT attributeKey, eventType, count(DISTINCT eventId) AS events, count(DISTINCT userId) AS users,
       count(DISTINCT v) AS distinctValues
FROM vals WHERE v IS NOT NULL GROUP BY attributeKey, eventType"""

# Sums of shares differ in their last digits, so this one is compared approximately.
SPLIT_TOUCH_REVENUE_BY_PAIRS = f"""
WITH {_IDS}, {_PURCHASES},
r AS (SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT purchaseId, purchaseTime, billingCost FROM p WHERE isConfirmed AND billingCost IS NOT NULL)),
t AS (SELECT DISTINCT userId, eventId, eventTime, campaignId, channelId FROM ids WHERE campaignId IS NOT NULL AND channelId IS NOT NULL),
pairs AS (SELECT r.*, t.campaignId, t.channelId, count(*) OVER (PARTITION BY r.id) AS n
          FROM r JOIN (SELECT DISTINCT userId, purchaseId FROM ids) b ON b.purchaseId = r.purchaseId
                 JOIN t ON t.userId = b.userId AND t.eventTime <= r.purchaseTime)
SELECT campaignId, channelId, sum(billingCost / n) AS revenue, count(DISTINCT purchaseId) AS purchases FROM pairs GROUP BY ALL
UNION ALL
SELECT NULL, NULL, sum(billingCost), count(DISTINCT purchaseId) FROM r
WHERE id NOT IN (SELECT id FROM pairs) HAVING count(*) > 0"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
WITH {_IDS},
m AS (SELECT DISTINCT userId, campaignId FROM ids WHERE campaignId IS NOT NULL AND channelId IS NOT NULL),
s AS (SELECT campaignId, count(*) AS users FROM m GROUP BY campaignId)
SELECT a.campaignId AS campaignA, b.campaignId AS campaignB, any_value(sa.users) AS usersA, any_value(sb.users) AS usersB,
       count(*) AS sharedUsers
FROM m a JOIN m b ON a.userId = b.userId AND a.campaignId < b.campaignId
         JOIN s sa ON sa.campaignId = a.campaignId JOIN s sb ON sb.campaignId = b.campaignId
GROUP BY a.campaignId, b.campaignId"""

BUYER_SEGMENTS = f"""
WITH {_IDS}, {_PURCHASES},
r AS (SELECT DISTINCT purchaseId, purchaseTime, billingCost FROM p WHERE isConfirmed),
u AS (SELECT userId, max(purchaseTime) AS lastPurchase, count(DISTINCT purchaseId) AS purchases,
             coalesce(CAST(sum(CAST(billingCost AS DECIMAL(18, 6))) AS DOUBLE), 0) AS revenue
      FROM r JOIN (SELECT DISTINCT userId, purchaseId FROM ids) USING (purchaseId) GROUP BY userId)
SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY lastPurchase NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS recencyScore,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY purchases) - 1) / count(*) OVER ()) AS INTEGER) AS frequencyScore,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER ()) AS INTEGER) AS monetaryScore
FROM u"""

SHOP_FUNNEL = f"""
WITH {_SESSIONS},
e AS (SELECT *, row_number() OVER (PARTITION BY sessionId ORDER BY eventTime,
               CASE eventType WHEN 'app_open' THEN 0 WHEN 'app_close' THEN 2 ELSE 1 END, eventId) AS i
      FROM sess WHERE sessionId IS NOT NULL),
s AS (SELECT sessionId, min(i) AS i FROM e WHERE eventType = 'search_product' GROUP BY sessionId),
v AS (SELECT e.sessionId, min(e.i) AS i FROM e JOIN s ON s.sessionId = e.sessionId AND e.i > s.i
      WHERE eventType = 'view_product_details' GROUP BY e.sessionId),
b AS (SELECT DISTINCT e.sessionId FROM e JOIN v ON v.sessionId = e.sessionId AND e.i > v.i WHERE purchaseId IS NOT NULL)
SELECT CASE WHEN channelId IS NOT NULL THEN campaignId END AS campaignId, CASE WHEN campaignId IS NOT NULL THEN channelId END AS channelId,
       count(*) AS sessions, count(s.i) AS searched, count(v.i) AS viewed, count(b.sessionId) AS purchased
FROM (SELECT * FROM sess WHERE eventId = sessionId) o LEFT JOIN s USING (sessionId) LEFT JOIN v USING (sessionId) LEFT JOIN b USING (sessionId)
GROUP BY ALL"""
