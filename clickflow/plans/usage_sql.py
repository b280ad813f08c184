"""What the reports of ``usage`` return, as DuckDB SQL over views named like the raw tables."""

from clickflow.plans.reference_sql import _APP_EVENTS

PURCHASE_FUNNEL = _APP_EVENTS + r"""
, used AS (
  SELECT DISTINCT uid, category, event, time FROM ev
  WHERE uid IS NOT NULL AND time IS NOT NULL AND category IS NOT NULL
), s1 AS (SELECT uid, category, time, time AS start FROM used WHERE event = 'browse'),
s2 AS (SELECT u.uid, u.category, u.time, MAX(s.start) AS start FROM used u JOIN s1 s USING (uid, category)
       WHERE u.event = 'cart' AND s.time < u.time GROUP BY ALL HAVING u.time - MAX(s.start) <= 86400000),
s3 AS (SELECT u.uid, u.category, u.time, MAX(s.start) AS start FROM used u JOIN s2 s USING (uid, category)
       WHERE u.event = 'order' AND s.time < u.time GROUP BY ALL HAVING u.time - MAX(s.start) <= 86400000),
s4 AS (SELECT u.uid, u.category, u.time, MAX(s.start) AS start FROM used u JOIN s3 s USING (uid, category)
       WHERE u.event = 'pay' AND s.time < u.time GROUP BY ALL HAVING u.time - MAX(s.start) <= 86400000),
reached AS (SELECT category, 1 AS step, uid FROM s1 UNION SELECT category, 2, uid FROM s2
            UNION SELECT category, 3, uid FROM s3 UNION SELECT category, 4, uid FROM s4)
SELECT c.category, CAST(e.step AS INTEGER) AS step, e.event, COUNT(DISTINCT r.uid) AS users
FROM (SELECT DISTINCT category FROM s1) c
CROSS JOIN (VALUES (1, 'browse'), (2, 'cart'), (3, 'order'), (4, 'pay')) e(step, event)
LEFT JOIN reached r ON r.category = c.category AND r.step = e.step
GROUP BY ALL
"""

_SESSIONS = _APP_EVENTS + r"""
, gaps AS (
  SELECT device, time, product,
         COALESCE(time - LAG(time) OVER (PARTITION BY device ORDER BY time) > 1800000, TRUE) AS begins
  FROM ev WHERE device IS NOT NULL AND time IS NOT NULL
), numbered AS (
  SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY device ORDER BY time ROWS UNBOUNDED PRECEDING) AS s FROM gaps
), sessions AS (
  SELECT device, MIN(time) AS session_start, MAX(time) AS session_end, COUNT(*) AS events,
         COUNT(DISTINCT product) AS products
  FROM numbered GROUP BY device, s
)
"""

APP_SESSIONS = _SESSIONS + "SELECT device, session_start, session_end, events, products FROM sessions"

CONCURRENT_VISITS = _SESSIONS + r"""
, moments AS (
  SELECT session_start AS moment FROM sessions
  UNION SELECT UNNEST(range(session_start - session_start % 3600000 + 3600000, session_end + 1, 3600000)) FROM sessions
), levels AS (
  SELECT moment, (SELECT COUNT(*) FROM sessions WHERE session_start <= moment AND session_end >= moment) AS visits FROM moments
)
SELECT moment - moment % 3600000 AS hour_start, MAX(visits) AS peak, MIN(moment) FILTER (visits = top) AS peak_at
FROM (SELECT *, MAX(visits) OVER (PARTITION BY moment - moment % 3600000) AS top FROM levels WHERE visits > 0) GROUP BY 1
"""

RELATED_PRODUCTS = _APP_EVENTS + r"""
, used AS (SELECT DISTINCT uid, product FROM ev WHERE uid IS NOT NULL AND product IS NOT NULL),
pairs AS (SELECT a.product, b.product AS related, COUNT(*) AS shared
          FROM used a JOIN used b ON a.uid = b.uid AND a.product <> b.product GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY shared DESC, related) AS rnk FROM pairs)
SELECT product, CAST(rnk AS INTEGER) AS rnk, related, shared,
       shared / (SELECT COUNT(*) FROM used u WHERE u.product = ranked.product) AS share
FROM ranked WHERE rnk <= 3
"""

DAILY_USAGE_CUBE = _APP_EVENTS + r"""
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, CAST(GROUPING(os, province, channel) AS INTEGER) AS level,
       os, province, channel, COUNT(*) AS events, COUNT(*) FILTER (event = 'startup') AS launches,
       COUNT(DISTINCT uid) AS users
FROM ev WHERE time BETWEEN 0 AND 253402300799999
GROUP BY CAST(make_timestamp(time * 1000) AS DATE), CUBE (os, province, channel)
"""

NEW_USER_RETENTION = _APP_EVENTS + r"""
, days AS (SELECT DISTINCT uid, time // 86400000 AS day FROM ev
           WHERE uid IS NOT NULL AND time BETWEEN 0 AND 253402300799999),
joins AS (SELECT uid, MIN(time) // 86400000 AS join_day FROM ev
          WHERE uid IS NOT NULL AND time BETWEEN 0 AND 253402300799999 AND event = 'startup' AND nu = 1 GROUP BY uid),
sizes AS (SELECT join_day, COUNT(*) AS joined FROM joins GROUP BY join_day)
SELECT DATE '1970-01-01' + CAST(join_day AS INTEGER) AS join_day, CAST(day - join_day AS INTEGER) AS day_number, ANY_VALUE(joined) AS joined,
       COUNT(*) AS active, COUNT(*) / ANY_VALUE(joined) AS share
FROM joins JOIN days USING (uid) JOIN sizes USING (join_day) WHERE day >= join_day GROUP BY join_day, day
"""

ACTIVE_USERS_ROLLING = _APP_EVENTS + r"""
, used AS (SELECT DISTINCT uid, time - time % 3600000 AS hour FROM ev WHERE uid IS NOT NULL AND time IS NOT NULL),
hours AS (SELECT DISTINCT hour FROM used)
SELECT h.hour AS hour_start, COUNT(DISTINCT uid) FILTER (u.hour = h.hour) AS users_1h,
       COUNT(DISTINCT uid) FILTER (u.hour > h.hour - 24 * 3600000) AS users_24h, COUNT(DISTINCT uid) AS users_7d
FROM hours h JOIN used u ON u.hour <= h.hour AND u.hour > h.hour - 168 * 3600000 GROUP BY h.hour
"""

PAYMENTS_BY_CHANNEL = _APP_EVENTS + r"""
, once AS (SELECT * FROM ev WHERE uid IS NOT NULL AND time IS NOT NULL
           AND log_seq IN (SELECT MIN(log_seq) FROM app_event_log GROUP BY line)),
launches AS (SELECT * FROM once WHERE event = 'startup'),
paid AS (SELECT p.uid, (SELECT l.channel FROM launches l WHERE l.uid = p.uid AND l.time <= p.time
                        ORDER BY l.time DESC, l.log_seq DESC LIMIT 1) AS channel
         FROM once p WHERE event = 'pay')
SELECT channel, SUM(launch)::BIGINT AS launches, SUM(1 - launch)::BIGINT AS payments, COUNT(DISTINCT uid) AS payers
FROM (SELECT channel, 1 AS launch, NULL AS uid FROM launches UNION ALL SELECT channel, 0, uid FROM paid) GROUP BY channel
"""

APP_LOG_DELAY_REPORT = _APP_EVENTS + r"""
, seen AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY log_seq) AS copy FROM app_event_log),
rows AS (SELECT s.source_file, s.copy, ev.log_seq AS event_seq, epoch_us(s.arrived_at) // 1000 - ev.time AS delay
         FROM seen s LEFT JOIN ev USING (log_seq)),
places AS (SELECT *, COUNT(delay) OVER (PARTITION BY source_file) AS timed,
                  COUNT(delay) OVER (PARTITION BY source_file ORDER BY delay) AS upto FROM rows)
SELECT source_file, COUNT(*) AS lines, COUNT(*) FILTER (event_seq IS NULL) AS bad, COUNT(*) FILTER (copy > 1) AS resent,
       COUNT(delay) AS timed, MIN(delay) FILTER (upto * 100 >= timed * 50) AS median_ms, MIN(delay) FILTER (upto * 100 >= timed * 95) AS p95_ms,
       MAX(delay) AS max_ms, COUNT(*) FILTER (delay > 20000) AS over_20s
FROM places GROUP BY source_file
"""

USER_PROFILES = _APP_EVENTS + r"""
SELECT uid, MIN(time) AS first_seen, MAX(time) AS last_seen, COUNT(*) AS events,
       COUNT(*) FILTER (event = 'startup') AS launches, ANY_VALUE(os) FILTER (age = 1) AS os,
       ANY_VALUE(version) FILTER (age = 1) AS version, ANY_VALUE(province) FILTER (age = 1) AS province,
       ANY_VALUE(city) FILTER (age = 1) AS city
FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY time DESC, log_seq DESC) AS age
      FROM ev WHERE uid IS NOT NULL AND time IS NOT NULL)
GROUP BY uid
"""

UNPAID_ORDERS = _APP_EVENTS + r"""
SELECT DISTINCT uid, product, time AS order_time FROM ev o
WHERE event = 'order' AND uid IS NOT NULL AND product IS NOT NULL AND time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ev p WHERE p.event = 'pay' AND p.uid = o.uid AND p.product = o.product
                       AND p.time BETWEEN o.time AND o.time + 900000)
"""
