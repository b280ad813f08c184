"""Reference SQL (DuckDB dialect) stating what several reports return.

Each constant is a complete query over views named like the raw tables
(``app_event_log``, ``traffic_log``, ...).  The test suite runs them in DuckDB
and compares with the Spark jobs; they are an independent statement of the
rules, written without any of the Spark code.
"""

# Parsed app events: one JSON object per line; nu / nu2 are whole numbers or
# quoted whole numbers (absent or null -> 0); anything else rejects the line.
_APP_EVENTS = r"""
WITH typed AS (
  SELECT log_seq, source_file, line,
         json_type(line, '$.nu')  AS nu_t,  json_extract_string(line, '$.nu')  AS nu_s,
         json_type(line, '$.nu2') AS nu2_t, json_extract_string(line, '$.nu2') AS nu2_s
  FROM app_event_log
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), ev AS (
  SELECT log_seq,
         json_extract_string(line, '$.device')     AS device,
         json_extract_string(line, '$.deviceType') AS deviceType,
         json_extract_string(line, '$.os')         AS os,
         json_extract_string(line, '$.event')      AS event,
         json_extract_string(line, '$.net')        AS net,
         json_extract_string(line, '$.channel')    AS channel,
         json_extract_string(line, '$.uid')        AS uid,
         CAST(COALESCE(TRY_CAST(nu_s AS INTEGER), 0) AS INTEGER)  AS nu,
         CAST(COALESCE(TRY_CAST(nu2_s AS INTEGER), 0) AS INTEGER) AS nu2,
         json_extract_string(line, '$.ip')         AS ip,
         CAST(json_extract(line, '$.time') AS BIGINT) AS time,
         json_extract_string(line, '$.version')    AS version,
         json_extract_string(line, '$.province')   AS province,
         json_extract_string(line, '$.city')       AS city,
         json_extract_string(line, '$.product.category') AS category,
         json_extract_string(line, '$.product.name')     AS product
  FROM typed
  WHERE (nu_t IS NULL OR nu_t IN ('NULL', 'BIGINT', 'UBIGINT')
         OR (nu_t = 'VARCHAR' AND regexp_full_match(nu_s, '[+-]?[0-9]+') AND TRY_CAST(nu_s AS INTEGER) IS NOT NULL))
    AND (nu2_t IS NULL OR nu2_t IN ('NULL', 'BIGINT', 'UBIGINT')
         OR (nu2_t = 'VARCHAR' AND regexp_full_match(nu2_s, '[+-]?[0-9]+') AND TRY_CAST(nu2_s AS INTEGER) IS NOT NULL))
)
"""

WINDOWED_PRODUCT_COUNTS = _APP_EVENTS + r"""
, pe AS (
  SELECT event, category, product, time FROM ev
  WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND time IS NOT NULL
)
SELECT event, category, product, COUNT(*) AS cnt,
       (time - (time % 60000)) - i * 60000 AS win_start,
       (time - (time % 60000)) - i * 60000 + 300000 AS win_end
FROM pe CROSS JOIN range(5) r(i)
GROUP BY ALL
"""

TOP_PRODUCTS = r"""
WITH c AS (""" + WINDOWED_PRODUCT_COUNTS + r""")
SELECT event, category, product, cnt, win_start, win_end, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY event, category, win_start
                               ORDER BY cnt DESC, product ASC) AS rnk
  FROM c) WHERE rnk <= 3
"""

LAUNCHES_BY_OS_AND_NEWNESS = _APP_EVENTS + r"""
SELECT os, nu, COUNT(*) AS cnt FROM ev WHERE event = 'startup' GROUP BY os, nu
"""

NEW_USER_LAUNCHES_BY_OS = _APP_EVENTS + r"""
SELECT os, COUNT(*) AS cnt FROM ev WHERE event = 'startup' AND nu = 1 GROUP BY os
"""

LAUNCHES_BY_NEWNESS = _APP_EVENTS + r"""
SELECT nu, COUNT(*) AS cnt FROM ev WHERE event = 'startup' GROUP BY nu
"""

LAUNCH_RUNNING_COUNTS = _APP_EVENTS + r"""
SELECT log_seq, os, nu,
       COUNT(*) OVER (PARTITION BY os, nu ORDER BY log_seq ROWS UNBOUNDED PRECEDING) AS running_cnt
FROM ev WHERE event = 'startup'
"""

STARTUPS_BY_OS_HOURLY = _APP_EVENTS + r"""
SELECT make_timestamp((time - time % 3600000) * 1000) AS hour_start, os, nu, COUNT(*) AS cnt
FROM ev WHERE event = 'startup' AND time IS NOT NULL GROUP BY ALL
"""

NON_STARTUP_EVENTS = _APP_EVENTS + r"""
SELECT log_seq, event, os, uid, time, category, product FROM ev
WHERE event IS DISTINCT FROM 'startup'
"""

NEW_USER_STARTUPS = _APP_EVENTS + r"""
SELECT log_seq, os, uid, time FROM ev WHERE event = 'startup' AND nu = 1
"""

APP_EVENTS_INGEST = _APP_EVENTS + r"""
SELECT log_seq, device, deviceType, os, event, net, channel, uid, nu, nu2, ip, time,
       version, province, city, category, product FROM ev
"""

DISTINCT_APP_LINES = r"""
SELECT line, MIN(log_seq) AS first_log_seq, COUNT(*) AS copies FROM app_event_log GROUP BY line
"""

# ---------------------------------------------------------------------------- traffic
# A line parses with >= 3 comma fields, each trimmed of chars <= U+0020; field 1
# a whole number, field 3 a decimal (NaN allowed).
_TRAFFIC = r"""
WITH f AS (
  SELECT log_seq, file_name, string_split(line, ',') AS p FROM traffic_log
), t AS (
  SELECT log_seq, file_name,
         trim(p[1], chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') AS t1,
         trim(p[2], chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') AS t2,
         trim(p[3], chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||' ') AS t3
  FROM f WHERE len(p) >= 3
), tr AS (
  SELECT log_seq, file_name, CAST(t1 AS BIGINT) AS time, t2 AS domain,
         CASE WHEN t3 = 'NaN' THEN 'NaN'::DOUBLE ELSE TRY_CAST(t3 AS DOUBLE) END AS traffic
  FROM t
  WHERE regexp_full_match(t1, '[+-]?[0-9]+')
    AND (regexp_full_match(t3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR t3 IN ('NaN', 'Infinity', '-Infinity', '+Infinity', '+NaN', '-NaN'))
)
"""

TRAFFIC_BY_DOMAIN = _TRAFFIC + r"""
SELECT domain, arg_max(time, log_seq) AS time, SUM(traffic) AS traffic
FROM tr WHERE traffic > 0 AND NOT isnan(traffic) GROUP BY domain
"""

TRAFFIC_SUM_KEEP_FIRST = _TRAFFIC + r"""
SELECT domain, arg_min(time, log_seq) AS time, SUM(traffic) AS traffic
FROM tr WHERE traffic > 0 AND NOT isnan(traffic) GROUP BY domain
"""

RUNNING_TRAFFIC_PER_DOMAIN = _TRAFFIC + r"""
SELECT log_seq, domain,
       SUM(traffic) OVER (PARTITION BY domain ORDER BY log_seq ROWS UNBOUNDED PRECEDING) AS running_traffic
FROM tr WHERE traffic > 0 AND NOT isnan(traffic)
"""

TRAFFIC_CHANGELOG_UPSERTS = _TRAFFIC + r"""
SELECT log_seq, domain,
       SUM(traffic) OVER (PARTITION BY domain ORDER BY log_seq ROWS UNBOUNDED PRECEDING) AS traffics
FROM tr
"""

TRAFFIC_CHANGELOG = _TRAFFIC + r"""
, r AS (
  SELECT log_seq, domain,
         SUM(traffic) OVER (PARTITION BY domain ORDER BY log_seq ROWS UNBOUNDED PRECEDING) AS new_sum,
         SUM(traffic) OVER (PARTITION BY domain ORDER BY log_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_sum,
         COUNT(*) OVER (PARTITION BY domain ORDER BY log_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM tr
)
SELECT log_seq, CAST(1 AS INTEGER) AS step, false AS is_add, domain, old_sum AS traffics FROM r WHERE n_before > 0
UNION ALL
SELECT log_seq, CAST(2 AS INTEGER) AS step, true AS is_add, domain, new_sum AS traffics FROM r WHERE n_before > 0
UNION ALL
SELECT log_seq, CAST(1 AS INTEGER) AS step, true AS is_add, domain, new_sum AS traffics FROM r WHERE n_before = 0
"""

TRAFFIC_SQL_SUM = _TRAFFIC + r"""
SELECT domain, SUM(traffic) AS traffics FROM tr GROUP BY domain
"""

TRAFFIC_CSV_TABLE_REPORT = TRAFFIC_SQL_SUM

PARSE_TRAFFIC_LENIENT = _TRAFFIC + r"""
SELECT log_seq, time, domain, traffic FROM tr
"""

POSITIVE_TRAFFIC = _TRAFFIC + r"""
SELECT log_seq, time, domain, traffic FROM tr WHERE traffic > 0 AND NOT isnan(traffic)
"""

TRAFFIC_PARTITION_BY_RULE = _TRAFFIC + r"""
SELECT log_seq, domain,
       CAST(CASE domain WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'c' THEN 2 WHEN 'd' THEN 3 ELSE 4 END AS INTEGER) AS partition_id
FROM tr
"""

UNION_TRAFFIC_LOGS = _TRAFFIC + r"""
SELECT log_seq, regexp_extract(file_name, '([^/]+)/[^/]*$', 1) AS folder, time, domain, traffic
FROM tr WHERE regexp_extract(file_name, '([^/]+)/[^/]*$', 1) IN ('access1', 'access2')
"""

TRAFFIC_SQL_SELECT = _TRAFFIC + r"""
SELECT log_seq, domain, traffic FROM tr WHERE domain = 'cdn.hub.example'
"""

CONNECT_TRAFFIC_AND_WORDS = _TRAFFIC + r"""
SELECT 'traffic' AS source, log_seq AS id, domain AS text FROM tr
UNION ALL
SELECT 'words' AS source, line_id AS id, line AS text FROM word_lines
"""

# ---------------------------------------------------------------------------- words
# Characters U+0000..U+0020, the set a JVM String.trim removes.
_WS = "||".join(f"chr({i})" for i in range(1, 33))


def _tokens(table: str, id_col: str, line_col: str, delim: str, lower: bool, trim: bool,
            drop: str | None) -> str:
    """SQL yielding (id, pos, tok): JVM split (trailing empties dropped, '' -> [''])."""
    d = "\\ " if delim == " " else delim
    tok = "tok0"
    if lower:
        tok = f"lower({tok})"
    if trim:
        tok = f"trim({tok}, chr(0)||{_WS})"
    where = ""
    if drop == "empty":
        where = "WHERE tok <> ''"
    elif drop == "blank":
        where = r"WHERE NOT regexp_full_match(tok, '[\s\x0B]*')"
    return f"""
  SELECT {id_col} AS id, pos, tok FROM (
    SELECT {id_col}, pos, {tok} AS tok FROM (
      SELECT {id_col}, unnest(toks) AS tok0, unnest(generate_series(1, len(toks))) AS pos FROM (
        SELECT {id_col},
               CASE WHEN {line_col} = '' THEN ['']
                    WHEN regexp_replace({line_col}, '[{d}]+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace({line_col}, '[{d}]+$', ''), '{delim}') END AS toks
        FROM {table} WHERE {line_col} IS NOT NULL)))
  {where}"""


WORD_COUNT = f"""
SELECT tok AS word, COUNT(*) AS cnt FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, None)}) GROUP BY tok
"""

TOKENIZE_LINES = f"""
SELECT id AS line_id, CAST(pos AS INTEGER) AS pos, tok AS token
FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, None)})
"""

DISTINCT_WORDS = f"""
SELECT DISTINCT tok AS word FROM ({_tokens('word_lines', 'line_id', 'line', ',', False, False, None)})
"""

PRESENT_WORDS = f"""
SELECT id AS line_id, CAST(pos AS INTEGER) AS pos, tok AS token
FROM ({_tokens('word_lines', 'line_id', 'line', ' ', False, False, 'blank')})
"""

RUNNING_WORD_COUNTS = f"""
SELECT id AS line_id, CAST(pos AS INTEGER) AS pos, tok AS word,
       COUNT(*) OVER (PARTITION BY tok ORDER BY id, pos ROWS UNBOUNDED PRECEDING) AS running_cnt
FROM ({_tokens('word_lines', 'line_id', 'line', ' ', False, True, None)})
"""

FIRST_TWO_PER_FILE = r"""
SELECT path, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) AS rn FROM word_lines)
WHERE rn <= 2
"""

WORD_COUNT_STREAM = f"""
SELECT tok AS word, COUNT(*) AS cnt FROM ({_tokens('word_lines', 'line_id', 'line', ' ', True, True, 'empty')}) GROUP BY tok
"""

WORD_COUNT_TOPIC = f"""
SELECT tok AS word, COUNT(*) AS cnt, '(' || tok || ' ' || CAST(COUNT(*) AS VARCHAR) || ')' AS message
FROM ({_tokens('word_topic', 'msg_offset', 'value', ' ', True, True, 'empty')}) GROUP BY tok
"""

TOPIC_PUBLISH = f"""
SELECT '(' || tok || ' ' || CAST(COUNT(*) AS VARCHAR) || ')' AS value
FROM ({_tokens('word_topic', 'msg_offset', 'value', ' ', True, True, 'empty')}) GROUP BY tok
"""

WORD_COUNT_FANOUT = f"""
SELECT tok AS word, COUNT(*) AS cnt FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, 'blank')}) GROUP BY tok
"""

WORD_COUNT_KV_SET = f"""
SELECT tok AS key, CAST(COUNT(*) AS VARCHAR) AS value
FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, 'blank')}) GROUP BY tok
"""

WORD_COUNT_UPSERT = f"""
WITH c AS (SELECT tok AS word, COUNT(*) AS cnt
           FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, 'blank')}) GROUP BY tok)
SELECT COALESCE(c.word, s.word) AS word, CAST(COALESCE(c.cnt, s.count) AS BIGINT) AS count
FROM c FULL OUTER JOIN word_count_store s ON c.word = s.word
"""

SIDE_FILE_LOOKUP = f"""
WITH c AS (SELECT tok AS word, COUNT(*) AS cnt
           FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, None)}) GROUP BY tok)
SELECT c.word, c.cnt, c.word IN (SELECT word FROM word_count_store) AS known FROM c
"""

EXTERNAL_TABLE_SCAN = r"""
SELECT word, count FROM word_count_store
"""

# ---------------------------------------------------------------------------- timed keys
_TICKS = f"""
WITH f AS (SELECT tick_seq, string_split(line, ',') AS p FROM tick_lines),
g AS (SELECT tick_seq, trim(p[1], chr(0)||{_WS}) AS key, trim(p[2], chr(0)||{_WS}) AS tt
      FROM f WHERE len(p) >= 2),
tk AS (SELECT tick_seq, key, epoch_ms(try_strptime(tt, '%Y-%m-%d %H:%M:%S')) AS t
       FROM g WHERE regexp_full_match(tt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         AND try_strptime(tt, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

SLIDING_KEY_COUNTS = _TICKS + r"""
SELECT make_timestamp(ws * 1000) AS win_start, make_timestamp((ws + 10000) * 1000) AS win_end, key, COUNT(*) AS cnt
FROM (SELECT key, (t - t % 5000) - i * 5000 AS ws FROM tk CROSS JOIN range(2) r(i)) GROUP BY ALL
"""

TRENDING_KEYS = r"""
WITH c AS (""" + SLIDING_KEY_COUNTS + r""")
SELECT win_start, win_end, key, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY win_start ORDER BY cnt DESC, key) AS rnk FROM c)
WHERE rnk <= 2
"""

TRENDING_KEYS_STREAM = _TICKS + r"""
, m AS (SELECT *, MAX(t) OVER (ORDER BY tick_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM tk),
w AS (SELECT key, (t - t % 5000) - i * 5000 AS ws, m FROM m CROSS JOIN range(2) r(i)),
c AS (SELECT make_timestamp(ws * 1000) AS win_start, make_timestamp((ws + 10000) * 1000) AS win_end, key, COUNT(*) AS cnt
      FROM w WHERE m IS NULL OR ws + 10000 > m GROUP BY ALL)
SELECT win_start, win_end, key, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY win_start ORDER BY cnt DESC, key) AS rnk FROM c)
WHERE rnk <= 2
"""

PARSE_TICK_TIMES = f"""
SELECT tick_seq,
       CASE WHEN instr(line, ',') > 0 THEN trim(split_part(line, ',', 1), chr(0)||{_WS}) END AS key,
       CASE WHEN instr(line, ',') > 0
             AND regexp_full_match(trim(substr(line, instr(line, ',') + 1), chr(0)||{_WS}),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(trim(substr(line, instr(line, ',') + 1), chr(0)||{_WS}), '%Y-%m-%d %H:%M:%S') END AS ts
FROM tick_lines
"""

# ---------------------------------------------------------------------------- timed words
_WORD_EVENTS = f"""
WITH f AS (SELECT arrival_seq, string_split(line, ',') AS p FROM word_events),
we AS (SELECT arrival_seq, trim(p[1], chr(0)||{_WS}) AS word, trim(p[3], chr(0)||{_WS}) AS time_text,
              CAST(trim(p[3], chr(0)||{_WS}) AS BIGINT) AS time
       FROM f WHERE len(p) >= 3 AND regexp_full_match(trim(p[3], chr(0)||{_WS}), '[+-]?[0-9]+')),
wm AS (SELECT *, MAX(time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
       FROM we)
"""

TUMBLING_WORD_COUNT = _WORD_EVENTS + r"""
SELECT word, time - time % 5000 AS win_start, time - time % 5000 + 5000 AS win_end, COUNT(*) AS cnt,
       arg_min(time_text, arrival_seq) AS first_time
FROM we GROUP BY ALL
"""

LATE_WORD_COUNTS = _WORD_EVENTS + r"""
SELECT word, time - time % 5000 AS win_start, time - time % 5000 + 5000 AS win_end, COUNT(*) AS cnt
FROM wm WHERE m IS NULL OR time - time % 5000 + 5000 > m + 1 GROUP BY ALL
"""

LATE_WORD_ROWS = _WORD_EVENTS + r"""
SELECT arrival_seq, word, time FROM wm WHERE m IS NOT NULL AND time - time % 5000 + 5000 <= m + 1
"""

FORMAT_WINDOW_COUNTS = r"""
WITH c AS (""" + LATE_WORD_COUNTS + r""")
SELECT '[' || strftime(make_timestamp(win_start * 1000), '%Y-%m-%d %H:%M:%S') || '==>'
       || strftime(make_timestamp(win_end * 1000), '%Y-%m-%d %H:%M:%S') || '], ' || word || '==>'
       || CAST(cnt AS VARCHAR) AS line
FROM c
"""

LABELLED_CONSOLE_OUTPUT = _WORD_EVENTS + r"""
SELECT CAST(NULL AS VARCHAR) AS label, arrival_seq, word, time
FROM wm WHERE m IS NOT NULL AND time - time % 5000 + 5000 <= m + 1
"""

WINDOW_EARLY_FIRE = _WORD_EVENTS + r"""
SELECT arrival_seq, word, time - time % 5000 AS win_start,
       COUNT(*) OVER (PARTITION BY word, time - time % 5000 ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING) AS running_cnt,
       time AS last_time
FROM wm WHERE m IS NULL OR time - time % 5000 + 5000 > m - 2000
"""

LATENESS_CLASSIFICATION = _WORD_EVENTS + r"""
SELECT arrival_seq, time - time % 10000 AS win_start,
       CASE WHEN m IS NULL THEN 'on_time'
            WHEN time - time % 10000 + 10000 + 4000 <= m THEN 'dropped'
            WHEN time - time % 10000 + 10000 <= m THEN 'allowed'
            ELSE 'on_time' END AS status
FROM wm
"""

ALLOWED_LATENESS_FIRINGS = r"""
WITH s AS (""" + LATENESS_CLASSIFICATION + r"""),
n AS (SELECT win_start, COUNT(*) AS n_on FROM s WHERE status = 'on_time' GROUP BY win_start),
l AS (SELECT s.win_start, row_number() OVER (PARTITION BY s.win_start ORDER BY arrival_seq) AS j,
             COALESCE(n.n_on, 0) AS n_on
      FROM s LEFT JOIN n USING (win_start) WHERE status = 'allowed')
SELECT win_start, CAST(1 AS INTEGER) AS firing, n_on AS n_rows FROM n
UNION ALL
SELECT win_start, CAST(j + CASE WHEN n_on > 0 THEN 1 ELSE 0 END AS INTEGER) AS firing, n_on + j AS n_rows FROM l
"""

WINDOW_CONTENTS = _WORD_EVENTS + r"""
SELECT arrival_seq, word, time, time - time % 10000 AS win_start, time - time % 10000 + 10000 AS win_end FROM we
"""

# ---------------------------------------------------------------------------- numbers
_NUMBERS = f"""
WITH v AS (SELECT epoch_us(arrived_at) // 1000 AS c, TRY_CAST(trim(line, chr(0)||{_WS}) AS INTEGER) AS value
           FROM number_lines
           WHERE regexp_full_match(trim(line, chr(0)||{_WS}), '[+-]?[0-9]+')
             AND TRY_CAST(trim(line, chr(0)||{_WS}) AS INTEGER) IS NOT NULL)
"""

PROCTIME_WINDOW_MAX = _NUMBERS + r"""
SELECT make_timestamp((c - c % 5000) * 1000) AS win_start, make_timestamp((c - c % 5000 + 5000) * 1000) AS win_end,
       MAX(value) AS max_value FROM v GROUP BY ALL
"""

PROCTIME_WINDOW_SUM = _NUMBERS + r"""
SELECT make_timestamp((c - c % 5000) * 1000) AS win_start, make_timestamp((c - c % 5000 + 5000) * 1000) AS win_end,
       CAST(SUM(value) AS BIGINT) AS total FROM v GROUP BY ALL
"""

PROCTIME_SLIDING_SUM = _NUMBERS + r"""
SELECT make_timestamp(ws * 1000) AS win_start, make_timestamp((ws + 10000) * 1000) AS win_end,
       CAST(SUM(value) AS BIGINT) AS total
FROM (SELECT value, (c - c % 1000) - i * 1000 AS ws FROM v CROSS JOIN range(10) r(i)) GROUP BY ALL
"""

# ---------------------------------------------------------------------------- purchases
SPEND_PER_USER_TUMBLING = f"""
WITH f AS (SELECT string_split(line, ',') AS p FROM purchase_log),
pu AS (SELECT CAST(p[1] AS BIGINT) AS t, p[2] AS user_id, CAST(trim(p[4], chr(0)||{_WS}) AS DOUBLE) AS money
       FROM f WHERE len(p) >= 4 AND regexp_full_match(p[1], '[+-]?[0-9]+')
         AND regexp_full_match(trim(p[4], chr(0)||{_WS}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
SELECT user_id, make_timestamp((t - t % 10000) * 1000) AS win_start,
       make_timestamp((t - t % 10000 + 10000) * 1000) AS win_end, SUM(money) AS total
FROM pu GROUP BY ALL
"""

# ---------------------------------------------------------------------------- keyed readings, members, people
RUNNING_AVG_PER_KEY = r"""
SELECT reading_seq, key,
       CAST(SUM(CAST(value AS HUGEINT)) OVER w AS DOUBLE) / CAST(COUNT(*) OVER w AS DOUBLE) AS avg
FROM keyed_readings WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY reading_seq ROWS UNBOUNDED PRECEDING)
"""

FINAL_AVG_PER_KEY = r"""
SELECT key, COUNT(*) AS cnt, CAST(SUM(CAST(value AS HUGEINT)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg
FROM keyed_readings WHERE value IS NOT NULL GROUP BY key
"""

LATEST_MEMBER_PER_ID = r"""
SELECT member_id, name, inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY insert_seq DESC) AS rn FROM member_inserts)
WHERE rn = 1
"""

MEMBER_TABLE_BULK_LOAD = r"""
SELECT member_id, name, inserted_at, insert_seq FROM member_inserts
"""

PEOPLE_CSV_SCAN = r"""
SELECT file_name, line_no, p[1] AS name, CAST(p[2] AS INTEGER) AS age, p[3] AS job FROM (
  SELECT file_name, line_no, string_split(line, ';') AS p FROM people_lines
  WHERE line_no <> 1 AND line <> '')
WHERE len(p) = 3 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
"""

# A row counts in a window only while win_end > m - 20 s + 1 ms, m being the greatest
# event time among earlier-arriving events (startup events included).
TOP_PRODUCTS_STREAM = r"""
WITH c AS (""" + _APP_EVENTS + r"""
, mm AS (SELECT *, MAX(time) OVER (ORDER BY log_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
         FROM ev WHERE time IS NOT NULL),
pe AS (SELECT event, category, product, time, m FROM mm
       WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL),
w AS (SELECT event, category, product, (time - (time % 60000)) - i * 60000 AS win_start, m
      FROM pe CROSS JOIN range(5) r(i))
SELECT event, category, product, COUNT(*) AS cnt, win_start, win_start + 300000 AS win_end
FROM w WHERE m IS NULL OR win_start + 300000 > m - 20000 + 1
GROUP BY ALL)
SELECT event, category, product, cnt, win_start, win_end, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY event, category, win_start ORDER BY cnt DESC, product) AS rnk
  FROM c) WHERE rnk <= 3
"""

WORD_COUNT_STREAM_FINAL = WORD_COUNT_STREAM

# ---------------------------------------------------------------------------- sinks read back
PARALLEL_TEXT_SINK = r"""
SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM word_lines
"""

COUNT_ROWS_IN_FLIGHT = r"""
SELECT COUNT(*) AS rows_written,
       COUNT(*) FILTER (WHERE regexp_full_match(line, '[\s\x0B]*')) AS blank_lines
FROM word_lines
"""

WORD_COUNT_KV_HASH = f"""
SELECT 'word_counts' AS hash_name, tok AS field, CAST(COUNT(*) AS VARCHAR) AS value
FROM ({_tokens('word_lines', 'line_id', 'line', ',', True, True, 'blank')}) GROUP BY tok
"""

# The quarantine: every line that is not an event, with the first failing rule.
APP_EVENT_QUARANTINE_LINES = r"""
WITH bad_json AS (
  SELECT log_seq, source_file, line,
         CASE WHEN line = '' THEN 'empty line' ELSE 'not one JSON object' END AS reason
  FROM app_event_log WHERE NOT json_valid(line) OR line = ''
  UNION ALL
  SELECT log_seq, source_file, line, 'not one JSON object' AS reason
  FROM (SELECT * FROM app_event_log WHERE json_valid(line) AND line <> '') WHERE json_type(line) <> 'OBJECT'
), objs AS (
  SELECT log_seq, source_file, line,
         json_type(line, '$.nu') AS nu_t, json_extract_string(line, '$.nu') AS nu_s,
         json_type(line, '$.nu2') AS nu2_t, json_extract_string(line, '$.nu2') AS nu2_s
  FROM (SELECT * FROM app_event_log WHERE json_valid(line) AND line <> '') WHERE json_type(line) = 'OBJECT'
), bad_nu AS (
  SELECT log_seq, source_file, line,
    CASE WHEN NOT (nu_t IS NULL OR nu_t IN ('NULL', 'BIGINT', 'UBIGINT')
                   OR (nu_t = 'VARCHAR' AND regexp_full_match(nu_s, '[+-]?[0-9]+') AND TRY_CAST(nu_s AS INTEGER) IS NOT NULL))
              THEN 'nu is not a whole number'
         WHEN NOT (nu2_t IS NULL OR nu2_t IN ('NULL', 'BIGINT', 'UBIGINT')
                   OR (nu2_t = 'VARCHAR' AND regexp_full_match(nu2_s, '[+-]?[0-9]+') AND TRY_CAST(nu2_s AS INTEGER) IS NOT NULL))
              THEN 'nu2 is not a whole number'
    END AS reason
  FROM objs
)
SELECT log_seq, source_file, line, reason FROM bad_json
UNION ALL
SELECT log_seq, source_file, line, reason FROM bad_nu WHERE reason IS NOT NULL
"""
