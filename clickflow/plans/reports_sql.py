"""What the reports of ``reports`` return, as DuckDB SQL over views named like the raw tables."""

from clickflow.plans.reference_sql import POSITIVE_TRAFFIC

TRAFFIC_MONTHLY_BILL = r"""
WITH sums AS (SELECT domain, time - time % 300000 AS start, SUM(traffic) AS traffic
              FROM (""" + POSITIVE_TRAFFIC + r""") WHERE time BETWEEN 0 AND 253402300799999 GROUP BY ALL),
months AS (SELECT domain, CAST(date_trunc('month', make_timestamp(start * 1000)) AS DATE) AS month, traffic,
                  row_number() OVER (PARTITION BY domain, date_trunc('month', make_timestamp(start * 1000))
                                     ORDER BY traffic DESC) AS place FROM sums)
SELECT domain, month, SUM(traffic) AS total, MAX(traffic) AS peak,
       COALESCE(MAX(traffic) FILTER (place = day(last_day(month)) * 288 // 20 + 1), 0) AS billable
FROM months GROUP BY domain, month
"""

MEMBER_NAME_HISTORY = r"""
WITH rows AS (SELECT member_id, name, inserted_at, MIN(insert_seq) AS seq FROM member_inserts GROUP BY ALL),
marked AS (SELECT *, LAG(name) OVER w AS last_name, row_number() OVER w AS place FROM rows
           WINDOW w AS (PARTITION BY member_id ORDER BY seq))
SELECT member_id, CAST(row_number() OVER w AS INTEGER) AS version, name, inserted_at AS valid_from,
       LEAD(inserted_at) OVER w AS valid_to
FROM marked WHERE place = 1 OR name IS DISTINCT FROM last_name WINDOW w AS (PARTITION BY member_id ORDER BY seq)
"""

CUSTOMER_SCORES = r"""
WITH f AS (SELECT DISTINCT string_split(line, ',') AS f, line FROM purchase_log),
used AS (SELECT TRY_CAST(f[1] AS BIGINT) AS time, f[2] AS user_id, TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE) AS money
         FROM f WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')),
c AS (SELECT user_id, MAX(time) AS last_purchase, COUNT(*) AS purchases, round(SUM(money), 2) AS spent
      FROM used WHERE time IS NOT NULL AND money IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // COUNT(*) OVER () AS INTEGER) AS spend
FROM c
"""

_FILE_WORDS = r"""
WITH words AS (SELECT path, line_no, word FROM (
  SELECT path, line_no, UNNEST(regexp_split_to_array(lower(line),
    '[,\x{9}-\x{D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM word_lines) WHERE word <> '')
"""

FILE_KEYWORDS = _FILE_WORDS + r"""
, counts AS (SELECT path, word, COUNT(*) AS cnt, COUNT(*) OVER (PARTITION BY word) AS in_files FROM words GROUP BY path, word),
scored AS (SELECT *, round(cnt * ln((SELECT COUNT(DISTINCT path) FROM word_lines) / in_files), 6) AS score FROM counts)
SELECT path, CAST(rnk AS INTEGER) AS rnk, word, cnt, in_files, score FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rnk FROM scored) WHERE rnk <= 10
"""

TEXT_SEARCH_INDEX = _FILE_WORDS + r"""
SELECT word, path, COUNT(*) AS cnt, list_sort(list_distinct(list(line_no))) AS line_nos FROM words GROUP BY word, path
"""
