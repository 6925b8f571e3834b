"""Reference SQL (DuckDB) for the streaming jobs' results (:mod:`streamtally.plans.jobs`)."""

from streamtally.plans.feeds_sql import TEXT_FILE_FEED_JOB_SQL
from streamtally.plans.logins_sql import FAILED_LOGIN_UPDATES_SQL
from streamtally.plans.sql_parts import records, tokens_sql
from streamtally.plans.store_sql import COUNT_HISTORY
from streamtally.plans.words_sql import TEXT_TOKENS, WORD_RECORDS

TOKENIZER_JOB_SQL = f"""
WITH {TEXT_TOKENS}
SELECT "partition", "offset", position::INTEGER AS position, word,
       make_timestamp(epoch_us("timestamp")) AS ts
FROM toks
"""

UPSERTED = """
SELECT time_window, word, "count" FROM counts
UNION ALL
SELECT s.time_window, s.word, s."count" FROM windowed_counts s
WHERE s.word IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM counts c WHERE c.time_window = s.time_window AND c.word = s.word)
"""

WORD_COUNT_JOB_SQL = f"""
WITH {WORD_RECORDS},
counts AS (SELECT time_window, word, count(*) AS "count" FROM wwords GROUP BY ALL)
{UPSERTED}
"""

WORD_COUNT_RESEED_JOB_SQL = f"""
WITH {COUNT_HISTORY},
totals AS (
  SELECT time_window, word, any_value(last_count) + coalesce(sum(previous) FILTER (WHERE "count" < previous), 0) AS n
  FROM ordered GROUP BY ALL
),
recs AS ({records('words')}),
commits AS (
  SELECT topic, "partition", max(committed_offset) AS committed_offset FROM consumer_offsets
  WHERE group_id = 'word-counter' GROUP BY ALL
),
resumed AS (
  SELECT epoch_ms(r."timestamp") // 10000 * 10000 AS time_window, r.text AS word, count(*) AS n
  FROM recs r LEFT JOIN commits c ON c.topic = r.topic AND c."partition" = r."partition"
  WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset GROUP BY ALL
)
SELECT time_window, word, sum(n)::BIGINT AS "count"
FROM (SELECT * FROM totals UNION ALL SELECT * FROM resumed) GROUP BY ALL
"""

TEXT_WORD_COUNT_JOB_SQL = f"""
WITH {TEXT_TOKENS},
counts AS (SELECT epoch_ms("timestamp") // 10000 * 10000 AS time_window, word, count(*) AS "count"
           FROM toks GROUP BY ALL)
{UPSERTED}
"""

INBOX_WORD_COUNT_JOB_SQL = f"""
WITH published AS ({TEXT_FILE_FEED_JOB_SQL}),
toks AS (
  SELECT epoch_ms(modified_at) // 10000 * 10000 AS time_window, unnest({tokens_sql('value')}) AS word
  FROM published JOIN text_files USING (path)
)
SELECT time_window, word, count(*) AS "count" FROM toks GROUP BY ALL
"""

FAILED_LOGIN_JOB_SQL = FAILED_LOGIN_UPDATES_SQL

LOGIN_NOTIFICATION_JOB_SQL = f"""
SELECT "key", time_window, "count", route,
       CASE route WHEN 'alert'
            THEN 'Too many login failures for ' || "key" || ', count: ' || "count" || '. Alerting to on-call.'
            ELSE 'Hello, our realtime anomaly detector has detected an issue for ' || "key" || ' with ' || "count"
                 || ' failed login attempts' END AS "text"
FROM ({FAILED_LOGIN_UPDATES_SQL})
"""

TOPIC_ARCHIVE_JOB_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT topic, make_timestamp(epoch_us("timestamp"))::DATE AS day, "partition", "offset",
       "key", value, "timestamp"
FROM {table}""" for table in ("textlines", "words", "loglines"))
