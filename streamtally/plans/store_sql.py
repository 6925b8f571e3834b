"""Reference SQL (DuckDB) for the result-table queries in :mod:`streamtally.plans.store`."""

from streamtally.plans.sql_parts import DECODED

WINDOWED_COUNTS_REPORT_SQL = """
SELECT time_window, word, "count" FROM windowed_counts ORDER BY time_window DESC
"""

TOP_WORDS_PER_WINDOW_SQL = """
SELECT * FROM (
  SELECT time_window, row_number() OVER (PARTITION BY time_window ORDER BY "count" DESC, word ASC)::INTEGER AS "rank",
         word, "count"
  FROM windowed_counts WHERE word IS NOT NULL
) WHERE "rank" <= 10
"""

HOURLY_WORD_ROLLUP_SQL = """
SELECT time_window - (time_window % 3600000 + 3600000) % 3600000 AS hour_window, word,
       sum("count")::BIGINT AS "count"
FROM windowed_counts WHERE word IS NOT NULL GROUP BY ALL
"""

STORED_COUNTS_INTEGRITY_SQL = """
WITH flagged AS (
  SELECT id, word, time_window, "count",
         count(*) OVER (PARTITION BY time_window, word) AS dups
  FROM windowed_counts
)
SELECT id, 'null_word' AS problem FROM flagged WHERE word IS NULL
UNION ALL SELECT id, 'duplicate_pair' FROM flagged WHERE word IS NOT NULL AND dups > 1
UNION ALL SELECT id, 'misaligned_window' FROM flagged WHERE (time_window % 10000 + 10000) % 10000 <> 0
UNION ALL SELECT id, 'non_positive_count' FROM flagged WHERE "count" < 1
"""

RECONCILE_STORED_COUNTS_SQL = f"""
WITH wrecs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", {DECODED} AS word
  FROM words WHERE value IS NOT NULL
),
stored AS (SELECT time_window, word, "count" AS stored_count FROM windowed_counts WHERE word IS NOT NULL),
windowed AS (SELECT epoch_ms("timestamp") // 10000 * 10000 AS time_window, word FROM wrecs),
computed AS (
  SELECT time_window, word, count(*) AS computed_count FROM windowed
  WHERE time_window IN (SELECT time_window FROM stored) GROUP BY ALL
)
SELECT coalesce(s.time_window, c.time_window) AS time_window, coalesce(s.word, c.word) AS word,
       s.stored_count, c.computed_count
FROM stored s FULL OUTER JOIN computed c ON s.time_window = c.time_window AND s.word = c.word
WHERE s.stored_count IS DISTINCT FROM c.computed_count
"""

COUNT_REGRESSIONS_SQL = """
WITH ups AS (SELECT DISTINCT ON (batch_id, seq) batch_id, seq, time_window, word, "count" FROM count_updates),
ordered AS (
  SELECT *, lag("count") OVER (PARTITION BY time_window, word ORDER BY batch_id, seq) AS previous_count
  FROM ups
)
SELECT * FROM ordered WHERE "count" < previous_count
"""

REPLAYED_BATCHES_SQL = """
SELECT batch_id, count(DISTINCT emitted_at) AS deliveries, count(DISTINCT seq) AS "rows",
       make_timestamp(epoch_us(min(emitted_at))) AS first_emitted,
       make_timestamp(epoch_us(max(emitted_at))) AS last_emitted
FROM count_updates GROUP BY ALL
HAVING count(DISTINCT emitted_at) > 1
"""

UPSERT_WINDOW_COUNTS_SQL = """
WITH ups AS (SELECT DISTINCT ON (batch_id, seq) * FROM count_updates),
latest AS (
  SELECT time_window, word, arg_max("count", (batch_id, seq)) AS "count" FROM ups GROUP BY ALL
)
SELECT time_window, word, "count" FROM latest
UNION ALL
SELECT s.time_window, s.word, s."count" FROM windowed_counts s
WHERE s.word IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.time_window = s.time_window AND l.word = s.word)
"""

RESULT_TABLE_VERSIONS_JOB_SQL = """
WITH days AS (SELECT batch_id, min(emitted_at)::DATE AS "day" FROM count_updates GROUP BY ALL),
ups AS (
  SELECT DISTINCT batch_id, seq, time_window, word, "count", "day", dense_rank() OVER (ORDER BY "day")::INTEGER AS version
  FROM count_updates JOIN days USING (batch_id)
),
touched AS (SELECT DISTINCT version, "day", time_window, word FROM ups),
totals AS (
  SELECT t.version, t."day", time_window, word,
         arg_max(u."count", (u.batch_id, u.seq)) FILTER (WHERE u.version < t.version) AS before,
         arg_max(u."count", (u.batch_id, u.seq)) AS "count"
  FROM touched t JOIN ups u USING (time_window, word) WHERE u.version <= t.version GROUP BY ALL
),
stored AS (SELECT time_window, word, arg_max("count", id) AS stored_count FROM windowed_counts GROUP BY ALL)
SELECT version, "day", time_window, word, coalesce(before, stored_count) AS previous_count, "count"
FROM totals LEFT JOIN stored USING (time_window, word) WHERE previous_count IS DISTINCT FROM "count"
"""

# Every stored or updated count of a word and window with the one before and the last one.
COUNT_HISTORY = """
history AS (
  SELECT time_window, word, arg_max("count", id) AS "count", -1 AS batch_id, -1 AS seq
  FROM windowed_counts WHERE word IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT time_window, word, "count", batch_id, seq
  FROM (SELECT DISTINCT ON (batch_id, seq) * FROM count_updates) WHERE word IS NOT NULL
),
ordered AS (
  SELECT *, lag("count") OVER pair AS previous, last_value("count") OVER (pair
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_count
  FROM history WINDOW pair AS (PARTITION BY time_window, word ORDER BY batch_id, seq)
)"""

LOST_COUNT_RECOVERY_JOB_SQL = f"""
WITH {COUNT_HISTORY}
SELECT time_window, word, last_count, (last_count + sum(previous))::BIGINT AS recovered_count, count(*) AS losses
FROM ordered WHERE "count" < previous GROUP BY time_window, word, last_count
"""
