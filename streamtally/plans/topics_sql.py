"""Reference SQL (DuckDB) for the topic reports in :mod:`streamtally.plans.topics`."""

from streamtally.plans.sql_parts import DECODED, STRIP, WORD, lowered_sql

ALL_TOPICS = """
all_recs AS (
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM loglines
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM textlines
  UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM words
)"""

TOPIC_PARTITION_STATS_SQL = f"""
WITH {ALL_TOPICS},
per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies, bool_or(value IS NULL) AS null_value,
         bool_or(value IS NOT NULL AND try(decode(value)) IS NULL) AS bad,
         min("timestamp") AS ts
  FROM all_recs GROUP BY ALL
)
SELECT topic, "partition", count(*) AS records, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE null_value) AS tombstones, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       make_timestamp(epoch_us(min(ts))) AS min_ts, make_timestamp(epoch_us(max(ts))) AS max_ts,
       count(*) FILTER (WHERE bad) AS invalid_utf8
FROM per_offset GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
WITH {ALL_TOPICS},
ranges AS (SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset
           FROM all_recs GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
commits AS (SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset
            FROM consumer_offsets GROUP BY ALL)
SELECT g.group_id, g.topic, r."partition", c.committed_offset, r.start_offset, r.end_offset,
       greatest(r.end_offset - greatest(coalesce(c.committed_offset, r.start_offset), r.start_offset), 0) AS lag
FROM groups g JOIN ranges r ON r.topic = g.topic
LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = r."partition"
"""

LATE_RECORD_REPORT_SQL = f"""
WITH {ALL_TOPICS},
recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM all_recs),
timed AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_us
  FROM recs
)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       make_timestamp(stream_us) AS stream_time,
       (stream_us - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM timed WHERE stream_us - epoch_us("timestamp") > 60000000
"""

RETRY_DUPLICATE_REPORT_SQL = f"""
WITH {ALL_TOPICS},
recs AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM all_recs
         WHERE value IS NOT NULL)
SELECT topic, arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset, count(*) AS copies
FROM recs GROUP BY topic, key, value, "timestamp"
HAVING count(*) >= 2
"""

WORD_TOPIC_QUARANTINE_SQL = f"""
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM words),
decoded AS (SELECT *, CASE WHEN value IS NOT NULL THEN {DECODED} END AS text FROM recs),
checked AS (
  SELECT "partition", "offset", text AS value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
              WHEN text <> '' AND NOT regexp_full_match(text, '{WORD}+') THEN 'not_one_word'
              WHEN {lowered_sql('text')} <> text THEN 'not_lower_case' END AS reason
  FROM decoded
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

TEXTLINE_QUALITY_REPORT_SQL = f"""
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM textlines),
decoded AS (SELECT *, CASE WHEN value IS NOT NULL THEN {DECODED} END AS text FROM recs),
checked AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NULL THEN 'null'
              WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
              WHEN trim(text, {STRIP}) = '' THEN 'blank'
              WHEN trim(text, {STRIP}) <> text THEN 'untrimmed' END AS reason,
         length(text)::BIGINT AS chars
  FROM decoded
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
