"""Reference SQL (DuckDB) for the feeders in :mod:`streamtally.plans.feeds`."""

from streamtally.plans.sql_parts import STRIP

FILE_LINES = f"""
split AS (
  SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
                    WHEN suffix(content, chr(10)) THEN list_slice(string_split(content, chr(10)), 1,
                                                                  len(string_split(content, chr(10))) - 1)
                    ELSE string_split(content, chr(10)) END AS pieces
  FROM text_files
),
lines AS (
  SELECT path, unnest(pieces) AS line, generate_subscripts(pieces, 1) - 1 AS line_no FROM split
)"""

LINE_TALLY_SQL = f"""
WITH {FILE_LINES},
tally AS (
  SELECT path, count(*) FILTER (WHERE trim(line, {STRIP}) <> '') AS published,
         count(*) FILTER (WHERE trim(line, {STRIP}) = '') AS dropped
  FROM lines GROUP BY ALL
)
SELECT f.path, coalesce(t.published, 0) AS published, coalesce(t.dropped, 0) AS dropped
FROM text_files f LEFT JOIN tally t USING (path)
"""

TEXT_FILE_FEED_JOB_SQL = f"""
WITH {FILE_LINES}
SELECT path, line_no::BIGINT AS line_no, trim(line, {STRIP}) AS value
FROM lines WHERE trim(line, {STRIP}) <> ''
"""

LOG_FEED_JOB_SQL = """
SELECT event_id,
       'user_id: u' || user_id || ' | timestamp: ' || strftime(ts, '%Y-%m-%d %H:%M:%S')
       || ' +0000 | ip_address: 10.0.' || ((user_id % 256 + 256) % 256) || '.'
       || ((event_id % 256 + 256) % 256) || ' | action: '
       || CASE WHEN event_type = 'error' THEN 'login failed' ELSE 'login succeeded' END
       || ' | message: ' || event_type AS value
FROM events
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
"""

# What the topic feed publishes; partitions and offsets are free.
TOPIC_FEED_MESSAGES_SQL = f"""
SELECT (SELECT any_value(topic) FROM textlines) AS topic, value FROM ({TEXT_FILE_FEED_JOB_SQL})
UNION ALL
SELECT (SELECT any_value(topic) FROM loglines), value FROM ({LOG_FEED_JOB_SQL})
"""
