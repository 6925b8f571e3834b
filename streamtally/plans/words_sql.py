"""Reference SQL (DuckDB) for the word queries in :mod:`streamtally.plans.words`."""

from streamtally.plans.sql_parts import STRIP, records, tokens_sql

# One row per token of every distinct non-null text line.
TEXT_TOKENS = f"""
recs AS ({records('textlines')}),
tokenized AS (SELECT *, {tokens_sql('text')} AS t FROM recs),
toks AS (
  SELECT "partition", "offset", "timestamp", unnest(t) AS word,
         generate_subscripts(t, 1) - 1 AS position
  FROM tokenized
)"""

WORD_RECORDS = f"""
wrecs AS ({records('words')}),
wwords AS (SELECT "partition", "offset", "timestamp", text AS word,
                  epoch_ms("timestamp") // 10000 * 10000 AS time_window FROM wrecs)"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH {TEXT_TOKENS}
SELECT epoch_ms("timestamp") // 10000 * 10000 AS time_window, word, count(*) AS "count"
FROM toks GROUP BY ALL
"""

TOTAL_WORD_FREQUENCY_SQL = f"""
WITH {TEXT_TOKENS}
SELECT word, count(*) AS "count", count(DISTINCT ("partition", "offset")) AS lines
FROM toks GROUP BY ALL
"""

WORD_FIRST_SEEN_SQL = f"""
WITH {TEXT_TOKENS}
SELECT word, make_timestamp(min(epoch_us("timestamp"))) AS first_seen,
       make_timestamp(max(epoch_us("timestamp"))) AS last_seen,
       count(DISTINCT ("partition", "offset")) AS lines
FROM toks GROUP BY ALL
"""

VOCABULARY_GROWTH_SQL = f"""
WITH {TEXT_TOKENS},
per_hour AS (SELECT epoch_us("timestamp") // 3600000000 AS hr, count(*) AS tokens FROM toks GROUP BY ALL),
firsts AS (SELECT word, min(epoch_us("timestamp")) // 3600000000 AS hr FROM toks GROUP BY ALL),
news AS (SELECT hr, count(*) AS new_words FROM firsts GROUP BY ALL)
SELECT make_timestamp(p.hr * 3600000000) AS hour_start, p.tokens,
       coalesce(n.new_words, 0)::BIGINT AS new_words,
       (sum(coalesce(n.new_words, 0)) OVER (ORDER BY p.hr))::BIGINT AS vocabulary
FROM per_hour p LEFT JOIN news n USING (hr)
"""

WINDOWED_BIGRAM_COUNT_SQL = f"""
WITH recs AS ({records('textlines')}),
tokenized AS (SELECT "timestamp", {tokens_sql('text')} AS t FROM recs),
pairs AS (
  SELECT "timestamp", t[i] AS "first", t[i + 1] AS "second"
  FROM (SELECT *, unnest(generate_series(1, len(t) - 1)) AS i FROM tokenized WHERE len(t) >= 2)
)
SELECT epoch_ms("timestamp") // 10000 * 10000 AS time_window, "first", "second", count(*) AS "count"
FROM pairs GROUP BY ALL
"""

APPROX_TOP_WORDS_SQL = f"""
WITH {TEXT_TOKENS},
counts AS (SELECT word, count(*) AS c FROM toks GROUP BY ALL)
SELECT word, c::DOUBLE AS "count" FROM counts
WHERE c >= 0.01 * (SELECT sum(c) FROM counts)
"""

COALESCED_WORD_UPDATES_SQL = f"""
WITH {WORD_RECORDS},
per_commit AS (
  SELECT time_window, word, (epoch_us("timestamp") // 1000000 + 1) * 1000000 AS commit_us, count(*) AS m
  FROM wwords GROUP BY ALL
)
SELECT make_timestamp(commit_us) AS commit_end, time_window, word,
       (sum(m) OVER (PARTITION BY time_window, word ORDER BY commit_us))::BIGINT AS "count"
FROM per_commit
"""

LATE_WORD_COUNT_SQL = f"""
WITH {WORD_RECORDS},
timed AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_us
  FROM wwords
)
SELECT time_window, word, count(*) AS "count"
FROM timed
WHERE stream_us IS NULL OR (time_window + 10000) * 1000 > stream_us - 86400000000
GROUP BY ALL
"""

DOCUMENT_WORD_COUNT_SQL = f"""
WITH raw AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no
  FROM documents WHERE text IS NOT NULL
),
lines AS (
  SELECT (1704067200 + doc_id + line_no) * 1000 AS ts_ms, trim(line, {STRIP}) AS value FROM raw
),
words AS (
  SELECT ts_ms, unnest({tokens_sql('value')}) AS word FROM lines WHERE value <> ''
)
SELECT ts_ms // 10000 * 10000 AS time_window, word, count(*) AS "count"
FROM words GROUP BY ALL
"""

TRENDING_WORDS_SQL = f"""
WITH {TEXT_TOKENS},
hourly AS (SELECT word, epoch_us("timestamp") // 3600000000 AS hr, count(*) AS c FROM toks GROUP BY ALL)
SELECT h.word, make_timestamp(h.hr * 3600000000) AS hour_start, h.c AS "count",
       coalesce(p.c, 0) AS previous
FROM hourly h LEFT JOIN hourly p ON p.word = h.word AND p.hr = h.hr - 1
WHERE h.c >= 20 AND h.c >= 5 * coalesce(p.c, 0)
"""
