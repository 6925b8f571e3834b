"""Reference SQL (DuckDB) for the text index in :mod:`streamtally.plans.search`."""

from streamtally.plans.feeds_sql import FILE_LINES
from streamtally.plans.sql_parts import WORD, lowered_sql

TEXT_SEARCH_INDEX_SQL = f"""
WITH {FILE_LINES},
words AS (
  SELECT path, line_no, unnest(regexp_extract_all({lowered_sql('line')}, '{WORD}+')) AS word FROM lines
),
counts AS (SELECT word, path, count(*) AS "count", min(line_no)::BIGINT AS first_line FROM words GROUP BY ALL)
SELECT word, path, "count", first_line,
       "count" / sum("count") OVER (PARTITION BY path)
       * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""
