"""Reference SQL (DuckDB) for the attack reports in :mod:`streamtally.plans.attacks`."""

from streamtally.plans.sql_parts import PARSED_LOGS

# Links every failure to the next one of its user and of its address, then
# follows the links from each failure to all others.
LOGIN_INCIDENTS_SQL = f"""
WITH RECURSIVE {PARSED_LOGS},
numbered AS (
  SELECT *, row_number() OVER (ORDER BY event_time, "partition", "offset") AS n FROM fails
),
following AS (
  SELECT n, event_time, user_id AS name,
         lead(n) OVER w AS m, lead(event_time) OVER w AS next_time
  FROM numbered WHERE user_id <> '' WINDOW w AS (PARTITION BY user_id ORDER BY n)
  UNION ALL
  SELECT n, event_time, ip_address, lead(n) OVER w, lead(event_time) OVER w
  FROM numbered WHERE ip_address <> '' WINDOW w AS (PARTITION BY ip_address ORDER BY n)
),
near AS MATERIALIZED (SELECT n, m FROM following WHERE next_time - event_time <= INTERVAL 60 SECOND),
links AS MATERIALIZED (SELECT n, m FROM near UNION SELECT m, n FROM near),
reached AS (
  SELECT n AS origin, n FROM numbered
  UNION
  SELECT origin, links.m FROM reached JOIN links USING (n)
),
grouped AS (SELECT origin AS n, min(n) AS first FROM reached GROUP BY ALL)
SELECT any_value(f."partition") AS "partition", any_value(f."offset") AS "offset",
       min(x.event_time) AS incident_start, max(x.event_time) AS incident_end, count(*) AS failures,
       count(DISTINCT nullif(x.user_id, '')) AS users, count(DISTINCT nullif(x.ip_address, '')) AS addresses,
       CASE WHEN count(*) > 1 THEN 'alert' ELSE 'email' END AS route
FROM grouped g JOIN numbered x USING (n) JOIN numbered f ON f.n = g.first GROUP BY g.first
"""

# A failure can lock when its fourth predecessor is less than ten minutes
# older.  After a lock, only failures from its end on count towards the next.
LOCKOUT_POLICY_REPLAY_SQL = f"""
WITH RECURSIVE {PARSED_LOGS},
logins AS (
  SELECT user_id, event_time, action = 'login failed' AS failed,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, "partition", "offset") AS n
  FROM wf WHERE action IN ('login failed', 'login succeeded')
),
locking AS MATERIALIZED (
  SELECT * FROM (SELECT user_id, n, event_time, lag(event_time, 4) OVER (PARTITION BY user_id ORDER BY n) AS since
                 FROM logins WHERE failed)
  WHERE event_time - since < INTERVAL 10 MINUTE
),
locks AS (
  SELECT user_id, min(n) AS n, arg_min(event_time, n) AS locked_at FROM locking GROUP BY user_id
  UNION ALL
  SELECT l.user_id, min(c.n), arg_min(c.event_time, c.n)
  FROM locks l JOIN locking c ON c.user_id = l.user_id AND c.since >= l.locked_at + INTERVAL 10 MINUTE
  GROUP BY l.user_id
)
SELECT k.user_id, k.locked_at, count(l.n) FILTER (WHERE l.failed) AS refused_failures,
       count(l.n) FILTER (WHERE NOT l.failed) AS refused_successes
FROM locks k LEFT JOIN logins l
  ON l.user_id = k.user_id AND l.n > k.n AND l.event_time < k.locked_at + INTERVAL 10 MINUTE
GROUP BY k.user_id, k.locked_at
"""
