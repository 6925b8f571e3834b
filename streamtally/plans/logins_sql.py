"""Reference SQL (DuckDB) for the login queries in :mod:`streamtally.plans.logins`."""

from streamtally.plans.sql_parts import DECODED, PARSED_LOGS, TEXT_FAILURES

FAILED_LOGIN_UPDATES_SQL = f"""
WITH {TEXT_FAILURES},
updates AS (
  SELECT "key", time_window,
         row_number() OVER (PARTITION BY "key", time_window ORDER BY "partition", "offset") AS "count"
  FROM failures
)
SELECT "key", time_window, "count", CASE WHEN "count" > 1 THEN 'alert' ELSE 'email' END AS route
FROM updates
"""

ALERT_MESSAGES_SQL = f"""
WITH {TEXT_FAILURES},
updates AS (
  SELECT "key", time_window,
         row_number() OVER (PARTITION BY "key", time_window ORDER BY "partition", "offset") AS "count"
  FROM failures
)
SELECT "key", time_window, "count",
       'Too many login failures for ' || "key" || ', count: ' || "count" || '. Alerting to on-call.' AS message
FROM updates WHERE "count" > 1
"""

EMAIL_MESSAGES_SQL = f"""
WITH {TEXT_FAILURES}
SELECT DISTINCT "key", time_window, 1::BIGINT AS "count", 'example@example.com' AS sender,
       'security@example.com' AS recipient, 'Anomaly detected for 1' AS subject,
       'Hello, our realtime anomaly detector has detected an issue for ' || "key"
       || ' with 1 failed login attempts' AS body
FROM failures
"""

ALERT_SUMMARY_PER_KEY_DAY_SQL = f"""
WITH {TEXT_FAILURES},
per_window AS (SELECT "key", time_window, count(*) AS n FROM failures GROUP BY ALL)
SELECT "key", DATE '1970-01-01' + (time_window // 86400000)::INTEGER AS day,
       count(*) AS windows, count(*) FILTER (WHERE n >= 2) AS alert_windows,
       count(*) AS emails, sum(n - 1)::BIGINT AS alerts,
       min(time_window) FILTER (WHERE n >= 2) AS first_alert
FROM per_window GROUP BY ALL
"""

COALESCED_FAILURE_UPDATES_SQL = f"""
WITH {TEXT_FAILURES},
per_commit AS (
  SELECT "key", time_window, (epoch_us("timestamp") // 1000000 + 1) * 1000000 AS commit_us,
         count(*) AS m
  FROM failures GROUP BY ALL
),
totals AS (
  SELECT *, sum(m) OVER (PARTITION BY "key", time_window ORDER BY commit_us) AS "count"
  FROM per_commit
)
SELECT make_timestamp(commit_us) AS commit_end, "key", time_window, "count"::BIGINT AS "count",
       CASE WHEN "count" > 1 THEN 'alert' ELSE 'email' END AS route
FROM totals
"""

LATE_FAILURE_COUNT_SQL = f"""
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp",
         {DECODED} AS text
  FROM loglines WHERE value IS NOT NULL
),
timed AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_us
  FROM recs
),
failures AS (
  SELECT split_part(text, '|', 1) AS "key", epoch_ms("timestamp") // 10000 * 10000 AS time_window,
         stream_us
  FROM timed WHERE contains(text, 'login failed')
)
SELECT "key", time_window, count(*) AS "count"
FROM failures
WHERE stream_us IS NULL OR (time_window + 10000) * 1000 > stream_us - 86400000000
GROUP BY ALL
"""

EVENT_FAILED_LOGIN_UPDATES_SQL = """
WITH failures AS (
  SELECT event_id, 'user_id: u' || user_id || ' ' AS "key",
         epoch_ms(ts) // 86400000 * 86400000 AS time_window
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type = 'error'
),
updates AS (
  SELECT "key", time_window,
         row_number() OVER (PARTITION BY "key", time_window ORDER BY event_id) AS "count"
  FROM failures
)
SELECT "key", time_window, "count", CASE WHEN "count" > 1 THEN 'alert' ELSE 'email' END AS route
FROM updates
"""

PARSE_LOG_LINES_SQL = f"""
WITH {PARSED_LOGS}
SELECT "partition", "offset", user_id, event_time, ip_address, action, message,
       NOT well_formed AS malformed
FROM parsed
"""

PARSED_FAILED_LOGIN_UPDATES_SQL = f"""
WITH {PARSED_LOGS},
updates AS (
  SELECT user_id, epoch_ms(event_time) // 10000 * 10000 AS time_window,
         row_number() OVER (PARTITION BY user_id, epoch_ms(event_time) // 10000
                            ORDER BY "partition", "offset") AS "count"
  FROM fails
)
SELECT user_id, time_window, "count", CASE WHEN "count" > 1 THEN 'alert' ELSE 'email' END AS route
FROM updates
"""

DAILY_FAILURES_PER_USER_SQL = f"""
WITH {PARSED_LOGS}
SELECT user_id, DATE '1970-01-01' + (epoch_us(event_time) // 86400000000)::INTEGER AS day,
       count(*) AS failures, count(DISTINCT ip_address) AS distinct_ips
FROM fails GROUP BY ALL
"""

TOP_FAILING_USERS_SQL = f"""
WITH {PARSED_LOGS},
per_user AS (SELECT user_id, count(*) AS failures FROM fails GROUP BY ALL)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY failures DESC, user_id ASC)::INTEGER AS "rank", user_id, failures
  FROM per_user
) WHERE "rank" <= 20
"""

FAILURES_PER_IP_SQL = f"""
WITH {PARSED_LOGS}
SELECT ip_address, count(*) AS failures, count(DISTINCT user_id) AS distinct_users,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM fails GROUP BY ALL
"""

FAILURES_PER_SUBNET_SQL = f"""
WITH {PARSED_LOGS},
parts AS (
  SELECT user_id, regexp_extract(ip_address, '^([0-9]+)\\.([0-9]+)\\.([0-9]+)\\.([0-9]+)$',
                                 ['a', 'b', 'c', 'd']) AS p,
         regexp_full_match(ip_address, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') AS shaped
  FROM fails
),
nums AS (
  SELECT user_id,
         CASE WHEN length(ltrim(p.a, '0')) <= 3 THEN coalesce(nullif(ltrim(p.a, '0'), ''), '0')::INTEGER END AS a,
         CASE WHEN length(ltrim(p.b, '0')) <= 3 THEN coalesce(nullif(ltrim(p.b, '0'), ''), '0')::INTEGER END AS b,
         CASE WHEN length(ltrim(p.c, '0')) <= 3 THEN coalesce(nullif(ltrim(p.c, '0'), ''), '0')::INTEGER END AS c,
         CASE WHEN length(ltrim(p.d, '0')) <= 3 THEN coalesce(nullif(ltrim(p.d, '0'), ''), '0')::INTEGER END AS d
  FROM parts WHERE shaped
)
SELECT a || '.' || b || '.' || c || '.0/24' AS subnet, count(*) AS failures,
       count(DISTINCT a || '.' || b || '.' || c || '.' || d) AS distinct_ips,
       count(DISTINCT user_id) AS distinct_users
FROM nums WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255
GROUP BY ALL
"""

USER_LOGIN_PROFILE_SQL = f"""
WITH {PARSED_LOGS}
SELECT user_id, count(*) AS logins, count(*) FILTER (WHERE action = 'login failed') AS failures,
       (count(*) FILTER (WHERE action = 'login failed'))::DOUBLE / count(*) AS failure_ratio,
       count(DISTINCT ip_address) AS distinct_ips, min(event_time) AS first_login,
       max(event_time) AS last_login
FROM wf GROUP BY ALL
"""

SUCCESS_AFTER_FAILURES_SQL = f"""
WITH {PARSED_LOGS},
succ AS (SELECT * FROM wf WHERE action = 'login succeeded')
SELECT s."partition", s."offset", s.user_id, s.event_time, s.ip_address,
       count(*) AS prior_failures
FROM succ s JOIN fails f
  ON f.user_id = s.user_id AND f.event_time >= s.event_time - INTERVAL 10 MINUTE
 AND f.event_time < s.event_time
GROUP BY ALL
HAVING count(*) >= 3
"""

FAILURE_SESSIONS_SQL = f"""
WITH {PARSED_LOGS},
gaps AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                   > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new_session
  FROM fails
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS failures
FROM numbered GROUP BY user_id, sid
"""

SLIDING_FAILURE_COUNT_SQL = f"""
WITH {PARSED_LOGS},
starts AS (
  SELECT user_id, (epoch_us(event_time) // 10000000 - k) * 10000000 AS start_us
  FROM fails, range(0, 6) t(k)
)
SELECT user_id, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + 60000000) AS window_end, count(*) AS failures
FROM starts GROUP BY ALL
"""

SPRAYING_IPS_SQL = f"""
WITH {PARSED_LOGS}
SELECT ip_address, make_timestamp(epoch_us(event_time) // 600000000 * 600000000) AS window_start,
       count(DISTINCT user_id) AS distinct_users, count(*) AS failures
FROM fails GROUP BY ALL
HAVING count(DISTINCT user_id) >= 5
"""

USER_FAILURE_BASELINE_SQL = f"""
WITH {PARSED_LOGS},
span AS (
  SELECT max(epoch_us(event_time) // 3600000000) - min(epoch_us(event_time) // 3600000000) + 1 AS h
  FROM wf
),
per_hour AS (
  SELECT user_id, epoch_us(event_time) // 3600000000 AS hr, count(*) AS failures
  FROM fails GROUP BY ALL
),
stats AS (
  SELECT p.*, sum(failures) OVER (PARTITION BY user_id) / span.h AS mean,
         sqrt(greatest(sum(failures * failures) OVER (PARTITION BY user_id) / span.h
                       - pow(sum(failures) OVER (PARTITION BY user_id) / span.h, 2), 0)) AS stddev
  FROM per_hour p, span
)
SELECT user_id, make_timestamp(hr * 3600000000) AS hour_start, failures, mean, stddev
FROM stats WHERE failures > mean + 3 * stddev
"""

LONGEST_FAILURE_STREAK_SQL = f"""
WITH {PARSED_LOGS},
lines AS (
  SELECT user_id, event_time, action,
         sum(CASE WHEN action = 'login succeeded' THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id
  FROM wf WHERE action IN ('login failed', 'login succeeded')
),
streaks AS (
  SELECT user_id, streak_id, count(*) AS n, min(event_time) AS start
  FROM lines WHERE action = 'login failed' GROUP BY ALL
)
SELECT user_id, arg_max(n, (n, -epoch_us(start))) AS longest_streak,
       arg_max(start, (n, -epoch_us(start))) AS streak_start
FROM streaks GROUP BY ALL
"""

CLOCK_SKEW_REPORT_SQL = f"""
WITH {PARSED_LOGS},
skews AS (
  SELECT "partition", "offset", user_id, event_time, make_timestamp(epoch_us("timestamp")) AS record_time,
         epoch_us(event_time) // 1000000 - epoch_us("timestamp") // 1000000 AS skew_seconds
  FROM wf
)
SELECT * FROM skews WHERE abs(skew_seconds) > 60
"""

LOGIN_OUTCOMES_PER_HOUR_SQL = f"""
WITH {PARSED_LOGS}
SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE NOT well_formed) AS malformed,
       count(*) FILTER (WHERE well_formed AND action = 'login failed') AS failed,
       count(*) FILTER (WHERE well_formed AND action = 'login succeeded') AS succeeded,
       count(*) FILTER (WHERE well_formed AND action NOT IN ('login failed', 'login succeeded')) AS other
FROM parsed GROUP BY ALL
"""

ATTACKED_ACCOUNTS_REPORT_SQL = f"""
WITH {PARSED_LOGS},
gaps AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY ip_address ORDER BY event_time)
                     > INTERVAL 10 MINUTE, true)::INTEGER AS starts
  FROM fails
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip_address ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM gaps
),
attacks AS (
  SELECT ip_address, min(event_time) AS attack_start, max(event_time) + INTERVAL 10 MINUTE AS until
  FROM numbered GROUP BY ip_address, n HAVING count(DISTINCT user_id) >= 5
)
SELECT a.ip_address, attack_start, user_id, count(*) FILTER (WHERE action = 'login failed') AS failures,
       count(*) FILTER (WHERE action = 'login succeeded') AS successes
FROM wf JOIN attacks a ON wf.ip_address = a.ip_address AND event_time BETWEEN attack_start AND until
WHERE action IN ('login failed', 'login succeeded') GROUP BY ALL
"""
