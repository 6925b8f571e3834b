"""SQL fragments (DuckDB dialect) shared by the reference queries.

The reference queries restate what each Spark query returns in plain SQL over
the same tables, registered as views under their table names; the tests run
them in DuckDB and compare.  DuckDB's ``decode`` rejects invalid UTF-8, so
values that fail it are rebuilt from their escaped form with one U+FFFD per
undecodable byte.  DuckDB's ``lower`` uses simple case mappings, so a capital
sigma that ends a word is turned into a final sigma, and a dotted capital I
into i with a combining dot, before lower-casing.
"""

# Characters stripped from both ends of a line: space, tab, LF, VT, FF, CR, NUL.
STRIP = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(0)"

# Hex patterns of the well-formed UTF-8 byte sequences (RFC 3629).
_UTF8_HEX = ("[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
             "|E[1-9A-CEF](?:[89AB][0-9A-F]){2}|ED[89][0-9A-F][89AB][0-9A-F]"
             "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}|F[1-3](?:[89AB][0-9A-F]){3}"
             "|F48[0-9A-F](?:[89AB][0-9A-F]){2}")
# A value that is not valid UTF-8 is rebuilt byte by byte from its hex form:
# well-formed sequences are kept, every other byte becomes U+FFFD (EFBFBD).
DECODED = ("coalesce(try(decode(value)), decode(unhex(regexp_replace(regexp_replace("
           f"regexp_replace(hex(value), '({_UTF8_HEX})|([0-9A-F]{{2}})', '\\1<\\2>', 'g'),"
           " '<>', '', 'g'), '<[0-9A-F]{2}>', 'EFBFBD', 'g'))))")

# Word characters: letters, marks, decimal digits, letter numbers, connector punctuation.
WORD = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]"

# Characters skipped when deciding whether a capital sigma ends a word (the
# apostrophe is doubled for the SQL literal).
_IGNORABLE = r"\p{Mn}\p{Me}\p{Lm}\p{Sk}\p{Cf}''’.:·"
_FINAL_SIGMA = (r"(\p{L}[" + _IGNORABLE + r"]*)Σ([" + _IGNORABLE + r"]*)([^\p{L}" + _IGNORABLE
                + r"]|$)")


def lowered_sql(v: str) -> str:
    """SQL lower-casing of ``v`` with the final-sigma rule."""
    sigma = f"regexp_replace({v}, '{_FINAL_SIGMA}', '\\1ς\\2\\3', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


def tokens_sql(v: str) -> str:
    """SQL list of the tokens of the text expression ``v``."""
    low = lowered_sql(v)
    runs = f"regexp_extract_all({low}, '{WORD}+')"
    return (f"CASE WHEN {low} = '' THEN [''] "
            f"WHEN len({runs}) > 0 AND NOT regexp_matches({low}, '^{WORD}') "
            f"THEN list_prepend('', {runs}) ELSE {runs} END")


def records(table: str) -> str:
    """Distinct non-null records of a topic with decoded ``text``."""
    return (f'SELECT DISTINCT topic, "partition", "offset", "timestamp", {DECODED} AS text '
            f"FROM {table} WHERE value IS NOT NULL")


LOG_LINE = (r"^user_id: (.*?) \| timestamp: (.*?) \| ip_address: (.*?) \| action: (.*?)"
            r" \| message: (.*)$")
TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"

# Every distinct non-null log record with its parsed fields (null when malformed).
PARSED_LOGS = f"""
recs AS ({records('loglines')}),
stripped AS (SELECT *, trim(text, {STRIP}) AS s FROM recs),
matched AS (
  SELECT *, regexp_matches(s, '{LOG_LINE}', 's') AS m,
         regexp_extract(s, '{LOG_LINE}', ['u', 't', 'a', 'x', 'msg'], 's') AS f
  FROM stripped
),
timed AS (
  SELECT *, CASE WHEN m AND regexp_full_match(f.t, '{TIME_SHAPE}')
                 THEN try_strptime(f.t, '%Y-%m-%d %H:%M:%S %z') END AS et
  FROM matched
),
parsed AS (
  SELECT "partition", "offset", "timestamp", text, et IS NOT NULL AS well_formed,
         CASE WHEN et IS NOT NULL THEN f.u END AS user_id,
         CASE WHEN et IS NOT NULL THEN make_timestamp(epoch_us(et)) END AS event_time,
         CASE WHEN et IS NOT NULL THEN f.a END AS ip_address,
         CASE WHEN et IS NOT NULL THEN f.x END AS action,
         CASE WHEN et IS NOT NULL THEN f.msg END AS message
  FROM timed
),
wf AS (SELECT * FROM parsed WHERE well_formed),
fails AS (SELECT * FROM wf WHERE action = 'login failed')"""

# Text-search failures of the streaming detector, keyed by the first field.
TEXT_FAILURES = f"""
recs AS ({records('loglines')}),
failures AS (
  SELECT "partition", "offset", "timestamp", split_part(text, '|', 1) AS "key",
         epoch_ms("timestamp") // 10000 * 10000 AS time_window
  FROM recs WHERE contains(text, 'login failed')
)"""
