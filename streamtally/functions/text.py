"""Text expressions: UTF-8 repair, stripping and the Unicode word tokenizer.

All of these are built-in Spark expressions, so they run inside the JVM and
whole-stage code generation; no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends of a line: space, tab, LF, VT, FF, CR, NUL.
STRIP_CHARS = " \t\n\x0b\x0c\r\x00"

# Word characters: Unicode letters, marks, decimal digits, letter numbers and
# connector punctuation.  Everything else separates words.
WORD_CLASS = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}"
WORD_RUN = f"[{WORD_CLASS}]+"
_STARTS_WITH_WORD = f"^[{WORD_CLASS}]"
_ONE_WORD = f"^[{WORD_CLASS}]+\\z"


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def strip_blanks(col: Column | str, chars: str = STRIP_CHARS) -> Column:
    """Strip the given characters (default: ASCII white space and NUL) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(chars))


def is_blank(col: Column | str) -> Column:
    """True when nothing is left after stripping."""
    return strip_blanks(col) == F.lit("")


def is_one_word(col: Column | str) -> Column:
    """True when the whole string is a single run of word characters."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(_ONE_WORD)


def split_lines(content: str) -> Column:
    """LF-separated lines of a text column as an array.

    A final LF ends the last line without starting a new one, and an empty
    text has no lines.
    """
    pieces = F.split(content, "\n", -1)
    return (F.when(F.col(content) == F.lit(""), F.array().cast("array<string>"))
            .when(F.col(content).endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1))
            .otherwise(pieces))


def file_lines(text_files: DataFrame, *keep: str) -> DataFrame:
    """File contents split into lines numbered from 0: path, line_no, line, blank
    and the columns in ``keep``."""
    return (text_files.select("path", *keep, F.posexplode(split_lines("content")).alias("line_no", "line"))
            .withColumn("line_no", F.col("line_no").cast("long"))
            .withColumn("blank", strip_blanks("line") == F.lit("")))


def tokens(col: Column | str) -> Column:
    """Lower-case a line and split it into words, as an array of strings.

    The words are the maximal runs of word characters, in order, duplicates
    kept.  Like a regex split on non-word runs, a line that starts with a
    separator and has at least one word yields a leading empty token, and an
    empty line yields a single empty token; trailing separators yield nothing.
    ``"*** Start"`` gives ``["", "start"]``, ``"***"`` gives ``[]``.
    A null line gives null, which explodes to no rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(c)
    runs = F.regexp_extract_all(low, F.lit(WORD_RUN), 0)
    leading_empty = (low == F.lit("")) | ((F.size(runs) > 0) & ~low.rlike(_STARTS_WITH_WORD))
    return F.when(leading_empty, F.array_prepend(runs, F.lit(""))).otherwise(runs)
