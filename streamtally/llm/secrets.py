"""Find credentials in documents: known forms, and strings that look random.

Known forms are assignments (``password = ...``), access keys and long
hexadecimal strings.  Besides, every long token is put to a battery of
randomness tests under the encoding its characters suggest: chi-squared
uniformity over the alphabet, a runs test around the alphabet's middle, and
lag-one serial correlation.  Random tokens have uniformly distributed p-values
while ordinary words and identifiers pile up near zero.  That separates the two
shares of the tokens of one encoding and length, and sets for each such group
the lowest cut-off that keeps the expected share of ordinary tokens among the
reported ones below a limit.  What is known of a small group is drawn towards
its encoding, and a rare encoding towards all tokens.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from streamtally.llm.common import annotate, stored

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# One of these, in lower case, is in every text that has an assignment.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# All other bytes become spaces.
TOKEN_BYTES = bytes(b if chr(b) in TOKEN_CHARS else 32 for b in range(256))
LEAST_CHARS = 20
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % LEAST_CHARS)
PART = re.compile(r"[A-Za-z0-9+]{%d,}" % LEAST_CHARS)
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
VALUES = {name: {c: i for i, c in enumerate(chars)} for name, chars in ENCODINGS.items()}

# Share of ordinary tokens tolerated among those reported.
FALSE_SHARE = 0.1
# The p-values above this are taken to be those of random tokens alone.
RANDOM_ABOVE = 0.5
P_STEPS = 100
# Tokens that the wider estimate counts for in a group's own.
PRIOR_TOKENS = 100
# Before any are seen, half of all tokens are taken to be random and half to be
# ordinary ones with p-values up to this.
ORDINARY_BELOW = 0.1

SPAN = StructType([StructField("start", LongType()), StructField("kind", IntegerType()),
                   StructField("end", LongType())])
CANDIDATE = StructType([StructField("start", LongType()), StructField("end", LongType()),
                        StructField("encoding", StringType()), StructField("size", IntegerType()),
                        StructField("p", IntegerType())])
FOUND = StructType([StructField("base", ArrayType(SPAN)), StructField("tokens", ArrayType(CANDIDATE))])


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of the known forms, leftmost and
    non-overlapping for each kind; ``kind`` is the place in :data:`KINDS`."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def long_tokens(text: str, data: bytes) -> list[tuple[int, int]]:
    """Tokens of :data:`LEAST_CHARS` or more in ``text``, whose UTF-8 form is ``data``.

    Paths and the like, whose characters no encoding has together, are split
    at ``/``, ``-`` and ``_`` into their long parts.
    """
    if max(map(len, data.translate(TOKEN_BYTES).split()), default=0) < LEAST_CHARS:
        return []
    out = []
    for token in TOKEN.finditer(text):
        used = set(token[0])
        if any(used <= values.keys() for values in VALUES.values()):
            out.append(token.span())
        else:
            out += [m.span() for m in PART.finditer(text, *token.span())]
    return out


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> tuple[str, float] | None:
    """The encoding a token's characters suggest and the battery's combined
    p-value under it; None for plain numbers and mixed alphabets."""
    used = set(token)
    if not any(c.isalpha() for c in used):
        return None
    name = next((n for n, values in VALUES.items() if used <= values.keys()), None)
    if name is None:
        return None
    size, n = len(ENCODINGS[name]), len(token)
    values = [VALUES[name][c] for c in token]
    # Uniformity over the alphabet, in as many equal parts as the length allows;
    # their number is even, so that capitals and small letters never share one.
    parts = max(2, min(16, n // 10 * 2))
    counts = [0] * parts
    shares = [0] * parts
    for i in range(size):
        shares[i * parts // size] += 1
    for v in values:
        counts[v * parts // size] += 1
    chi = sum((c - n * s / size) ** 2 / (n * s / size) for c, s in zip(counts, shares))
    free = parts - 1
    uniform = _normal_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    # Runs above and below the alphabet's middle.
    high = [v >= size / 2 for v in values]
    a = sum(high)
    b = n - a
    runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
    if a and b:
        mean = 1 + 2 * a * b / n
        spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
        runs_p = 2 * _normal_tail(abs(runs - mean) / spread)
    else:
        runs_p = 2.0 ** (1 - n)
    # Lag-one serial correlation.
    mean = sum(values) / n
    total = sum((v - mean) ** 2 for v in values)
    serial = sum((x - mean) * (y - mean) for x, y in zip(values, values[1:])) / total if total else 1.0
    serial_p = 2 * _normal_tail(abs(serial) * math.sqrt(n))
    # Fisher's combination of the three.
    x = -sum(math.log(max(1e-300, min(1.0, p))) for p in (uniform, runs_p, serial_p))
    return name, math.exp(-x) * (1 + x + x * x / 2)


def _scan(texts: list[bytes | None]) -> list[dict]:
    out = []
    for value in texts:
        text = (value or b"").decode(errors="replace")
        tokens = []
        for start, end in long_tokens(text, value or b""):
            tested = randomness(text[start:end])
            # The lowest step is never reported.
            if tested and tested[1] * P_STEPS >= 1:
                tokens.append({"start": start, "end": end, "encoding": tested[0],
                               "size": (end - start).bit_length(),
                               "p": min(P_STEPS - 1, int(tested[1] * P_STEPS))})
        out.append({"base": [dict(zip(("start", "kind", "end"), s)) for s in known_secrets(text)],
                    "tokens": tokens})
    return out


def cut_offs(tokens: DataFrame) -> dict[tuple[str, int], int]:
    """Lowest p-step to report for each encoding and length class.

    ``tokens`` has ``encoding, size, p``.  Of a group's tokens at or above a
    step, those beyond what the random share predicts are ordinary ones; the
    cut-off is the first step where they are at most :data:`FALSE_SHARE`.  To
    a group's counts, :data:`PRIOR_TOKENS` are added as all tokens of its
    encoding spread; to those in turn as all tokens do; and to these as
    :data:`ORDINARY_BELOW` says.  The collected table has one row per encoding, length class and step.
    """
    groups: dict[tuple[str, int], np.ndarray] = {}
    for encoding, size, p, n in tokens.groupBy("encoding", "size", "p").count().collect():
        groups.setdefault((encoding, size), np.zeros(P_STEPS))[p] = n

    def joined(counts: np.ndarray, wider: np.ndarray) -> np.ndarray:
        return counts + PRIOR_TOKENS * wider / wider.sum()

    steps = np.arange(P_STEPS)
    unseen = 1 / P_STEPS + (steps < ORDINARY_BELOW * P_STEPS) / (ORDINARY_BELOW * P_STEPS)
    every = joined(sum(groups.values(), np.zeros(P_STEPS)), unseen)
    by_encoding = {name: joined(sum(c for (encoding, _), c in groups.items() if encoding == name), every)
                   for name, _ in groups}
    least = {}
    for key, own in groups.items():
        counts = joined(own, by_encoding[key[0]])
        random = counts[int(RANDOM_ABOVE * P_STEPS):].sum() / (1 - RANDOM_ABOVE)
        above = counts[::-1].cumsum()[::-1]
        fits = np.flatnonzero(above - random * (1 - steps / P_STEPS) <= FALSE_SHARE * above)
        least[key] = max(1, int(fits[0])) if len(fits) else P_STEPS
    return least


def find_secrets(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Secrets in every document: ``row`` (a struct of the columns in ``keep``,
    or all), ``base`` (known forms) and ``spans`` (those and random tokens
    that no known form overlaps).

    Spans are structs ``start, kind, end`` in code points, end exclusive,
    ordered by start and kind; ``kind`` is the place in :data:`KINDS`.  Null
    and empty texts have none.  Repeated rows each get their own result.
    Invalid UTF-8 becomes U+FFFD.
    """
    found = stored(annotate(documents, text, _scan, FOUND, keep), "secret-candidates")
    least = cut_offs(found.select(F.explode("result.tokens").alias("t")).select("t.encoding", "t.size", "t.p"))
    table = F.create_map(*[F.lit(x) for (encoding, size), p in least.items()
                           for x in (f"{encoding} {size}", p)]) if least else None

    def reported(token: Column) -> Column:
        clear = ~F.exists("result.base", lambda s: (s.start < token.end) & (token.start < s.end))
        return clear & (token.p >= table[F.concat_ws(" ", token.encoding, token.size)])

    spans = F.col("result.base")
    if table is not None:
        random = F.transform(F.filter("result.tokens", reported), lambda t: F.struct(
            t.start.alias("start"), F.lit(KINDS.index("random")).alias("kind"), t.end.alias("end")))
        spans = F.array_sort(F.concat(spans, random))
    return found.select("row", F.col("result.base").alias("base"), spans.alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")
