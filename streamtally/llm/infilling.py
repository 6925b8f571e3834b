"""Turn texts into examples for training a model to fill in the middle.

A text is cut twice, and its middle is moved to the end:

    <P>prefix<S>suffix<M>middle

or, with the suffix first, ``<S>suffix<P>prefix<M>middle``.  Cuts fall between
characters, words or lines, wherever a hash of the text's key puts them.

Every byte of the text belongs to a class that tells which units start there.
A wavelet matrix over these classes counts the bytes of a class before any
place; sums of such counts number the units, and bisecting them finds the byte
at which a given unit starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

# Percent of texts that are cut, and percent of those whose suffix comes first.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
# Text indexed at a time; a longer single text is indexed alone.
SLICE_BYTES = 4 << 20

# Classes of bytes.  Those after the first start a character; a line's first
# character may start a word as well.
INSIDE, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
CLASS_BITS = 3
# Bytes that belong to words: letters, digits and all non-ASCII characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

EXAMPLE = StructType([
    StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()), StructField("example", StringType())])


class Bits:
    """A bit for each place, packed, with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts the members of any class before any place of a sequence.

    Each level holds one bit of every class number, the highest first, and
    passes the sequence on with its zeros before its ones.
    """

    def __init__(self, classes: np.ndarray, bits: int = CLASS_BITS):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones)))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many of the bytes before each place are of class ``kind``."""
        first = np.zeros(1, np.int64)
        for bit, level in self.levels:
            if kind >> bit & 1:
                first, places = (level.zeros + level.ones_before(x) for x in (first, places))
            else:
                first, places = (x - level.ones_before(x) for x in (first, places))
        return places - first


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of the texts that begin at ``starts`` in ``data``."""
    leading = (data & 0xC0) != 0x80
    wordy = WORD_BYTES[data]
    new_word, new_line = wordy.copy(), np.zeros(len(data), bool)
    new_word[1:] &= ~wordy[:-1]
    new_line[1:] = data[:-1] == 10
    starts = starts[starts < len(data)]
    new_word[starts], new_line[starts] = wordy[starts], True
    return leading * (CHARACTER + new_word + 2 * new_line.astype(np.uint8))


class Units:
    """Numbers the units of a sequence of texts and finds where one starts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, unit: str):
        self.matrix, self.unit = WaveletMatrix(byte_classes(data, starts)), unit

    def before(self, places: np.ndarray, unit: str | None = None) -> np.ndarray:
        """Units that start before each place."""
        unit = unit or self.unit
        if unit == "character":
            return places - self.matrix.rank(INSIDE, places)
        return self.matrix.rank(WORD if unit == "word" else LINE, places) + self.matrix.rank(LINE_AND_WORD, places)

    def place(self, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where unit ``number`` starts between ``low`` and ``high``, or ``high`` after the last one."""
        while (low < high).any():
            half = (low + high + 1) // 2
            reached = self.before(half) <= number
            low, high = np.where(reached, half, low), np.where(reached, high, half - 1)
        return low


def draws(key: str, seed: str) -> list[int]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def make_examples(texts: list[bytes], keys: list[str], unit: str, seed: str) -> list[tuple]:
    """The values of :data:`EXAMPLE` for each text."""
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    units = Units(np.frombuffer(b"".join(texts), np.uint8), starts, unit)
    base = units.before(starts)
    n = units.before(ends) - base
    drawn = np.array([draws(key, seed) for key in keys])
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    first, second = (units.place(base + cuts[:, i], starts, ends) for i in (0, 1))
    chars = [units.before(places, "character") for places in (starts, first, second)]
    out = []
    for i, text in enumerate(texts):
        if not text or drawn[i, 2] % 100 >= CUT_PERCENT or any(m in text for m in MARKERS):
            out.append((int(n[i]), "plain", None, None, text))
            continue
        a, b = int(first[i] - starts[i]), int(second[i] - starts[i])
        prefix, suffix = MARKERS[0] + text[:a], MARKERS[1] + text[b:]
        suffix_first = drawn[i, 3] % 100 < SUFFIX_FIRST_PERCENT
        outer = suffix + prefix if suffix_first else prefix + suffix
        out.append((int(n[i]), "spm" if suffix_first else "psm", int(chars[1][i] - chars[0][i]),
                    int(chars[2][i] - chars[1][i]), outer + MARKERS[2] + text[a:b]))
    return out


def fill_in_middle(rows: DataFrame, text: str = "text", key: str = "doc_id", unit: str = "character",
                   seed: str = "1", keep: list[str] | None = None) -> DataFrame:
    """One training example for each row, cut between units.

    ``unit`` is ``character``, ``word`` or ``line``.  Returns ``row`` (a struct
    of the columns in ``keep``, or all), ``n`` (the text's units), ``form``,
    ``prefix_chars, middle_chars`` and ``example``.  The form is ``psm``,
    ``spm`` (suffix first) or ``plain``: the text as it is, if it is drawn to
    stay so, is empty or null, or holds a marker.  Rows with equal keys and
    texts give equal examples, a null key counts as an empty one, and invalid
    UTF-8 becomes U+FFFD.
    """
    content = F.coalesce(F.make_valid_utf8(F.col(f"`{text}`")), F.lit(""))
    kept = [F.col(f"`{c}`") for c in (rows.columns if keep is None else keep)]
    packed = rows.select(F.struct(*kept).alias("row"), content.alias("text"),
                         F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("key"))
    schema = StructType([packed.schema["row"], *EXAMPLE])
    types = to_arrow_schema(EXAMPLE).types
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(sizes):
                done = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
                part = batch.slice(at, end - at)
                found = make_examples(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist(), unit, seed)
                columns = [pa.array(values, t) for values, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)
                at = end

    return packed.mapInArrow(run, schema)


def restored(example: Column | str, form: Column | str) -> Column:
    """The text that an example was made of."""
    example, form = (F.col(c) if isinstance(c, str) else c for c in (example, form))
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(example))
