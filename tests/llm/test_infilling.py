"""Fill-in-the-middle examples against plain slicing, and read back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import infilling

UNIT_STARTS = {
    "character": lambda text: list(range(len(text))),
    "word": lambda text: [m.start() for m in re.finditer(r"[A-Za-z0-9\u0080-\U0010ffff]+", text)],
    "line": lambda text: [m.start() for m in re.finditer(r"(?<![^\n])(?=.)", text, re.S)],
}


def example(key, text: str, unit: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    starts = [*UNIT_STARTS[unit](text), len(text)]
    n = len(starts) - 1
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(starts[x % (n + 1)] for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rnd = random.Random(6)
    texts = ["".join(rnd.choices("ab é\n日.😀<", k=rnd.randint(1, 60))) for _ in range(150)]
    texts += ["", None, "\n", "\n\na", "é", "x <P> y", "<S", " " * 9, "long é " * 50_000, texts[0]]
    return [*enumerate(texts), (None, "no key"), (None, None), (0, texts[0])]


@pytest.mark.parametrize("unit", sorted(UNIT_STARTS))
def test_examples_match_plain_slicing(spark, monkeypatch, rows, unit):
    monkeypatch.setattr(infilling, "SLICE_BYTES", 500)
    data = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit(1) for name in ("row", "n", "form", "example", "key")})
    got = infilling.fill_in_middle(data, unit=unit).select("*", infilling.restored("example", "form").alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.row.text or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.example) == example(r.row.doc_id, text, unit)
        assert r.back == text
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_invalid_bytes_are_replaced(spark):
    data = spark.createDataFrame([(3, b"a\xffb"), (4, b"\x80")], "doc_id long, text binary").select("doc_id", F.col("text").cast("string"))
    got = infilling.fill_in_middle(data).select("n", infilling.restored("example", "form").alias("back")).collect()
    assert [tuple(r) for r in got] == [(3, "a�b"), (1, "�")]


def test_empty_table(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_ranks_match_counting():
    rng = np.random.default_rng(3)
    for n in (1, 63, 64, 65, 1000):
        classes = rng.integers(0, 5, n).astype(np.uint8)
        matrix, places = infilling.WaveletMatrix(classes), np.arange(n + 1)
        for kind in range(5):
            assert matrix.rank(kind, places).tolist() == [0, *np.cumsum(classes == kind)]
