"""The corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from pyspark.sql import functions as F

from support import union_find
from streamtally.llm import (
    chat, decontamination, extraction, language, mixing, near_duplicates, quality, secrets, sharding, substrings,
)

DOCUMENTS = "doc_id long, text string, lang string, source string"


def words_of(rnd: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(3, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: unrelated, near and exact copies, shared passages and odd rows."""
    rnd = random.Random(5)
    texts = [words_of(rnd, rnd.randint(30, 120)) for _ in range(25)]
    passage = words_of(rnd, 40)
    texts += [f"{words_of(rnd, 20)} {passage} {words_of(rnd, 20)}" for _ in range(4)]
    for near in range(5):
        changed = texts[3].split()
        changed[near * 4] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[0], None, "", "é", "one two", "one two", words_of(rnd, 20_000)]
    out = [(i, text, "en", f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]
    return [*out, out[0], (None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def test_benchmark_windows_match_brute_force(spark, documents, rows):
    passages = [(1, " ".join(rows[2][1].split()[5:30])), (2, "One, two"), (3, None), (4, "..."), (None, rows[5][1][:200])]
    items = spark.createDataFrame(passages, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = set()
    for _, text in passages:
        w = split(text)
        windows |= {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else set()
    want = []
    for doc_id, text, *_ in rows:
        w, hit = split(text), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
        want.append((doc_id, len(w), len(hit)))
    for block_bytes in (1 << 20, 10):
        found = decontamination.find_benchmark_passages(documents, items, block_bytes=block_bytes)
        got = [(r.row.doc_id, r.n_words, r.n_hit) for r in found.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert decontamination.without_benchmark_passages(documents, items.limit(0)).count() == len(rows)


def without_repeats(rows: list[tuple]) -> dict[int, bytes]:
    seen, want = set(), {}
    for doc_id, text, *_ in sorted({r for r in rows if r[0] is not None}):
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        want[doc_id] = bytes(b for i, b in enumerate(data) if i not in covered)
    return want


def test_repeated_strings_match_brute_force(documents, rows):
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeats(documents).collect()}
    assert got.pop(None) == b"" and got == without_repeats(rows)


def test_texts_of_one_id_are_told_apart(spark):
    # Two texts that a 32-bit hash takes for one.
    texts = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))
    pair = (texts.groupBy(F.hash("text")).agg(F.min("text").alias("a"), F.max("text").alias("b"))
            .where("a != b").orderBy("a").first())
    rows = spark.createDataFrame([(1, pair.a), (1, pair.b), (2, pair.a + pair.b)], "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in substrings.remove_repeats(rows).collect())
    assert got == [(1, pair.a), (1, pair.b), (2, "")]


def test_common_strings_are_few(spark, monkeypatch):
    monkeypatch.setattr(substrings, "OFTEN", 2)
    monkeypatch.setattr(substrings, "SAMPLED", 1)
    monkeypatch.setattr(substrings, "KNOWN_COMMON", 7)
    documents = spark.createDataFrame([(i, "a line that all documents share " * 9) for i in range(50)], "doc_id long, text string")
    assert len(substrings._common_strings(substrings.keyed(documents, "doc_id", "text"))) == 7


def test_many_copies_are_settled_in_little_memory(spark, monkeypatch):
    rnd = random.Random(9)
    passage, line = words_of(rnd, 40), words_of(rnd, 8)
    copies = [(i, i, f"{passage} {i}".encode()) for i in range(400)]
    # Of copies within a batch one is dealt out; the others are only marked.
    dealt = list(substrings._pieces(copies, 1, np.empty(0, np.uint64)))
    assert [pieces is None for *_, pieces in dealt] == [True, False]
    assert len(zstandard.decompress(dealt[1][2])) < 400 * 150
    # A line that all share does not bring their own text to one bucket.
    monkeypatch.setattr(substrings, "OFTEN", 100)
    monkeypatch.setattr(substrings, "SAMPLED", 1)
    texts = [f"{words_of(rnd, 30)} {line} {words_of(rnd, 30)}" for _ in range(400)]
    rows = substrings.keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    common = substrings._common_strings(rows)
    largest = lambda known: max(len(zstandard.decompress(pieces)) for _, _, pieces in substrings._pieces(
        [(i, 0, t.encode()) for i, t in enumerate(texts)], 1000, known) if pieces)
    assert largest(common) < largest(common[:0]) / 5


def test_buckets_read_bit_by_bit_match_brute_force(rows, monkeypatch):
    monkeypatch.setattr(substrings, "BATCH_BYTES", 1500)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 1000)
    rows = [r for r in rows if r[0] is not None]
    random.Random(3).shuffle(rows)
    texts = [(r[1] or "").encode() for r in rows]
    batch = pa.RecordBatch.from_pydict({"doc": [r[0] for r in rows], "text_hash": [0] * len(rows), "bytes": texts})
    dealt = pa.Table.from_batches(substrings._deal([batch], 3, np.empty(0, np.uint64)))
    covered = {r[0]: set() for r in rows}
    for bucket in range(3):
        for spans in substrings._settle_bucket(dealt.filter(pc.field("bucket") == bucket).to_batches()):
            for span in spans.to_pylist():
                covered[span["doc"]] |= set(range(span["start"], span["end"]))
    got = {r[0]: bytes(b for i, b in enumerate(text) if i not in covered[r[0]]) for r, text in zip(rows, texts)}
    assert got == without_repeats(rows)


def test_links_match_pairwise_comparison(documents, rows):
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(i != j and bool(a) and 10 * len(a & b) >= 8 * len(a | b) for j, b in enumerate(sets))
             for i, a in enumerate(sets)]
    got = near_duplicates.link_documents(documents).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(r[0]), n) for r, n in zip(rows, links))
    assert {r.class_id for r in got if r.doc_id in range(29, 34)} == {3}
    kept = near_duplicates.without_near_duplicates(documents)
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and not {29, 30, 34, 35} & set(ids) and kept.columns == documents.columns


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rnd = random.Random(2)
    base = words_of(rnd, 200).split()
    texts = [" ".join([*base[:i], f"x{i}", *base[i + 1:]]) for i in range(0, 120, 6)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 6)
    got = near_duplicates.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in got.collect()} == {(0, len(texts) - 1)}


def classes_of(spark, texts: list[str]):
    """Signed texts as the forest takes them, numbered by their sets."""
    trees = near_duplicates.trees_needed(near_duplicates.LONGEST_PREFIX)
    signed = near_duplicates._signatures([t.encode() for t in texts], trees)
    return spark.createDataFrame([(i.to_bytes(4), bytearray(s["signature"])) for i, s in enumerate(signed)],
                                 "set binary, signature binary")


def test_shared_boilerplate_ties_no_documents(spark):
    rnd = random.Random(12)
    shared = words_of(rnd, 100)
    texts = [f"{shared} {words_of(rnd, 100)}" for _ in range(2000)]
    assert near_duplicates.tied_classes(classes_of(spark, texts)).isEmpty()


def test_crowded_nodes_are_left_for_longer_prefixes(spark, monkeypatch):
    rnd = random.Random(13)
    groups = [words_of(rnd, 120).split() for _ in range(3)]
    texts = [" ".join([*words[:i], "x", *words[i + 1:]]) for words in groups for i in range(0, 120, 6)]
    want = [{i for i in range(60) if i // 20 == g} for g in range(3)]
    for crowd in (512, 5, 2):
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        ties = near_duplicates.tied_classes(classes_of(spark, texts)).collect()
        groups_found = union_find([(int.from_bytes(n), min(r.set, r.tie) + max(r.set, r.tie)) for r in ties for n in (r.set, r.tie)])
        assert [{i for i, label in groups_found.items() if label == g * 20} for g in range(3)] == want


def test_crowded_classes_are_looked_up_once_more(spark, monkeypatch):
    rnd = random.Random(14)
    words = words_of(rnd, 120).split()
    classes = classes_of(spark, [" ".join([*words[:i], "x", *words[i + 1:]]) for i in range(0, 60, 6)])
    written, stored = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: written.append(name) or stored(df, name))
    monkeypatch.setattr(near_duplicates, "CROWD", 2)
    assert not near_duplicates.tied_classes(classes).isEmpty()
    assert written == ["forest-nodes", "crowded-classes", "forest-nodes"]


def test_a_chain_of_classes_is_tied_to_its_first():
    signatures = [np.array(s, np.uint16).tobytes() for s in ([1, 1, 1, 1], [1, 1, 2, 2], [3, 3, 2, 2], [4, 4, 4, 4])]
    run = pa.RecordBatch.from_arrays(
        [pa.array([0] * 4), pa.array([0] * 4), pa.array([b"a", b"b", b"c", b"d"]), pa.array(signatures)],
        names=["node", "part", "set", "signature"])
    ties = [r for batch in near_duplicates._ties(iter([run]), 0.5) for r in batch.to_pylist()]
    assert ties == [{"set": b"b", "tie": b"a"}, {"set": b"c", "tie": b"a"}]


def test_links_of_a_table_match_counting_shared_shingles(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = {r.doc_id: r.n_links for r in near_duplicates.link_documents(documents).collect()}
    sets = {r.doc_id: set(near_duplicates.shingles((r.text or "").encode()).tolist()) for r in documents.collect()}
    holders, common = defaultdict(list), Counter()
    for doc, shingles in sets.items():
        for shingle in shingles:
            common.update((other, doc) for other in holders[shingle])
            holders[shingle].append(doc)
    links = Counter(doc for (a, b), n in common.items() if 10 * n >= 8 * len(sets[a] | sets[b]) for doc in (a, b))
    missed = sum(abs(got[doc] - links[doc]) for doc in got)
    assert sum(links.values()) > 100 and missed <= 0.001 * sum(links.values())


def test_shards_have_equal_sizes_and_mixture(documents, rows):
    clashing = documents.withColumn("shard", F.lit("x")).withColumn("row", F.lit(1))
    got = sharding.interleave(clashing, 4).collect()
    assert len(got) == len(rows)
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert len(own) in (len(rows) // 4, -(-len(rows) // 4))
        for source in {r[3] for r in rows}:
            assert abs(sum(r.row.source == source for r in own) - sum(r[3] == source for r in rows) / 4) < 2
    assert sharding.interleave(documents.limit(0), 4).isEmpty()


def test_mixture_uses_every_document_and_keeps_the_limit(documents, rows):
    got = mixing.mix(documents, repeats=2.0)
    uses = {tuple(r.row) for r in got.collect()}
    assert uses == {tuple(r) for r in rows}
    assert got.agg(F.max("block")).first()[0] <= 1
    budget = mixing.mix(documents, entropy=0.9, budget=500)
    assert budget.agg(F.sum(mixing.token_count("row.text"))).first()[0] <= 500
    assert mixing.mix(documents.limit(0), repeats=2.0).isEmpty()


def test_secrets_are_found(spark):
    # Made up for the test: none of these opens anything.
    token = "76dfZTPtLLKjAyS96HBqcbCtx3GIobui"
    texts = [f'é password = "hunter2hunter2" AKIA{"A1" * 8}', "ab" * 16, f"see {token} here", "token=short version1_final_final_really_final", None, ""]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.spans for r in secrets.find_secrets(data).select(
        F.col("row.doc_id").alias("id"), secrets.written("spans").alias("spans")).collect()}
    assert got == {0: "assign:2:28,access:30:50", 1: "hex:0:32", 2: "random:4:36", 3: "", 4: "", 5: ""}


def test_random_letters_are_found_whatever_else_there_is(spark):
    # Made up for the test: these keys open nothing.
    rnd = random.Random(7)
    keys = ["".join(rnd.choices(secrets.ENCODINGS["letters"], k=32)) for _ in range(201)][1:]
    words = ["Donaudampfschifffahrtsgesellschaft", "getHttpResponseHeaderValue", "internationalisation-of-all"]
    # One rule holds for groups of any size.
    for n_keys, n_words in ((1, 1), (1, 60), (48, 1), (50, 1), (200, 60)):
        data = spark.createDataFrame([(t,) for t in keys[:n_keys] + words * n_words], "text string")
        found = {r.text for r in secrets.find_secrets(data).where("size(spans) > 0").select("row.text").collect()}
        assert len(found & set(keys)) >= 0.8 * n_keys and len(found & set(words)) <= secrets.FALSE_SHARE * len(found)


def test_invalid_bytes_stop_no_operator(spark):
    data = spark.createDataFrame([(b"a \xff letter",)], "text binary").select(F.col("text").cast("string").alias("text"), F.lit("en").alias("lang"))
    assert secrets.find_secrets(data).count() == 1
    assert [r.text for r in extraction.extract_text(data, html="text").collect()] == ["a \ufffd letter"]
    assert language.guess_language(data, language.fit(data)).first().lang == "en"


def test_secrets_are_found_in_paths(spark):
    # Made up for the test: the token opens nothing.
    token = "76dfZTPtLLKjAyS96HBqcbCtx3GIobui"
    data = spark.createDataFrame([(f"see example.com/my-app/{token}/a_b now",), ("a/b-1/final_version_of_it_all",)], "text string")
    got = {r.spans for r in secrets.find_secrets(data).select(secrets.written("spans").alias("spans")).collect()}
    assert got == {"random:23:55", ""}


def test_quality_rejects_odd_documents(spark):
    rnd = random.Random(1)
    good = [words_of(rnd, 80) for _ in range(150)]
    bad = [" ".join(w + "###" for w in words_of(rnd, 80).split()) for _ in range(30)]
    data = spark.createDataFrame(list(enumerate([*good, *bad, None, "short"])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 180, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(data, labels).collect()}
    assert len(kept & set(range(150))) >= 145 and not kept & set(range(150, 182))
    assert quality.good_documents(data, labels.limit(0)).count() == 180


def test_quality_rejects_texts_of_a_few_words(spark):
    rnd = random.Random(8)
    good = [words_of(rnd, rnd.randint(40, 400)) for _ in range(150)]
    bad = [" ".join(rnd.choices(words_of(rnd, 8).split(), k=50)) for _ in range(30)]
    data = spark.createDataFrame(list(enumerate([*good, *bad])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 180, 2)], "doc_id long, quality int")
    found = {r.row.doc_id: r for r in quality.judge_quality(data, labels).collect()}
    assert not any(r.base_failed for r in found.values())
    kept = {i for i, r in found.items() if r.kept}
    assert len(kept & set(range(150))) >= 145 and not kept & set(range(150, 180))


def test_repeated_words_match_brute_force():
    rnd = random.Random(4)
    for _ in range(200):
        words = [rnd.choice(b"abc").to_bytes() for _ in range(rnd.randint(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality.repeated_words(words) == len(inside)


def test_languages_are_told_apart(spark, small_dir):
    data = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null")
    held_out = F.col("doc_id") % 3 == 0
    guessed = language.guess_language(data.where(held_out), language.fit(data.where(~held_out)))
    assert guessed.agg(F.avg((F.col("row.lang") == F.col("lang")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("12 !",), ("½ ²",)], "text string")
    assert {r.lang for r in language.guess_language(odd, language.fit(data.limit(50))).collect()} == {language.UNKNOWN}
    assert {r.lang for r in language.guess_language(odd, None).collect()} == {language.UNKNOWN}


def test_languages_of_many_copies_are_learned(spark):
    texts = F.array(*[F.lit(t) for t in ("der Hund schläft heute lange", "le chien dort bien", "the dog sleeps")])
    place = (F.col("id") % 3).cast("int")
    data = spark.range(60_000).select(texts[place].alias("text"), F.concat(F.lit("l"), place).alias("lang"))
    assert language.fit(data).langs == ["l0", "l1", "l2"]


def test_main_text_of_pages():
    body = "<p>" + "long enough text " * 12
    page = (f"<nav><a>Home</a></nav><article><h1>A &amp; B</h1>{body}<p>Ok.<aside>x</aside><div class=comments>no</div>"
            "</article><footer>f</footer>")
    want = "A & B " + ("long enough text " * 12).strip() + " Ok."
    assert extraction.main_text(page) == want
    links = "<div>" + "<a>x</a> " * 9 + "</div>"
    assert extraction.main_text(f"{links}<div>{body}{body}<p>Ok.</div>{links}").endswith("text Ok.")
    assert extraction.main_text("") == "" == extraction.main_text("<nav>x")


def test_head_without_an_end_tag():
    text = ("long enough text " * 12).strip()
    for start in ("<html><head><title>t</title><body>", "<head><meta charset=utf-8><title>t</title>", "<head><title>t</title>\n"):
        assert extraction.main_text(f"{start}<article><p>{text}</article>") == text
    assert extraction.main_text(f"<head><style>x</style>{text}") == text


def test_parts_are_known_by_the_first_or_last_word_of_their_class():
    text = ("long enough text " * 12).strip()
    for name in ("comment-list", "comments-area", "ad-slot", "cookie-bar", "sidebar-left", "related-posts", "menu-item", "left-sidebar"):
        assert extraction.main_text(f"<div><p>{text}</div><div class='{name}'><p>{text} no</div>") == text


def test_wrappers_named_after_other_parts_keep_the_article():
    text = ("long enough text " * 12).strip()
    comments = f"<div id=comments><article><p>{text} no</article></div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='page has-sidebar'", "div id=no-comments", "form"):
        for holder in ("article", "main"):
            page = f"<{wrapper}><div class=sidebar>{text} no</div><{holder}><p>{text}</{holder}>{comments}</{wrapper.split()[0]}>"
            assert extraction.main_text(page) == text
    assert extraction.main_text(f"<div class='content-sidebar-wrap'><p>{text}</div>") == text


def test_conversations_are_read_back(spark):
    # Made-up turns full of control strings.
    texts = ["<|end|>", "\\", "<\\|turn|>", "a\\<|", "", None]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, "x")]
    data = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat.format_turns(data.withColumn("parts", chat.text_parts("text")))
    got = {(r.conversation, r.turn): chat.read_turns(r.formatted) for r in segments.collect()}
    assert got == {(c, i): [(role or "", t or "")] for c, i, role, t in turns}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(segments).collect()} == {1: (6, 5), 2: (1, 0)}


def test_parts_cannot_forge_marks_together():
    # Made-up parts that would read as the end of a turn if joined unescaped.
    visitor = chat.PartVisitor()
    for text in ("a <", "|end|> b\\", "c <"):
        visitor.visit({"type": "text", "text": text})
    formatted = f"{chat.TURN}user{chat.TEXT}{''.join(visitor.out)}{chat.END}"
    assert chat.read_turns(formatted) == [("user", "a <|end|> b\\c <")]


def test_attachments_leave_placeholders():
    visitor = chat.PartVisitor()
    for part in ({"type": "text", "text": "see "}, {"type": "image", "reference": "a.png", "size": 512 * 512},
                 {"type": "audio", "reference": "b.wav", "size": 2000}):
        visitor.visit(part)
    assert "".join(visitor.out) == "see <|image:0|><|audio:1|>"
    assert [(a["reference"], a["tokens"]) for a in visitor.attachments] == [("a.png", 255), ("b.wav", 50)]
