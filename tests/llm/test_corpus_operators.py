"""Tokens, packing, mixing, fingerprints, secrets, pages and quality on small rows that the tests build."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from airsift.llm import extraction, fingerprints, mixing, packing, quality, secrets, token_files
from airsift.llm.common import worker_cache
from airsift.llm.tokens import WordEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, source string, length int, copies string"
TEXTS = ["Hello, World! it's 42 <|endoftext|> déjà VU", None, "", " \n\t", "naïve ﬁ Ⅷ İstanbul ΣΑΣ", "word " * 9000, "tie", "tie", "x" * 3000, "a\x1cb \x1f."]


@pytest.fixture
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "s1", 1, "x")], SCHEMA)


def whole_ids(text):
    """Ids of the whole text in one call, closed with 1."""
    return [*Tokenizer.from_str(tokenizer_json()).encode(text or "", add_special_tokens=False).ids, 1]


def test_words_have_the_ids_of_their_texts_with_few_words_kept():
    # Made-up words, with marks that belong to their word and marks that don't.
    rng = random.Random(3)
    parts = ["dog", "Dogs'", "it's", "'s.", "é.", "e\u0301,", "İ.", "<|endoftext|>", "<|EndOfText|>.", "\0", "\x1c", "...", "99.", "²,", "»."]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", f"{i} "]) for _ in range(30)) for i in range(300)]
    encoder = WordEncoder(tokenizer_json(), cache_words=50)
    for i in range(0, len(texts), 10):
        part = texts[i : i + 10]
        assert [x.tolist() for x in encoder.encode(part, 1)] == [whole_ids(x) for x in part]
    assert len(worker_cache(encoder.name, 50)) < 600


def test_a_worker_loads_the_tokenizer_once_and_encodes_words_without_their_marks():
    encoder = WordEncoder(tokenizer_json())
    encoder.encode(["madeupword madeupword, madeupword. madeupword!!"], 1)
    again = WordEncoder(tokenizer_json())
    assert again.tokenizer is encoder.tokenizer
    assert [x for x in worker_cache(again.name, 1000) if x and "madeup" in x] == ["madeupword"]


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_token_files(docs, scratch, tokenizer_json(), shard_tokens=1000)
    rows = sorted(token_files.read_token_files(spark, scratch).collect(), key=lambda r: r["start"])
    texts = ["no id", *TEXTS, TEXTS[-1]]
    start = 0
    for row, doc_id, text in zip(rows, [None, *range(len(TEXTS)), len(TEXTS) - 1], texts, strict=True):
        ids = np.array(whole_ids(text), dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers_like_the_list(n):
    ids = np.random.default_rng(n).choice([0, 1, 5, 49_000, 70_000], n).astype("<u4")
    matrix = token_files.WaveletMatrix(token_files.WaveletMatrix.encode(ids))
    assert (matrix.decode() == ids).all()
    for token in (0, 5, 70_000, 123):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert [matrix.locate(token, k) for k in range(0, len(places), 97)] == places[::97].tolist()
    assert [matrix.access(i) for i in range(0, n, 101)] == ids[::101].tolist()


def test_packing_places_every_piece_once(docs):
    rows = packing.packed_documents(docs).collect()
    expected = sorted(len(whole_ids(t)) for t in [*TEXTS, TEXTS[-1], "no id"])
    assert sum(r["length"] for r in rows) == sum(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-sum(expected) // 4096)


def test_packed_pieces_hold_the_ids_of_their_texts(docs):
    pieces = {}
    for r in packing.packed_documents(docs.where("doc_id < 9")).collect():
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in pieces.items()} == {i: whole_ids(t) for i, t in enumerate(TEXTS[:9])}


def test_plans_fill_sequences():
    rng = random.Random(1)
    counts = {n: rng.randrange(1, 9) for n in rng.sample(range(1, 101), 60)}
    plan = packing.plan_sequences(counts, 100)
    assert {n: sum(m for x, _, m, _, _ in plan if x == n) for n in counts} == counts
    used = max(s + m for _, _, m, s, _ in plan)
    # No packing needs fewer sequences than the tokens fill, nor than there are pieces of over half a sequence.
    least = max(sum(n * c for n, c in counts.items()) / 100, sum(c for n, c in counts.items() if n > 50))
    assert used <= 1.02 * least + 1
    assert sum(packing.fullest({7: 2, 5: 3, 3: 1}, 20)) == 20


def test_mixing_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 40)), s, 1, "x") for i in range(6000) for s in ["a", "b", "c", "d"][: 1 + (i % 50 == 0) * 3]]
    rows += [(1, None, "a", 1, "x"), (2, "", None, 1, "x"), (3, "one", None, 1, "x"), (3, "one", None, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    rates = {r["source"]: r for r in mixing.source_rates(docs).collect()}
    sizes = {s: r["source_size"] for s, r in rates.items()}
    # a, b, c, d and null weigh 5, 2, 1, 5 and 2; all but a stop at three times their size.
    expected = {s: 3.0 * n for s, n in sizes.items() if s != "a"}
    expected["a"] = sum(sizes.values()) - sum(expected.values())
    assert {s: r["target"] for s, r in rates.items()} == pytest.approx(expected)
    mixed = mixing.mix(docs)
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(mixing.F.sum(mixing.n_words()).alias("n")).collect()}
    assert mixed.columns == docs.columns
    assert taken["a"] == pytest.approx(expected["a"], rel=0.05) and taken["b"] == expected["b"]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_small_sources_miss_their_targets_by_less_than_a_document(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 90)), f"s{i % 12}" if i % 12 else None, 1, "x") for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for seed in (17, 18):
        rates = mixing.source_rates(docs, seed=seed)
        taken = mixing.with_copies(docs, rates, seed).withColumn("n", mixing.n_words() * mixing.F.col("copies"))
        found = taken.groupBy("source").agg(mixing.F.sum("n").alias("n"), mixing.F.first("target").alias("target")).collect()
        # Two documents may fall into one bin of draws.
        assert len(found) == 12 and all(abs(r["n"] - r["target"]) < 2 * 90 for r in found)
        assert sum(abs(r["n"] - r["target"]) < 90 for r in found) >= 11


def test_a_document_is_taken_with_the_probability_of_the_fraction(spark):
    # Equal sources of one document each, and a large one: every source's target is 10,000 / 4,001 words.
    one = spark.range(4000).selectExpr("id AS doc_id", "'w w' AS text", "string(id) AS source")
    docs = one.unionAll(spark.createDataFrame([(-1, "w " * 2000, "z")], one.schema))
    rates = mixing.source_rates(docs, (1,))
    assert [r[0] for r in rates.select("target").distinct().collect()] == pytest.approx([10_000 / 4001])
    copies = {r["copies"]: r["count"] for r in mixing.with_copies(docs, rates).where("source != 'z'").groupBy("copies").count().collect()}
    assert set(copies) == {1, 2} and copies[2] / 4000 == pytest.approx(0.25, abs=0.03)


def test_mixing_keeps_columns_and_agrees_with_itself(spark):
    rows = [(i, "w " * (i % 7), "s", f"c{i}", i, -1.0, "r") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string, source_size int, target double, _source string")
    mixed = sorted(map(tuple, mixing.mix(docs).collect()))
    assert set(mixed) <= set(rows) and len(mixed) > 100
    assert sorted(map(tuple, mixing.mix(docs.repartition(5)).collect())) == mixed


def test_winnowing_keeps_the_smallest_hash_of_each_window():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 9, 500).astype(np.uint64)
    expected = sorted({max(j for j in range(i, i + 8) if keys[j] == keys[i : i + 8].min()) for i in range(493)})
    assert fingerprints.winnow(keys, 8).tolist() == expected


def test_edits_are_compared_with_the_next_document(docs):
    import hashlib

    rows = fingerprints.compare_edits(docs).collect()
    texts = [t or "" for t in ["no id", *TEXTS, TEXTS[-1]]]
    expected = []
    for i, text in enumerate(texts):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)]
        expected.append((len(text), hashlib.sha256((text[: len(text) - quarter] + following[:quarter]).encode()).hexdigest()))
    assert sorted((r["n_chars"], r["edited_sha256"]) for r in rows) == sorted(expected)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert len({r["fingerprint"] for r in rows if r["doc_id"] in (6, 7)}) == 1
    long = "".join(random.Random(1).choices("abcdefgh ", k=9000))
    assert fingerprints.Fingerprint.of(long).likeness(fingerprints.Fingerprint.of(long[:4000])) > 0.4


@pytest.mark.parametrize("sizes", [(20_000, 20_000), (130_000, 300), (130_000, 1500), (300, 300)])
def test_a_shared_passage_is_found_in_texts_of_any_length(sizes):
    rng = random.Random(6)
    fresh = lambda letters, n: "".join(rng.choices(letters, k=n))
    a, b = fresh("abcdefgh ", sizes[0]), fresh("stuvwxyz ", sizes[1])
    for _ in range(20):
        passage = fresh("klmnopqr", 39)
        one, other = (fingerprints.Fingerprint.of(t[:i] + passage + t[i:]) for t in (a, b) for i in [rng.randrange(len(t))])
        assert one.likeness(other) > 0


def test_fingerprints_of_unlike_windows_are_compared_at_the_wider_one():
    text = "".join(random.Random(1).choices("abcdefgh ", k=1500))
    whole, part = fingerprints.Fingerprint.of(text), fingerprints.Fingerprint.of(text[:700])
    assert whole.window > part.window and whole.likeness(part) > 0.4


def plain_spans(text):
    """The three base kinds by regular expressions over the whole text."""
    found = [(m.start(), 0, m.end()) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_match_plain_expressions():
    # All credentials here are made up for the test.
    parts = ["password", "PASSWD", "ſecret", "secret", "toKen", "api_key", "apikey", "aPI_", '"', "'", " ", ":", "=", "é", "İ", "hunter2", "AKIA", "ABCDEF0123456789", "abcdef0123456789", "-", "\n"]
    rng, finder = random.Random(4), secrets.SecretFinder()
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assert finder.spans(text) == plain_spans(text)


def test_checked_tokens_and_masking(spark):
    # A made-up token with a right checksum, and one with a wrong one.
    body, digits = "a1B2c3D4e5" * 3, ""
    value = zlib.crc32(body.encode())
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    rows = [(1, f"key ghp_{body}{digits} end"), (2, f"key ghp_{body}000000 end"), (3, None), (4, ""), (5, "password = hunter2, fine")]
    found = dict(map(tuple, secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert found == {1: "key [SECRET] end", 2: rows[1][1], 3: None, 4: "", 5: "[SECRET], fine"}


def test_main_text_of_pages(spark):
    page = """<html><head><title>no</title><style>p{}</style></head><body><div class="header"><a>Site</a></div><div class="content"><h1>A &amp; B</h1>
    <p>One <a href=x>link</a>\n  two.<br>three<script>var t="</p>"</script><ul><li>a<li>b</ul><div class="ad-slot">Buy</div><div>End.</div></div>
    <section id=comments><p>Nice!</p></section><form><p>mail</p></form><div class=footer>Foot</div></body></html>"""
    rows = [(page, "A & B\nOne link two. three\na\nb\nEnd."), (None, ""), ("", ""), ("<p>Just a text", "Just a text"), ("<nav><a>Menu</a></nav>", "")]
    found = spark.createDataFrame([r[:1] for r in rows], "html string").select(extraction.article_text()).collect()
    assert [r[0] for r in found] == [r[1] for r in rows]


@pytest.mark.parametrize(
    "before, after",
    [
        ("<header><h2>Daily Site</h2><p>All the news</p></header>", "<aside><p>I write here.</p></aside>"),
        ("<nav><p>Where to go</p></nav>", "<footer><p>Printed at home</p></footer>"),
    ],
)
def test_plain_elements_around_the_article_are_left_out(before, after):
    html = f"<body>{before}<main><header><h1>Title</h1></header><p>Some text.</p><p>More of it.</p></main>{after}</body>"
    assert extraction.main_text(html, extraction.PageModel()) == "Title\nSome text.\nMore of it."


def test_generated_class_names_say_nothing():
    html = """<div class="css-1x2y"><div class="sc-bdVaJa kQzP"><h1>Title</h1><p class="x9f">One <a href=x>link</a> more</p>
    <p class="jss12"><a>three</a> words <span class="q7">follow</span></p></div></div>"""
    assert extraction.main_text(html, extraction.PageModel()) == "Title\nOne link more\nthree words follow"


def test_marginals_equal_the_sum_over_all_labellings():
    html = "<nav><a>Menu</a></nav><div class=content><h1>Title</h1><p>Text <b>in</b> a line</p><aside>x</aside></div>"
    model, tree = extraction.PageModel(), extraction.PageTree(html)
    found = model.marginals(tree)
    own = [sum(model.evidence.get(x, 0.0) for x in extraction.evidence(e)) for e in tree.elements]
    total, article = 0.0, np.zeros(len(own))
    for labels in itertools.product((0, 1), repeat=len(own)):
        score = 0.0 if labels[0] else -20.0
        for e, label, speaks in list(zip(tree.elements, labels, own))[1:]:
            score += model.edge[labels[e.parent]][label] + speaks * label
        total += math.exp(score)
        article += math.exp(score) * np.array(labels)
    assert found == pytest.approx(article / total)


def test_deeply_nested_pages_take_time_in_proportion():
    # Climbing or searching the open elements for each of these would take hours.
    n = 100_000
    assert extraction.main_text("<div>" * n + "<p>deep</b></i>" + "<dt>a" * n, extraction.PageModel()).startswith("deep\na\na")


def test_quality_on_held_out_documents(spark, medium_dir):
    scores = quality.quality_scores(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_quality_without_labels_or_rows(spark, docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality.keep_good(docs, labels).count() == docs.count()
    assert quality.keep_good(docs.limit(0), labels).columns == docs.columns
