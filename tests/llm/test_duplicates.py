"""Near duplicates, repeated passages and near vectors against brute force, on small rows that the tests build."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from airsift.llm import repeats, shingle_join, vectors
from airsift.llm.components import components

SCHEMA = "doc_id long, text string, source string, region long, joined string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def texts(seed: int) -> list[tuple]:
    """Made-up texts: fresh ones, exact copies, edited copies, short, empty and null ones, and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 5, 30, 90, 200]))) for _ in range(30)]
    for base in made[:12]:
        for _ in range(4):
            copy = base.split()
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            made.append(" ".join(copy))
    made += ["", "  \n", None, "a b", "A B", made[0] + " " + made[1]]
    rows = [(i, t, "s", 1, "x") for i, t in enumerate(made)]
    return [*rows, rows[3], (None, made[5], None, None, None)]


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_near_documents_match_brute_force(spark, seed):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = texts(seed)
    sets = [(r[0], shingles(r[1])) for r in rows]
    known = [(i, s) for i, s in sets if i is not None and s]
    links = [(i, j) for i, s in known for j, t in known if 100 * len(s & t) >= 75 * len(s | t)]
    group = smallest_reachable({i for i, _ in sets if i is not None}, links)
    found = shingle_join.linked_documents(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(found) == sorted(((i, len(s), group.get(i)) for i, s in sets), key=repr)


def test_short_texts_are_hashed_together_with_the_same_shingles(monkeypatch):
    rng, calls = random.Random(5), []
    texts = [" ".join(rng.choices("a bb Ccc \u00e9 d.\te".split(" "), k=rng.randrange(12))) for _ in range(300)]
    texts[::40] = [None, "", " ", "x" * 40_000 + " a b c d e", "a a a a a a", " a b c d e ", "\x1c", "A"]
    shingler = shingle_join.Shingler()
    alone = [shingler(x) for x in texts]
    assert [len(alone[i]) for i in range(0, 300, 40)] == [0, 0, 0, 2, 1, 1, 1, 1]
    hashed = shingler.word_hashes
    monkeypatch.setattr(shingler, "word_hashes", lambda data: calls.append(len(data)) or hashed(data))
    assert all(np.array_equal(x, y) for x, y in zip(shingler.each(texts), alone, strict=True))
    assert len(calls) <= 3


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(texts(1), SCHEMA)
    kept = shingle_join.keep_one_of_each(docs)
    groups = {r["doc_id"]: r["component_id"] for r in shingle_join.linked_documents(docs).collect()}
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(i for i in ids if i is not None) == sorted({g for g in groups.values() if g is not None})
    assert ids.count(None) == 1


@pytest.mark.parametrize("length, most", [(400, repeats.CHUNK), (300, repeats.CHUNK), (400, 3000), (300, 1)])
def test_repeated_passages_match_brute_force(spark, length, most):
    rng = random.Random(length)
    fresh = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage = fresh(500)
    made = [fresh(900), fresh(50) + passage + fresh(70), passage[20:] + fresh(300), "a" * 950, "zyx" * 200, None, "", "short", "short"]
    made += [made[0], fresh(200) + passage[:250] + "!" + passage[250:], passage[:310] + fresh(9)]
    # A line and a passage that stand amid different text in many documents.
    made += [fresh(400) + part + fresh(400) for part in (passage[100:320], passage[:450]) for _ in range(12)]
    data = [(t or "").encode() for t in made]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    expected = []
    for n, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((n, len(d), bytes(b for b, g in zip(d, gone) if not g), spans, sum(gone)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made)], "doc_id long, text string, mark int")
    found = repeats.without_repeats(docs, length, most).select("doc_id", "n_bytes", "kept", "n_spans", "n_removed")
    assert sorted((a, b, bytes(c), d, e) for a, b, c, d, e in found.collect()) == expected


def test_no_mark_has_more_text_than_is_sorted_at_a_time(spark):
    rng = random.Random(8)
    fresh = lambda n: bytes(rng.choices(b"abcdefgh", k=n))
    line = fresh(300)
    mark = int(repeats.gram_hashes(np.frombuffer(line[134:166], np.uint8)).view(np.int64)[0])
    rows = [(mark, 0, 368, bytes([i]) * 16, fresh(234) + line + fresh(234)) for i in range(40)]
    segments = spark.createDataFrame(rows, "mark long, first long, last long, code binary, segment binary")
    groups, links = repeats.bounded_groups(segments, 400, 5000)
    found = groups.groupBy("mark").agg({"segment": "count"}).collect()
    assert links and max(r[1] for r in found) * 400 <= 5000


def test_two_stage_sort_orders_suffixes():
    rng = random.Random(5)
    for letters in ("ab", "abcdefgh", "a"):
        data = np.frombuffer("".join(rng.choices(letters, k=1500)).encode(), np.uint8)
        starts = np.arange(len(data) - 400 + 1)
        order = repeats.suffix_order(data, starts)
        strings = [data[i : i + 400].tobytes() for i in order]
        assert sorted(order) == starts.tolist() and strings == sorted(strings)


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    made = [rng.normal(size=8) for _ in range(60)]
    made += [v * 3 + rng.normal(size=8) * s for v, s in zip(made, np.linspace(0, 2, 60))]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(made)]
    odd = [[], None, [0.0] * 8, [math.nan] * 8, [1.0, None], [math.inf] + [1.0] * 7, [1e300] * 8, [2e300] * 8, [1.0, 1.0]]
    rows += [(100_000 + i, v, 1, "x") for i, v in enumerate(odd)]
    sound = {i: np.array(v) / max(map(abs, v)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / math.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else 0
    links = [(i, j) for i, a in sound.items() for j, b in sound.items() if i != j and cosine(a, b) >= 0.9]
    group = smallest_reachable([r[0] for r in rows], links)
    expected = [(i, sum(a == i for a, _ in links), group[i], group[i] == i) for i, *_ in rows]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, part int, size string"))
    assert rows_of(found) == sorted(expected, key=repr)


def test_an_unsound_vector_stays_beside_a_sound_one_of_its_id(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (1, [0.0, 0.0]), (2, [1.0, 0.01]), (2, [float("nan"), 1.0]), (None, [1.0, 0.0])]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"]) for r in found) == [(0, 0), (1, 0), (1, 0), (1, 1), (2, 0), (2, 1)]


def test_a_document_with_several_texts_keeps_the_links_of_each(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, " ".join(f"v{i}" for i in range(14))), (1, " ".join(words[:104])), (2, " ".join(words[:103])), (3, "some other text of six words")]
    found = shingle_join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def test_intervals_and_halves_lose_no_link():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 3))
    x /= np.linalg.norm(x, axis=1)[:, None]
    tile = vectors.Tile(np.arange(1500), np.ones(1500, np.int64), x, np.eye(3))
    links, also, _, _ = vectors.join_intervals(tile, tile, 0.99)
    assert (links + also == (x @ x.T >= 0.99).sum(1) - 1).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(6, 15)] + [(5, 5), (70, 69), (70, 69)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    expected = smallest_reachable({x for p in links for x in p}, links)
    assert dict(map(tuple, found.collect())) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shingle_join.linked_documents(docs).collect() == []
    assert repeats.without_repeats(docs).collect() == []
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    assert hashlib.sha256(repeats.cut_spans(None, None)[0]).hexdigest().startswith("e3b0c442")
