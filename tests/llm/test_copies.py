"""Exact copies against plain grouping, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from airsift.llm import copies

LOWER = str.maketrans(copies.UPPER, copies.LOWER)


def made_rows():
    rng = random.Random(1)
    made = ["".join(rng.choices("abc éÉ\n", k=rng.choice([1, 2, 3, 2000]))) for _ in range(60)]
    made += ["x" * 150_000, "x" * 149_999 + "y", "X" * 150_000, None, "", "Élan", "ÉLAN", "élan", "\0", "\0\0"] + made[:20] + ["hot"] * 50
    return [*enumerate(made), (3, made[3]), (3, "another text under an id"), (None, "hot"), (None, "no id"), (None, "No id")]


def plain_groups(rows):
    same = {}
    for i, text in rows:
        same.setdefault((text or "").translate(LOWER), []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in same.items()}
    out = []
    for i, text in rows:
        t = (text or "").translate(LOWER)
        out.append((i, keep[t], len(same[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("prime", [copies.PRIME, 2, 7])
def test_copies_match_plain_groups(spark, prime):
    """A small prime gives different texts equal fingerprints, which only the comparison tells apart."""
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, print int, _id string, copies string")
    assert sorted(map(tuple, copies.exact_copies(docs, prime).collect()), key=repr) == plain_groups(rows)


def test_other_documents_stay(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, kept int, _id string")
    left = copies.without_copies(docs)
    assert left.columns == docs.columns
    kept = [(i, t) for i, t in rows if (i, True) in {(r[0], r[3]) for r in plain_groups([(i, t), *rows]) if r[4] == hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest()}]
    assert sorted(((r[0], r[1]) for r in left.collect()), key=repr) == sorted(kept, key=repr)
    assert copies.without_copies(docs.limit(0)).collect() == []


def test_fingerprints_do_not_depend_on_the_cut():
    data = random.Random(2).randbytes(5000)
    whole = copies.Fingerprinter()
    assert {copies.Fingerprinter(chunk)(data) for chunk in (1, 7, 4096, 5000)} == {whole(data)}
    plain = [sum(b * pow(base, i, copies.PRIME) for i, b in enumerate(data)) % copies.PRIME for base in copies.BASES]
    assert whole(data) == (5000, plain[0] << 31 | plain[1])
    a, b, c = (whole.of_chunk(x) for x in (data[:9], data[9:80], data[80:]))
    assert whole.join(whole.join(a, b), c) == whole.join(a, whole.join(b, c)) == whole.of_chunk(data)
