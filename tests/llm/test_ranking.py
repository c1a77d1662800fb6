"""Ranked search against plain scoring of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from airsift.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, queries, best):
    terms = [(i, plain_terms(t)) for i, t in docs]
    terms = [(i, t) for i, t in terms if t]
    n_docs, length = len(terms), sum(len(t) for _, t in terms)
    held = {}
    for _, t in terms:
        for x in set(t):
            held[x] = held.get(x, 0) + 1
    weight = {x: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for x, n in held.items()}
    items = {}
    for item, text in queries:
        items.setdefault(item, set()).update(plain_terms(text))
    rows = []
    for item, asked in items.items():
        scores = []
        for i, t in terms:
            m = 50 + 50 * len(t) * n_docs // length
            score = sum(weight[x] * (10**9 * t.count(x) // (1000 * t.count(x) + 20 * m)) for x in asked & set(t))
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        rows += [(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=repr)


def made_rows(seed):
    rng = random.Random(seed)
    words = [f"{c}{i}" for i in range(60) for c in ("w", "É", "x")]
    text = lambda n: rng.choice([" ", "-", "\n", "\x1c"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, ".,!"), (303, docs[7][1]), (304, docs[7][1].upper()), docs[7], (None, docs[7][1])]
    queries = [(i, text(12)) for i in range(8)] + [(3, text(2)), (90, None), (91, ""), (92, "unheard"), (93, docs[7][1]), (None, text(3))]
    return docs, queries


def test_ranking_matches_plain_scores(spark, monkeypatch):
    docs, queries = made_rows(1)
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, score string")
    items = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    for best, at_a_time in ((50, 1000), (3, 5)):
        monkeypatch.setattr(ranking, "QUERIES_AT_A_TIME", at_a_time)
        found = sorted(map(tuple, ranking.best_documents(frame, items, best).collect()), key=repr)
        assert found == plain_ranking(docs, queries, best)
    assert ranking.best_documents(frame.limit(0), items).collect() == []
    assert ranking.best_documents(frame, items.limit(0)).collect() == []


def test_blocks_are_skipped_without_losing_a_document():
    rng = np.random.default_rng(2)
    # Rare terms first: the share of documents that hold a term grows with its column, and its weight falls.
    share = np.linspace(0.01, 0.8, 120)
    values = (rng.random((1000, 120)) < share) * np.floor(rng.random((1000, 120)) * 1000 / share)
    wanted = (rng.random((120, 10)) < 0.2).astype(float)
    top = ranking.BestDocuments(10, 20)
    scored = ranking.search_shard(np.arange(1000), values, wanted, top)
    scores = values @ wanted
    for query, (ids, found) in enumerate(top.found):
        order = np.lexsort((np.arange(1000), -scores[:, query]))[:20]
        assert ids.tolist() == order.tolist() and found.tolist() == scores[order, query].tolist()
    assert scored < 0.9 * (scores > 0).sum()
