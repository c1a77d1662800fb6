"""Misspelt site names against a plain edit distance, and their correction in the stored table."""

from __future__ import annotations

import random

from airsift import schemas
from airsift.operators import names
from airsift.plans import load
from airsift.sources import store

SITES = ["Pune", "Puri", "Délhi", "Sector 9A", "Agra"]


def sites_frame(spark):
    return spark.createDataFrame([(i, c, 0.0, 0.0) for i, c in enumerate(SITES)], schemas.SITES)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain_match(city, most):
    distances = [edits(city.strip().lower(), s.lower()) for s in SITES]
    near = [s for s, d in zip(SITES, distances) if d == min(distances)]
    return near[0] if len(near) == 1 and min(distances) <= most else None, min(distances)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(1)
    cities = {"", " ", "Pu", "Pure", "PUNE\t", " agra", "Delhi", "Dèlhi", "sector9a", "Mumbai", "Агра"}
    cities |= {"".join(rng.choices("puneriagdé", k=rng.randrange(1, 8))) for _ in range(200)}
    frame = spark.createDataFrame([(c,) for c in [*cities, *cities, *SITES, None]], "city string")
    for most in (0, 2, 3):
        found = {r.city: (r.matched_city, r.distance) for r in names.match_names(frame, sites_frame(spark), most).collect()}
        assert found == {c: plain_match(c, most) for c in cities - set(SITES)}


def test_repair_corrects_the_stored_table(spark, scratch):
    # Pure is one edit away from both Pune and Puri.
    rows = [(i, i, c, None, 1.5, 0, 0, "dirty") for i, c in enumerate(["Pune", "Pnue", "Pure", "Agr", "Agr", "elsewhere"])]
    store.commit(spark, scratch, spark.createDataFrame(rows, schemas.READINGS))
    found = load.repair_names_job(spark, sites_frame(spark), scratch)
    assert {tuple(r) for r in found.collect()} == {(1, "Pnue", "Pune", 2), (2, "Pure", None, 1), (3, "Agr", "Agra", 1), (4, "Agr", "Agra", 1), (5, "elsewhere", None, 8)}
    expected = [(i, i, c, None, 1.5, 0, 0, "dirty") for i, c in enumerate(["Pune", "Pune", "Pure", "Agra", "Agra", "elsewhere"])]
    assert sorted(map(tuple, load.read_stored(spark, scratch).collect())) == expected
    again = load.repair_names_job(spark, sites_frame(spark), scratch)
    assert {r.id for r in again.collect()} == {2, 5} and store.latest_version(spark, scratch) == 1
