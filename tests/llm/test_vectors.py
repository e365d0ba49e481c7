"""Vector codes and hard negatives against plain versions over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.llm.hard_negatives import hard_negatives
from assaylake.llm.vector_codes import compressed_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _rows(n: int, width: int, seed: int) -> list[tuple]:
    """Clustered vectors with repeats, missing labels and rows that can't be used; ``code`` clashes with a result column."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = []
    for k in range(n):
        near = centres[k % 6] + rng.normal(size=width) * (0.3 if k % 4 else 0.0)
        rows.append((k * 3, [float(x) for x in (near / 4).astype(np.float32)], None if k % 17 == 0 else int(k % 5), "x"))
    broken = [None, [], [None] * width, [math.nan] + [0.5] * (width - 1), [math.inf] * width, [0.1] * (width + 1)]
    return rows + [(10_000 + k, vector, 1, "x") for k, vector in enumerate(broken)]


def _usable(rows: list[tuple], width: int) -> list[tuple]:
    return [r for r in rows if r[1] is not None and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])]


def test_search_finds_the_nearest_entry_and_the_lowest_of_equal_ones():
    rng = np.random.default_rng(3)
    entries = rng.integers(-5, 6, (40, 3))
    entries[30:] = entries[:10]
    points = rng.integers(-9, 10, (5000, 3))
    apart = ((points[:, None] - entries[None]) ** 2).sum(2)
    best, distance = nearest_entries(points, entries)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codes_match_a_search_of_all_entries(spark):
    rows = _rows(300, 8, 1)
    kept = sorted(_usable(rows, 8))
    scaled = np.array([[math.floor(64 * x) for x in r[1]] for r in kept]).reshape(len(kept), 4, 2)
    books = scaled[:5].transpose(1, 0, 2).copy()
    for _ in range(3):
        best = ((scaled[:, :, None] - books[None]) ** 2).sum(3).argmin(2)
        for part in range(4):
            for entry in range(5):
                mine = scaled[best[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = [int(x) // len(mine) for x in mine.sum(0)]
    apart = ((scaled[:, :, None] - books[None]) ** 2).sum(3)
    errors, totals = apart.min(2).sum(1), {}
    for row, error in zip(kept, errors):
        totals[row[2]] = totals.get(row[2], 0) + int(error)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    expected = {
        (row[0], "".join(f"{x:02x}" for x in code), int(error), totals[row[2]], digest)
        for row, code, error in zip(kept, apart.argmin(2), errors)
    }
    found = compressed_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=5, rounds=3, scale=64).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_codes_of_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(k, [0.5, -0.5], 1, "x") for k in range(3)], SCHEMA)
    assert [(r.code, r.error) for r in compressed_vectors(same, parts=2).collect()] == [("0000", 0)] * 3
    assert compressed_vectors(same.limit(0)).collect() == []
    with pytest.raises(ValueError):
        compressed_vectors(same, parts=3)


def _all_negatives(rows: list[tuple], width: int) -> set[tuple]:
    kept = [(r[0], r[2], [math.floor(256 * x) for x in r[1]]) for r in _usable(rows, width) if r[2] is not None]
    found = set()
    for anchor, label, query in (r for r in kept if r[0] % 30 == 0):
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, other, v in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def test_negatives_match_a_scan_of_all_rows(spark, monkeypatch):
    rows = _rows(900, 6, 2)
    monkeypatch.setattr("assaylake.llm.hard_negatives.TREE_ROWS", 300)
    monkeypatch.setattr("assaylake.llm.hard_negatives.ANCHOR_ROWS", 11)
    expected = _all_negatives(rows, 6)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 30 == 0).collect()
    assert len(expected) > 100
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_negatives_of_equal_repeated_or_no_vectors(spark):
    vectors = spark.createDataFrame([(k, [1.0, 0.0], k % 2, "x") for k in [0, 1, 2, 3, 4, 5, 0]], SCHEMA)
    found = hard_negatives(vectors, F.col("vec_id") == 0, positives=1, negatives=2).collect()
    assert [tuple(r)[:4] for r in sorted(found)] == [(0, 2, 1, 1), (0, 2, 2, 3)]
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).collect() == []
