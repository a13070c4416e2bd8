"""Neighbour search by one-bit codes against a brute-force search."""

import numpy as np
import pytest

from ledgerflow.llm import rotated_codes

SCHEMA = "vec_id bigint, embedding array<double>, code int, fit int, vector int, score int"


def brute_force(rows, queries, k):
    """Sort all other rows by exact cosine and id."""
    finite = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    width = max(len(v) for _, v in rows if v)
    padded = lambda v: np.array(list(v) + [0.0] * (width - len(v)))
    usable = {(i, tuple(v)) for i, v in rows if i is not None and finite(v)}
    out = {}
    for q, v in queries:
        if q is not None and finite(v):
            a = padded(v)
            scored = [(-(a * padded(w)).sum() / np.sqrt((a * a).sum()) / np.sqrt((padded(w) ** 2).sum()), i)
                      for i, w in usable if i != q]
            out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in scored)[:k]]
    return out


def search(spark, rows, queries, k):
    table = lambda part: spark.createDataFrame([(i, v, 0, 0, 0, 0) for i, v in part], SCHEMA).repartition(3)
    found = {}
    for row in sorted(rotated_codes.nearest_by_cosine(spark, table(rows), table(queries), k).collect()):
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(found[row["query_id"]])
    return found


def recall(found, wanted):
    hits = sum(len({i for i, _ in found.get(q, [])} & {i for i, _ in best}) for q, best in wanted.items())
    return hits / sum(map(len, wanted.values()))


@pytest.mark.parametrize("width", [3, 20, 64])
def test_recall_on_random_vectors(spark, monkeypatch, width):
    monkeypatch.setattr(rotated_codes, "BLOCK", 9)
    monkeypatch.setattr(rotated_codes, "CELLS", 600)
    draw = np.random.default_rng(width)
    rows = [(i, draw.standard_normal(width).tolist()) for i in range(700)]
    wanted = brute_force(rows, rows[::25], 5)
    found = search(spark, rows, rows[::25], 5)
    assert {q: len(best) for q, best in found.items()} == {q: 5 for q in wanted}
    assert recall(found, wanted) >= 0.97
    exact = {(q, i): s for q, best in brute_force(rows, rows[::25], 700).items() for i, s in best}
    assert all(abs(s - exact[q, i]) < 1e-9 for q, best in found.items() for i, s in best)


def test_recall_on_the_embeddings(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    found = {}
    for row in sorted(rotated_codes.embedding_neighbours(spark, medium).collect()):
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert recall(found, brute_force(rows, [r for r in rows if r[0] % 50 == 0], 5)) >= 0.97


def test_many_copies_and_odd_rows(spark):
    """Copies tie and go to the smallest ids; rows without a direction are left out."""
    rows = [(i, [1.0, 2.0, 0.0]) for i in range(100, 300)] + [(1, [2.0, 1.0, 0.5])] * 3 + [
        (2, [0.0, 0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []),
        (None, [1.0, 2.0]), (8, [-1.0]), (9, [1e300, 1e300]), (10, [1e-300, -1e-300])]
    queries = rows[:2] + rows[200:]
    assert {q: [i for i, _ in best] for q, best in search(spark, rows, queries, 4).items()} == {
        q: [i for i, _ in best] for q, best in brute_force_scaled(rows, queries, 4).items()}


def brute_force_scaled(rows, queries, k):
    """As above, with very large and very small vectors brought to a common scale first."""
    scale = {9: 1e-300, 10: 1e300}
    fix = lambda part: [(i, [x * scale[i] for x in v] if i in scale else v) for i, v in part]
    return brute_force(fix(rows), fix(queries), k)


def test_few_or_no_rows(spark):
    assert search(spark, [], [], 5) == {}
    assert search(spark, [(1, [1.0])], [(1, [1.0])], 5) == {}
    assert search(spark, [(1, [1.0]), (2, [3.0])], [(1, [1.0])], 5) == {1: [(2, 1.0)]}
