"""Near copies, benchmark passages, nearest vectors and shards against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination as dc
from ledgerflow.llm import mixing, nearest, sharding, simhash


def components(prints):
    """Least id reachable over fingerprints at most three bits apart."""
    least = {i: i for i in prints}
    while True:
        after = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if after == least:
            return least
        least = after


def test_every_pair_within_three_bits_is_linked(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5, 6) for _ in range(3)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.link_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")).collect()
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3 for a, b in links)
    groups = {signed(p): signed(p) for p in prints}

    def root(x):
        while groups[x] != x:
            x = groups[x]
        return x

    for a, b in links:
        groups[root(a)] = root(b)
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            assert root(signed(a)) == root(signed(b))


def test_one_row_of_each_group_stays(spark, documents):
    """Decided by row: texts that share an id are not copies of each other for that."""
    a, b = " ".join(f"first{i}" for i in range(300)), " ".join(f"second{i}" for i in range(300))
    near, c = a.replace("first299", "changed"), "without any id " * 5
    rows = [(1, a), (5, a), (5, b), (6, near), (5, b), (None, b), (None, c), (None, c), (7, a + " "), (5, near)]
    for order in (rows, rows[::-1]):
        kept = simhash.one_of_each_group(spark, documents(order).repartition(3))
        assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == [(1, a), (5, b), (None, c)]


def test_near_copy_groups(spark, odd_documents):
    got = simhash.near_copy_groups(spark, odd_documents).collect()
    assert len(got) == 9
    named = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    prints = {r["doc_id"]: r["fingerprint"] & (2 ** 64 - 1) for r in got if r["doc_id"] is not None}
    assert named == components(prints) and named[5] == 1 and named[2] == named[3] == named[6] == 2
    kept = simhash.one_of_each_group(spark, odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(named.values()))
    assert simhash.near_copy_groups(spark, odd_documents.limit(0)).count() == 0


def test_benchmark_passages(spark, documents, odd_documents):
    words = [f"w{k}" for k in range(40)]
    items = spark.createDataFrame([(7, " ".join(words[:20])), (8, "Short, item!"), (9, None), (None, "no name here"), (10, "")],
                                  "item_id bigint, text string")
    rows = documents([(1, "x " + " ".join(words[3:17]) + " y"), (2, " ".join(words[3:15])), (3, "a short ITEM; short item"),
                      (4, None), (5, "no-name-here")])
    # The same with one block, and with one pass, for each item.
    for limits in ({}, {"block_bytes": 1}, {"block_bytes": 1, "pass_bytes": 1}):
        got = {r["doc_id"]: r for r in dc.contamination(dc.find_benchmark_passages(spark, rows, items, **limits)).collect()}
        assert {k: (r["n_words"], r["n_hit"], r["benchmark_hits"]["items"]) for k, r in got.items()} == {
            1: (16, 14, ["7"]), 2: (12, 0, []), 3: (5, 4, ["8"]), 4: (0, 0, []), 5: (3, 3, [])}
    kept = dc.without_benchmark(spark, rows, items)
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {2, 4}
    assert dc.without_benchmark(spark, odd_documents, items.limit(0)).count() == 9


def test_passages_in_random_texts(spark, documents, monkeypatch):
    """Every window of every item against every place of every text; few different words make many near misses."""
    rng = random.Random(8)
    text = lambda longest: " ".join(rng.choice("ab") for _ in range(rng.randint(0, longest)))
    items = {str(k): text(9) for k in range(25)}
    texts = {k: text(60) for k in range(80)}
    wanted = {}
    for k, t in texts.items():
        words, hit, found = t.split(), set(), set()
        for item, passage in items.items():
            own = passage.split()
            length = min(5, len(own))
            for at, start in itertools.product(range(len(own) - length + 1), range(len(words) - length + 1)):
                if length and own[at:at + length] == words[start:start + length]:
                    hit |= set(range(start, start + length))
                    found.add(item)
        wanted[k] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    rows = documents(list(texts.items())).repartition(2)
    monkeypatch.setattr(type(rows), "checkpoint", lambda *args: pytest.fail("documents are written again"))
    for block in (dc.BLOCK_BYTES, 40):
        found = dc.find_benchmark_passages(spark, rows, benchmark, window=5, block_bytes=block)
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["benchmark_hits"]["items"]) for r in dc.contamination(found).collect()}
        assert got == wanted


@pytest.mark.parametrize("count", [0, 3, 300])
def test_nearest_vectors(spark, count):
    rng = np.random.default_rng(count)
    vectors = rng.integers(-3, 4, (count, 5)).astype(float)  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 5)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest.top_inner_products(spark, table, table.where("vec_id % 50 = 0"), 4).collect()
    expected = []
    for q in range(0, count, 50):
        best = sorted((-int(vectors[q] @ vectors[k]), k) for k in range(count) if k != q)[:4]
        expected += [(q, n + 1, k, -score) for n, (score, k) in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_repeated_vectors(spark):
    rows = spark.createDataFrame([(1, [2.0, 1.0])] * 2 + [(1, [5.0, 5.0])] + [(2, [1.0, 0.0])] * 2 + [(3, [1.0, 0.0])],
                                 "vec_id bigint, embedding array<double>")
    got = nearest.top_inner_products(spark, rows, rows.where("vec_id = 1"), 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, 2)]


def test_shards(spark, odd_documents, scratch):
    rows = sharding.shard_documents(spark, odd_documents, shards=3, map_path=scratch)
    got = rows.collect()
    assert len(got) == 9 and len({(r["virtual_slot"], r["shard"]) for r in got if r["doc_id"] == 1}) == 1
    places = sharding.numbered(rows.drop("place"), "doc_id").groupBy("shard").agg(F.sort_array(F.collect_list("place")).alias("p"))
    assert all(r["p"] == list(range(len(r["p"]))) for r in places.collect())
    assert sharding.read_map(spark, scratch, 1).count() == sharding.SLOTS
    assert sharding.shard_documents(spark, odd_documents.limit(0)).count() == 0


def test_editing_the_slot_map_moves_few_slots():
    rng = random.Random(1)
    sizes = {slot: rng.randint(1, 1000) for slot in range(sharding.SLOTS)}
    old = sharding.balanced_map(sizes, 24)
    loads = lambda m, n: [sum(sizes[s] for s in sizes if m[s] == k) for k in range(n)]
    assert max(loads(old, 24)) < 1.001 * min(loads(old, 24))
    new = sharding.edited_map(old, sizes, 25)
    moved = [s for s in sizes if old[s] != new[s]]
    assert all(new[s] == 24 for s in moved) and len(moved) < 1.2 * sharding.SLOTS / 25
    assert max(loads(new, 25)) <= 1.021 * sum(sizes.values()) / 25
    assert set(sharding.edited_map(old, sizes, 20)) == set(range(20))


def test_mixture(spark, documents, odd_documents):
    sources = ["big"] * 400 + ["small"] * 50 + ["tiny"] * 25
    rows = documents([(k, "some words of text") for k in range(len(sources))], sources)
    plan = mixing.plan_mixture(spark, rows, max_repetition=3.0)
    used = mixing.realise_mixture(rows, plan).groupBy("source", "doc_id").count().groupBy("source").agg(
        F.min("count"), F.max("count"), F.sum("count"), F.count("*")).collect()
    got = {r[0]: tuple(r[1:]) for r in used}
    weight = {r["source"]: r["weight"] for r in plan.collect()}
    total = sum(r[2] for r in got.values())
    assert got["big"] == (1, 1, 400, 400) and got["small"][3] == 50 and got["tiny"][:2] == (3, 3)
    assert all(abs(got[s][2] / total - weight[s]) < 0.01 for s in weight)
    flat = mixing.plan_mixture(spark, rows, max_repetition=None, target_entropy=0.9)
    entropy = -sum(r["weight"] * np.log(r["weight"]) for r in flat.collect())
    assert abs(entropy - 0.9) < 1e-3
    odd = mixing.realise_mixture(odd_documents, mixing.plan_mixture(spark, odd_documents))
    assert odd.select("doc_id", "text", "source").distinct().count() == 8
    assert odd.where("mix_position < 0 or mix_position > 1").count() == 0
    assert mixing.realise_mixture(rows.limit(0), mixing.plan_mixture(spark, rows.limit(0))).count() == 0


def test_mixture_meets_its_targets_or_says_so(spark):
    """Entropy below that of the shares as they are, and budgets beyond the limit of repetition."""
    table = lambda counts: spark.createDataFrame([(f"s{k}", n, 1) for k, n in enumerate(counts)],
                                                 "source string, tokens bigint, documents bigint")
    counts = [600, 300, 100]
    entropy = lambda a: -sum(w * np.log(w) for w in np.power(counts, a) / np.power(counts, a).sum())
    for target in (1.09, 0.95, 0.673, 0.3, 0.01):
        exponent, at = mixing.find_exponent(table(counts), target_entropy=target, max_repetition=None)
        assert abs(entropy(exponent) - target) < 1e-4 and abs(at["entropy"] - target) < 1e-4
    exponent, at = mixing.find_exponent(table(counts), budget=1500.0, max_repetition=2.0)
    weights = np.power(counts, exponent) / np.power(counts, exponent).sum()
    assert abs((1500 * weights / counts).max() - 2) < 1e-4 and exponent < 1
    for limits in ({"budget": 10_000.0}, {"target_entropy": 0.3, "max_repetition": 2.0}):
        with pytest.raises(ValueError, match="passes over"):
            mixing.find_exponent(table(counts), **limits)
    with pytest.raises(ValueError, match="no temperature"):
        mixing.find_exponent(table([500, 500, 1]), target_entropy=0.5)


def test_grown_documents_keep_most_slots_of_the_stored_map(spark, documents, scratch):
    path = f"{scratch}/map"
    rows = [(k, "word " * (k % 50)) for k in range(3000)]
    shards = lambda table, n: {r["doc_id"]: r["shard"] for r in sharding.shard_documents(
        spark, table, shards=n, map_path=path).select("doc_id", "shard").collect()}
    first = shards(documents(rows), 4)
    assert shards(documents(rows), 4) == first and sharding.latest_map(spark, path)[0] == 1
    before = sharding.read_map(spark, path, 1).collect()
    grown = shards(documents(rows + [(k, "word " * 40) for k in range(3000, 3600)]), 5)
    assert set(grown.values()) == set(range(5)) and sum(grown[k] != first[k] for k in first) < 0.3 * len(first)
    assert sharding.latest_map(spark, path)[0] == 2 and sharding.read_map(spark, path, 1).collect() == before
