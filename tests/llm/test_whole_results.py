"""Registered corpus jobs and the pipeline against plain Python versions. All words and credentials are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import language_model as lm
from ledgerflow.llm import mixing, quality, secret_scan, sharding, toxicity


def word(rng, length=8):
    return "".join(rng.choices("bdfghklmnprtvz", k=length))


def texts_of(root):
    table = pd.read_parquet(f"{root}/documents.parquet", columns=["doc_id", "text"])
    return {int(k): t if isinstance(t, str) else "" for k, t in zip(table["doc_id"], table["text"])}


def test_shards_of_the_given_documents(spark, small):
    texts = texts_of(small)
    rows = {r["doc_id"]: r for r in sharding.document_shards(spark, small).collect()}
    assert rows.keys() == texts.keys()
    places, load = defaultdict(list), Counter()
    for k, r in rows.items():
        data = texts[k].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        places[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert set(places) <= set(range(24)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load[s] for s in range(24)) <= max(r["size"] for r in rows.values())


def test_fixed_forms_of_secrets_in_random_texts(spark, documents):
    """Pieces of credentials in any order, so that forms begin, break off and run into each other."""
    forms = {"assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    pieces = ["password", "Secret", "TOKEN", "api_key", "apikey", ":", "=", " ", "  ", '"', "'", "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef",
              "0123456789", "abc", "é", "\n", "x.y", "𝒳"]
    rng = random.Random(11)
    texts = {k: "".join(rng.choices(pieces, k=rng.randint(0, 25))) for k in range(1500)}
    got = {r["doc_id"]: {tuple(s) for s in r["secrets"]} for r in
           secret_scan.find_secrets(spark, documents(list(texts.items()))).collect()}
    for k, text in texts.items():
        expected = {(kind, m.start(), m.end()) for kind, form in forms.items() for m in form.finditer(text) if long_enough[kind](m)}
        assert {s for s in got[k] if s[0] in forms} == expected, text


def test_digest_of_secrets(spark, small):
    for r in secret_scan.document_secrets(spark, small).collect():
        spans = [s for s in r["spans"].split(",") if s.partition(":")[0] in ("assign", "access", "hex")]
        assert r["n_assign"] + r["n_access"] + r["n_hex"] == len(spans)
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_quality_scores_do_not_depend_on_partitions(spark, small):
    """Scores of the job equal those of one process that sees every text at once."""
    documents, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality(documents, labels)
    score = lambda table: {r[0]: r[1] for r in table.select(
        "doc_id", quality.quality_score(spark, model, F.col("text"))).collect()}
    spread, whole = score(documents.repartition(7)), score(documents.coalesce(1))
    assert spread.keys() == whole.keys() and all(abs(spread[k] - whole[k]) < 1e-5 for k in whole)


def test_probabilities_of_texts(spark, documents, monkeypatch):
    """Scores from plain counts and the learned weights; after every word, also an unseen one, the chances add up to 1."""
    learned, weigh = [], lm.mixture_weights
    monkeypatch.setattr(lm, "mixture_weights", lambda cells: learned.append(weigh(cells)) or learned[-1])
    rng = random.Random(14)
    texts = [" ".join(rng.choices("abcde", weights=[9, 5, 3, 2, 1], k=rng.randint(0, 40))) for _ in range(80)] + ["a new b", "new new", None]
    got = {r["doc_id"]: r["score"] for r in lm.language_model_scores(
        spark, documents(list(enumerate(texts))).repartition(3), F.col("doc_id") < 60).collect()}
    rows = [[None, *(t or "").split(), None] for t in texts]  # None begins and ends a text
    counts = Counter(w for own in rows[:60] for w in own[1:])
    pairs = Counter(p for own in rows[:60] for p in zip(own, own[1:]))

    def chance(before, word):
        seen = counts[before]
        pair, single, even = learned[0][int(np.log2(seen + 1))]
        return pair * pairs[before, word] / max(1, seen) + single * counts[word] / counts.total() + even / (len(counts) + 1)

    for k, own in enumerate(rows):
        assert abs(got[k] - sum(np.log10(chance(*p)) for p in zip(own, own[1:]))) < 1e-6, texts[k]
    for before in [*counts, "new"]:
        assert abs(sum(chance(before, w) for w in [*counts, "new"]) - 1) < 1e-9, before


def test_every_document_is_mixed_in(spark, small):
    """Uses of each source against its exponentiated share of all words."""
    table = pd.read_parquet(f"{small}/documents.parquet", columns=["doc_id", "source", "text"])
    tokens = Counter()
    for source, text in zip(table["source"], table["text"]):
        tokens[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    uses = mixing.mixed_documents(spark, small).toPandas()
    assert set(uses["doc_id"]) == set(table["doc_id"])
    weight = uses.groupby("source")["mix_weight"].first()
    assert abs(weight.sum() - 1) < 1e-9
    share = np.array([tokens[s] / sum(tokens.values()) for s in weight.index])
    keep = share < share.max()  # the exponent follows from any two sources
    slopes = np.log(weight.to_numpy()[keep] / weight.max()) / np.log(share[keep] / share.max())
    assert np.ptp(slopes) < 1e-6 and -1e-9 <= slopes[0] <= 1
    assert uses.groupby("doc_id").size().max() <= mixing.MAX_REPETITION


def test_misspelled_terms_are_found_in_new_texts():
    """Clean texts hold near spellings of their own, which would make errors look harmless."""
    rng = random.Random(12)
    terms = ["clown", "idiot", "moron", "scum", "worthless", "disgusting"]
    near = ["clone", "crown", "idiom", "morons", "sum", "sculpt"]
    plain = lambda: [word(rng) for _ in range(30)]
    toxic = [" ".join(plain() + rng.sample(terms, 2)) for _ in range(150)]
    clean = [" ".join(plain() + (rng.choices(near[:3] + near[4:], k=1) if k % 3 else [])) for k in range(900)]
    model = toxicity.ToxicityModel(toxic + clean, np.array([1] * 150 + [0] * 900))

    def misspelled(term):
        k = rng.randrange(1, len(term))
        return rng.choice([term + "s", term[:k] + term[k - 1:], term[:k] + rng.choice("aeiou") + term[k:]])

    new = [" ".join(plain() + [misspelled(t) for t in rng.sample(terms, 2)]) for _ in range(200)]
    assert sum(s >= toxicity.THRESHOLD for s in model.scores(new)) >= 180
    assert sum(s >= toxicity.THRESHOLD for s in model.scores([" ".join(plain() + [rng.choice(near[:3])]) for _ in range(200)])) <= 2


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """300 plain documents, and some that a named step must drop."""
    rng, root = random.Random(13), str(tmp_path_factory.mktemp("corpus"))
    plain = lambda n=120: [word(rng) for _ in range(n)]
    clean = {k: " ".join(plain()) for k in range(300)}
    toxic = {k: " ".join(plain() + rng.sample(["clown", "idiot", "moron", "scum", "worthless"], 3)) for k in range(1000, 1060)}
    copies = {2000 + k: clean[k] if k % 2 else clean[k].upper() for k in range(20)}
    passages = [" ".join(plain(30)) for _ in range(10)]
    tested = {3000 + k: " ".join([*plain(60), p, *plain(60)]) for k, p in enumerate(passages)}
    rows = [(k, t, "en", "web" if k % 3 else "books", len(t)) for part in (clean, toxic, copies, tested) for k, t in part.items()]
    rows += [(4000, None, None, None, None), (4001, "", "en", "web", 0), (4002, " ", "en", None, 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(4).write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(r[0], 0, int(r[0] in toxic)) for r in rows], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame(list(enumerate(passages)), "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, {"toxicity": set(toxic), "near copies": {*copies, 4001, 4002}, "decontamination": set(tested)}


def test_each_step_drops_what_it_should(spark, corpus, tmp_path):
    """Of the three texts without words one stays, since they are copies of each other."""
    root, dropped = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left -= dropped.get(name, set())
        assert {r[0] for r in docs.select("doc_id").collect()} == left, name
        assert docs.columns[:5] == columns
    assert left == {*range(300), 4000} and docs.where("shard is null").count() == 0


def test_steps_on_odd_rows(spark, corpus, odd_documents, tmp_path):
    """Null ids and texts, repeated rows, columns named like the steps' own, and an empty table."""
    for case, docs, ids in (("odd", odd_documents, {1, 2, 4, None}), ("empty", odd_documents.limit(0), set())):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, corpus[0]).write.parquet(f"{tmp_path}/{case}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{case}/{name}")
            assert set(docs.columns) >= set(columns), name
        assert {r[0] for r in docs.select("doc_id").collect()} == ids and docs.where("shard is null").count() == 0
