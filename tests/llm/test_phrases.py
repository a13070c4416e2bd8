"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from ledgerflow.llm import phrases

SCHEMA = "text string, lang string, score int, rank int, phrase string, times int"


def brute_force(rows, top, least):
    """Count every phrase of up to three words, then apply the rules one by one."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, cut = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, left, right, n, -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows(seed):
    """Random words made up for the test: few enough to repeat, with odd spacing, marks and letters."""
    draw = Random(seed)
    words = ["the", "The", "red", "fox", "é", "É", "new", "york", " x", "a", "b\x1fc", "\x00"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "?!"]
    text = lambda: "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60)))
    rows = [(text(), draw.choice(["en", "fr", None, "und"])) for _ in range(120)]
    return rows + [rows[0]] * 40 + [(None, "en"), ("", "de"), (" . ", None), ("long " * 50_000, "en")]


@pytest.mark.parametrize("proposing", [0.1, 1e-9])
def test_equals_counting_everything(spark, monkeypatch, proposing):
    """The result must not depend on what the sample proposes, nor on how a text is sliced."""
    monkeypatch.setattr(phrases, "SAMPLE", proposing)
    monkeypatch.setattr(phrases, "SLICE", 500)
    rows = made_up_rows(3)
    table = spark.createDataFrame([(*row, 0, 0, "", 0) for row in rows], SCHEMA).repartition(3)
    got = phrases.collocations(spark, table, top=25, least_count=10)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 25, 10)


def test_a_full_set_of_proposals_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_in_set", lambda bits, lang, names: phrases.np.ones(len(names), bool))
    rows = made_up_rows(4)
    table = spark.createDataFrame(rows, "text string, lang string")
    got = phrases.collocations(spark, table, top=2000, least_count=12)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 2000, 12)


def test_empty_table_gives_no_phrases(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """Counts too large to draw from texts: a * a * 1000000 passes 64 bits."""
    a, left, right = 5_000_000_000, 7_000_000_001, 6_000_000_003
    table = spark.createDataFrame([("en", 0, "", 10 ** 13), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)],
                                  "lang string, size int, phrase string, times bigint")
    monkeypatch.setattr(phrases, "count_phrases", lambda *args, **kwargs: table)
    row = phrases.collocations(spark, table).first()
    assert row["score"] == 1000000 * a * a // (left * right)
