"""Toxicity scores from a fuzzy lexicon and the words around its matches."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerflow.llm.logistic import fit_logistic, predict_logistic
from ledgerflow.llm.text import fold, training_sample

#: Bounds of the labelled sample from which terms and weights are learned.
TRAIN_ROWS = 8_000
TRAIN_CHARS = 20_000_000
#: Shortest term, and the lengths from which one and two spelling errors are allowed.
SHORTEST = 4
ONE_ERROR, TWO_ERRORS = 4, 10
THRESHOLD = 0.5
#: Characters on each side of a match in which quotation marks and other matches count.
CONTEXT = 80

_WORD = re.compile(r"[^\W\d_]+")
_RUN = re.compile(r"[^\W_]+")
_MIXED = re.compile(r"(?<![^\W_])(?:[^\W\d_]+\d|\d+[^\W\d_])[^\W_]*")
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"


def letters(text: str | None) -> list[str]:
    """Lower-case words of letters."""
    return _WORD.findall(text.lower()) if isinstance(text, str) else []


def mixed_words(text: str | None) -> list[str]:
    """Lower-case words of letters and digits, in which a digit may stand for a letter."""
    return _MIXED.findall(text.lower()) if isinstance(text, str) else []


def allowed_errors(term: str) -> int:
    return 0 if len(term) < ONE_ERROR else 1 if len(term) < TWO_ERRORS else 2


class FuzzyLexicon:
    """The trie of a lexicon intersected with Levenshtein automata.

    Terms are beginnings of words; a term that ends in ``$`` must be the whole
    word. A state of the intersection is a set of trie nodes, each with the
    errors made on the way. States and their successors are worked out when
    first needed and kept, so that a word mostly costs one lookup for each
    letter until no term can match any more. Terms in ``exact`` allow no errors.
    """

    def __init__(self, terms: Iterable[str], exact: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.limit = [0]  # the most errors allowed by any term below a node
        self.term: list[str | None] = [None]
        for term in sorted(terms):
            node, errors = 0, 0 if term in exact else allowed_errors(term.rstrip("$"))
            self.limit[0] = max(self.limit[0], errors)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.limit.append(0)
                    self.term.append(None)
                node = self.children[node][letter]
                self.limit[node] = max(self.limit[node], errors)
            self.term[node] = term
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.number: dict[tuple, int] = {}
        self.next: list[dict[str, int]] = []
        self.found: list[tuple[int, str] | None] = []
        self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """Number of the state that holds these nodes and all reached from them by letters left out."""
        todo = list(reached.items())
        while todo:
            node, errors = todo.pop()
            for letter, child in self.children[node].items():
                if letter != "$" and errors < self.limit[child] and errors + 1 < reached.get(child, 99):
                    reached[child] = errors + 1
                    todo.append((child, errors + 1))
        key = tuple(sorted(reached.items()))
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
            self.next.append({})
            ends = [(errors, self.term[n]) for n, errors in key if self.term[n] and errors <= self.limit[n]]
            self.found.append(min(ends, default=None))
        return self.number[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, errors: int) -> None:
            if errors <= self.limit[node] and errors < reached.get(node, 99):
                reached[node] = errors

        for node, errors in self.states[state]:
            reach(node, errors + 1)
            for other, child in self.children[node].items():
                if other != "$":
                    reach(child, errors + (other != letter))
        return self._state(reached) if reached else -1

    def match(self, word: str) -> tuple[int, str] | None:
        """Fewest errors and the term with which the word matches, or None."""
        state, best = 0, None
        for letter in word:
            after = self.next[state].get(letter)
            if after is None:
                if len(self.states) > 200_000:  # memory stays bounded; the states are worked out anew
                    self._reset()
                    return self.match(word)
                after = self.next[state][letter] = self._step(state, letter)
            if after < 0:
                return best
            state = after
            if (found := self.found[state]) and (best is None or found < best):
                best = found
        for node, errors in self.states[state]:
            end = self.children[node].get("$")
            if end is not None and errors <= self.limit[end] and (best is None or (errors, self.term[end]) < best):
                best = errors, self.term[end]
        return best


class WordTable:
    """The distinct words of each text as numbers, which takes a few bytes a word.

    Words with digits are added after the terms are learned: they can match a
    term, but are none themselves.
    """

    def __init__(self, texts: Iterable[str | None]):
        number: dict[str, int] = {}
        self.documents = [np.array([number.setdefault(w, len(number)) for w in set(letters(t))], np.int64) for t in texts]
        self.words = list(number)

    def add_mixed(self, texts: Iterable[str | None]) -> None:
        """Add the words with digits, once the terms are learned."""
        number = {w: k for k, w in enumerate(self.words)}
        self.documents = [np.concatenate((own, np.array([number.setdefault(w, len(number)) for w in set(mixed_words(t))], np.int64)))
                          for own, t in zip(self.documents, texts)]
        self.words = list(number)

    def without_copies(self, labels: np.ndarray) -> list[int]:
        """One document of each label and longest word, so that near copies don't count as evidence."""
        order = sorted(range(len(self.words)), key=lambda k: (len(self.words[k]), self.words[k]))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return sorted({(y, rank[words].max() if len(words) else -1): k
                       for k, (words, y) in enumerate(zip(self.documents, labels))}.values())

    def count(self, labels: np.ndarray, chosen: list[int], length: int | None) -> dict[str, tuple[int, int]]:
        """Toxic and clean documents with words that begin with each stem of ``length`` letters, or with each word."""
        number: dict[str, int] = {}
        if length is None:
            stem = np.array([number.setdefault(f"{w}$", len(number)) if len(w) >= SHORTEST else -1 for w in self.words])
        else:
            stem = np.array([number.setdefault(w[:length], len(number)) if len(w) >= length else -1 for w in self.words])
        if not number:
            return {}
        document = np.repeat(np.arange(len(chosen)), [len(self.documents[k]) for k in chosen])
        stems = stem[np.concatenate([self.documents[k] for k in chosen])]
        pairs = np.sort(document[stems >= 0] * len(number) + stems[stems >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        toxic = labels[chosen][pairs // len(number)] == 1
        inside = np.bincount(pairs[toxic] % len(number), minlength=len(number))
        outside = np.bincount(pairs[~toxic] % len(number), minlength=len(number))
        return {s: (int(inside[k]), int(outside[k])) for s, k in number.items() if inside[k]}


def learn_terms(table: WordTable, labels: np.ndarray) -> list[str]:
    """Words, and beginnings of words, that mark toxic documents.

    A term is over twenty times as frequent in toxic documents as in clean
    ones, and so often found there that chance would hardly bring up one such
    term among all candidates. Of nested terms the shortest counts,
    lengthened as long as it loses few documents; a term found only as a
    whole word ends in ``$``.
    """
    chosen = table.without_copies(labels)
    toxic = int((labels[chosen] == 1).sum())
    clean = len(chosen) - toxic
    rate = (toxic + 1) / (toxic + clean + 2)
    candidates, seen = 1, {}
    for length in [None, *range(SHORTEST, max(map(len, table.words), default=0) + 1)]:
        counts = table.count(labels, chosen, length)
        candidates += len(counts)
        often = {s: c for s, c in counts.items() if c[0] >= 3}
        seen |= often
        if length is not None and not often:  # longer beginnings are no more frequent
            break

    def marks(n: int, other: int) -> bool:
        share = (n - 0.01) / (n + other)
        surprise = (n + other) * (share * math.log(share / rate) + (1 - share) * math.log((1 - share) / (1 - rate)))
        return n / (toxic + 1) > 20 * other / (clean + 1) and surprise > math.log(candidates)

    longer: dict[str, list[str]] = {}
    for s in seen:
        longer.setdefault(s[:-1], []).append(s)
    terms, covered = [], set()
    for s in sorted((s for s, c in seen.items() if marks(*c)), key=lambda s: (len(s), s)):
        if any(s[:k] in covered for k in range(SHORTEST, len(s))):
            continue
        covered.add(s)
        while more := [t for t in longer.get(s, ()) if seen[t][0] >= 0.95 * seen[s][0]]:
            s = max(more, key=lambda t: (seen[t][0], t))
        terms.append(s)
    return terms


def crowded_terms(terms: list[str], words: list[str], seen: np.ndarray, used: np.ndarray, ratio: float) -> set[str]:
    """Terms among so many ordinary words that a new near spelling is likely one more of these.

    Near spellings found in a single clean document tell how often a new text
    brings up another. A term must be over twenty times as frequent in toxic
    documents for its near spellings to count. ``seen`` and ``used`` count the
    clean and the toxic documents with each word, ``ratio`` is toxic to clean.
    """
    lexicon = FuzzyLexicon(terms)
    exact, fresh = Counter(), Counter()
    for k, word in enumerate(words):
        if found := lexicon.match(word):
            if found[0] == 0:
                exact[found[1]] += int(used[k])
            elif seen[k] == 1 and used[k] <= 1:
                fresh[found[1]] += 1
    return {t for t in terms if exact[t] <= 20 * ratio * fresh[t]}


def matching_words(text: str, hits: dict[str, int]) -> Iterator[re.Match]:
    """Words in ``hits`` in order; a word with digits counts as a whole if none of its parts of letters matches."""
    for run in _RUN.finditer(text):
        parts = [part for part in _WORD.finditer(text, *run.span()) if part[0] in hits]
        yield from parts or ([run] if run[0] in hits else [])


def context_counts(text: str, hits: dict[str, int]) -> np.ndarray:
    """Counts of matches by kind: exact, misspelled, quoted, and near another match.

    ``hits`` maps matching words to their errors. A match between an opening
    and a closing quotation mark, both within ``CONTEXT`` characters on the
    same line, is quoted and counts as neither exact nor misspelled. A
    misspelled match counts once: repeated, it is rather a name than an error.
    """
    exact = wrong = quoted = together = 0
    last, known = None, set()
    for found in matching_words(text.lower(), hits) if hits else ():
        errors = hits[found[0]]
        before = text[max(0, found.start() - CONTEXT):found.start()].rpartition("\n")[2]
        after = text[found.end():found.end() + CONTEXT].partition("\n")[0]
        opened = max(map(before.rfind, _OPENING)) >= 0 and before.count('"') % 2 + sum(
            before.count(c) for c in "“„«‘") > sum(before.count(c) for c in "”»’")
        if opened and any(c in after for c in _CLOSING):
            quoted += 1
            continue
        exact, wrong = exact + (errors == 0), wrong + (errors > 0 and found[0] not in known)
        known.add(found[0])
        together += last is not None and found.start() - last <= CONTEXT
        last = found.end()
    return np.array([exact, wrong, quoted, together], float)


def features(text: str | None, hits: dict[str, int]) -> np.ndarray:
    """Presence and amount of all plain matches, the misspelled among them, quoted ones and neighbours.

    Misspelled matches are part of the first count, so they weigh as much as
    exact ones unless the labelled texts show a difference.
    """
    counts = context_counts(text or "", hits)
    counts[0] += counts[1]
    return np.concatenate((counts > 0, np.log1p(counts)))


class ToxicityModel:
    """Lexicon, known harmless words and context weights, learned from labelled texts."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        table = WordTable(texts)
        self.terms = learn_terms(table, labels)
        table.add_mixed(texts)
        seen, used = np.zeros((2, len(table.words)), np.int64)
        for words, label in zip(table.documents, labels):
            (used if label == 1 else seen)[words] += 1
        ratio = (int((labels == 1).sum()) + 1) / (int((labels == 0).sum()) + 1)
        self.exact = crowded_terms(self.terms, table.words, seen, used, ratio)
        lexicon = FuzzyLexicon(self.terms, self.exact)
        matches = {k: m[0] for k, w in enumerate(table.words) if (m := lexicon.match(w))}
        matching, most = np.zeros(len(table.words), bool), np.full(len(table.words), ratio)
        matching[list(matches)] = True
        most[[k for k, errors in matches.items() if errors]] *= 5

        def harmless(words: np.ndarray, label: int | None = None) -> np.ndarray:
            """A near spelling that clean documents use as often is a word of its own; one document can be left out."""
            clean, toxic = seen[words] - (label == 0), used[words] - (label == 1)
            return (clean > 0) & (toxic <= most[words] * clean)

        every = np.flatnonzero(matching)
        self.harmless = {table.words[k] for k in every[harmless(every)]}
        rows, judged = [], []
        for text, words, label in zip(texts, table.documents, labels):
            # Without its own document a word is judged as in a new text, so the weights allow for words never seen.
            words = words[matching[words]]
            hits = {table.words[k]: matches[k] for k in words[~harmless(words, label)].tolist()}
            rows.append(features(text, hits))
            judged.append(float(label))
            if label == 1 and hits:  # terms are misspelled to slip past filters, which the labelled texts may not show
                rows.append(features(text, dict.fromkeys(hits, 1)))
                judged.append(1.0)
        self.weights = fit_logistic(np.array(rows).reshape(len(rows), 8), np.array(judged))

    def hits(self, words: set[str], lexicon: FuzzyLexicon) -> dict[str, int]:
        return {w: m[0] for w in words if (m := lexicon.match(w)) and w not in self.harmless}

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        """Scores in order. Texts are taken in blocks, whose distinct words are matched once."""
        lexicon = FuzzyLexicon(self.terms, self.exact)
        texts = list(texts)
        for at in range(0, len(texts), 256):
            block = texts[at:at + 256]
            words = [{*letters(t), *mixed_words(t)} for t in block]
            hits = self.hits(set().union(*words), lexicon)
            table = np.array([features(t, {w: hits[w] for w in hits.keys() & own}) for t, own in zip(block, words)])
            yield from predict_logistic(table, self.weights).tolist()


def train_toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
                   max_rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> ToxicityModel:
    """Learn from the labelled rows that ``learn`` allows, at most ``max_rows`` documents of ``max_chars`` in all."""
    rows = training_sample(documents, labels, "toxic", F.lit(True) if learn is None else learn, max_rows, max_chars)
    return ToxicityModel(rows["text"].tolist(), rows["label"].to_numpy())


def toxicity_score(spark: SparkSession, model: ToxicityModel, text_col: Column) -> Column:
    """Score of each whole text, from 0 to 1, where 1 is toxic.

    Null and empty texts get the score of a text without any match, as do all
    texts if the model saw no toxic example.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(shared.value.scores(batch)), dtype="float64")

    return score.asNondeterministic()(text_col)  # evaluated once, also when a filter reads the result


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the labels that is held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_toxicity(documents, labels, ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    model = train_toxicity(documents, labels)
    score = "toxicity"
    while score in documents.columns:
        score += "_"
    return (documents.withColumn(score, toxicity_score(spark, model, F.col("text")))
            .where(F.col(score) < THRESHOLD).select(*documents.columns))
