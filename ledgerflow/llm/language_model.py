"""Score texts with a bigram language model smoothed by deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import encode, fold, mixed, word_keys
from ledgerflow.session import scratch_path

#: Bytes of text in a block (a longer text is a block of its own); memory for a block is about 40 times this.
BLOCK_BYTES = 6_000_000
#: Keys counted together in one group.
GROUP_KEYS = 1 << 20
#: Steps in which probability ratios are counted to learn the mixture weights, to a doubling.
FINE = 8
NEVER = -10_000

_END, _START = np.uint64(2), np.uint64(4)


def pack(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def occurrences(keys: np.ndarray) -> np.ndarray:
    """How often each element's value occurs in the array."""
    _, inverse, counts = distinct(keys)
    return counts[inverse]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the place of each element among them, and their counts."""
    order = np.argsort(keys)
    new = np.diff(keys[order].astype(np.uint64), prepend=np.uint64(0)) > 0
    new[:1] = True
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return keys[order][new], inverse, np.diff(starts, append=len(keys))


class Block:
    """The tokens of a block of texts: keys of words and of word pairs, in order.

    Every text ends with an end token. Word keys are even, pair keys odd, so
    both are counted alike. Keys have 63 bits; two of a billion different
    words or pairs share one with a chance of a few in a hundred.
    """

    def __init__(self, texts: list[bytes]):
        keys = [np.append(word_keys(text.lower().split()) & ~np.uint64(1), _END) for text in texts]
        self.sizes = np.array([len(k) for k in keys], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate(keys)
        before = np.empty_like(self.words)
        before[1:] = self.words[:-1]
        before[self.starts] = _START
        with np.errstate(over="ignore"):
            self.pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + self.words) | np.uint64(1)
        self.document = np.repeat(np.arange(len(texts)), self.sizes)

    def keys(self) -> np.ndarray:
        return np.concatenate((self.words, self.pairs))


def _make_blocks(id_name: str):
    """Gather texts to blocks, compressed, so that later steps read and move them cheaply."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack_text = zstandard.ZstdCompressor(level=3)
        rows: list[tuple] = []
        size = 0

        def block() -> pd.DataFrame:
            ids, texts, learn = zip(*rows)
            return pd.DataFrame({
                id_name: [list(ids)], "learn": [list(learn)], "sizes": [[len(t) for t in texts]],
                "texts": [pack_text.compress(b"".join(texts))], "tokens": [sum(len(t.split()) + 1 for t in texts)]})

        for batch in batches:
            for number, text, learn in batch.itertuples(index=False):
                data = encode(text)
                if rows and size + len(data) > BLOCK_BYTES:
                    yield block()
                    rows, size = [], 0
                rows.append((None if pd.isna(number) else number, data, bool(learn)))
                size += len(data)
        if rows:
            yield block()

    return make


def _texts(row) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(row.texts) if sum(row.sizes) else b""
    ends = np.cumsum(row.sizes)
    return [data[a:b] for a, b in zip(ends - np.asarray(row.sizes), ends)]


def _edges(groups: int) -> np.ndarray:
    """Least key of each group: equal ranges of keys, so sorted keys are grouped already."""
    return np.array([(k << 64) // groups for k in range(groups)], np.uint64)


def _ask(groups: int):
    """Send the distinct keys of a block, with their counts in training texts, to the groups that count them."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = _edges(groups)
        for batch in batches:
            for row in batch.itertuples():
                block = Block(_texts(row))
                learn = np.tile(np.asarray(row.learn, bool)[block.document], 2)
                keys = block.keys()
                known = np.sort(keys[learn])
                keys = np.sort(keys)
                keys = keys[np.append(True, keys[1:] != keys[:-1])]
                counts = (np.searchsorted(known, keys, "right") - np.searchsorted(known, keys)).astype(np.uint32)
                cuts = np.append(np.searchsorted(keys, edges), len(keys))
                used = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({
                    "part": used, "block": row.block, "keys": [pack(keys[cuts[k]:cuts[k + 1]]) for k in used],
                    "counts": [pack(counts[cuts[k]:cuts[k + 1]]) for k in used]})

    return ask


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of each key over all blocks and give every block the sums of its own keys, in its order."""
    keys = [unpack(k, np.uint64) for k in group["keys"]]
    values, inverse, _ = distinct(np.concatenate(keys))
    counts = np.concatenate([unpack(c, np.uint32) for c in group["counts"]]).astype(np.float64)
    sums = np.bincount(inverse, counts, len(values)).astype(np.int64)
    word = (values & np.uint64(1)) == 0
    ends = np.cumsum([len(k) for k in keys])
    out = pd.DataFrame({"block": group["block"], "part": group["part"], "types": 0, "tokens": 0,
                        "sums": [pack(sums[inverse[b - len(k):b]]) for k, b in zip(keys, ends)]})
    out.loc[out.index[0], ["types", "tokens"]] = [int((word & (sums > 0)).sum()), int(sums[word].sum())]
    return out


def _counted(blocks: pd.DataFrame, answers: pd.DataFrame) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """A block and, for each token, how often its word, its pair and the word before it occur in training texts."""
    block = Block(_texts(next(blocks.itertuples())))
    _, place, _ = distinct(block.keys())
    sums = np.concatenate([unpack(s, np.int64) for s in answers.sort_values("part")["sums"]])[place]
    words, pairs = sums[:len(block.words)], sums[len(block.words):]
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[block.starts] = words[-1]  # texts begin as often as they end
    return block, words, pairs, before


def bucket_of(context: np.ndarray) -> np.ndarray:
    """Bucket of contexts by how often they occur: by the power of two."""
    return np.log2(np.maximum(context, 0) + 1.0).astype(np.int64)


def _ratio(part: np.ndarray, whole: np.ndarray | float) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=np.asarray(whole) > 0)


def _step(ratio: np.ndarray) -> np.ndarray:
    return np.where(ratio > 0, np.round(FINE * np.log2(np.maximum(ratio, 1e-300))), NEVER).astype(np.int64)


def _deleted(tokens: int, types: int):
    """Count how well pairs and words foretell the tokens of texts whose own counts are taken out."""

    def count(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["bucket", "pair", "word", "times"]
        if not len(blocks) or not any(blocks["learn"].iloc[0]):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
        block, words, pairs, before = _counted(blocks, answers)
        own = block.document.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        with np.errstate(over="ignore"):
            own_words = occurrences(mixed(block.words + own))
            pairs = pairs - occurrences(mixed(block.pairs + own))
        own_before = np.empty_like(own_words)
        own_before[1:] = own_words[:-1]
        own_before[block.starts] = 1
        before, words = before - own_before, words - own_words
        learn = np.asarray(blocks["learn"].iloc[0], bool)[block.document]
        rest = tokens - block.sizes[block.document]
        cells = np.column_stack((bucket_of(before), _step(_ratio(pairs, before) * (types + 1)),
                                 _step(_ratio(words, rest) * (types + 1))))[learn]
        found = pd.DataFrame(cells, columns=columns[:3])
        return found.groupby(columns[:3]).size().reset_index(name="times")

    return count


def mixture_weights(cells: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform estimates for each bucket, by expectation-maximisation.

    Each cell holds how many ``times`` a token of a ``bucket`` had its pair
    and word estimates at these ratios to the uniform one. Buckets with few
    tokens lean on the weights of all buckets together; without any cell the
    uniform estimate stands alone.
    """
    if not len(cells):
        return np.tile([0.0, 0.0, 1.0], (64, 1))
    value = lambda steps: np.where(steps == NEVER, 0.0, np.exp2(np.maximum(steps, -8000) / FINE))
    parts = np.column_stack((value(cells["pair"].to_numpy()), value(cells["word"].to_numpy()), np.ones(len(cells))))
    times, bucket = cells["times"].to_numpy(float), cells["bucket"].to_numpy(np.int64)

    def maximise(where: np.ndarray, prior: np.ndarray, strength: float) -> np.ndarray:
        weights = prior
        for _ in range(rounds):
            shares = parts[where] * weights
            shares *= (times[where] / shares.sum(1))[:, None]
            weights = (shares.sum(0) + strength * prior) / (times[where].sum() + strength)
        return weights

    even = np.full(3, 1 / 3)
    overall = maximise(np.ones(len(cells), bool), even, 1.0)
    weights = np.array([maximise(bucket == b, overall, 20.0) for b in range(64)])
    weights[0, 0] = 0.0  # no pair begins with a word never seen, so the other two share its weight
    weights[0] /= weights[0].sum()
    return weights


def _score(id_name: str, tokens: int, types: int, weights: np.ndarray):
    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(blocks):
            return pd.DataFrame({c: [] for c in (id_name, "learn", "n_tokens", "n_known", "base_score", "score")})
        block, words, pairs, before = _counted(blocks, answers)
        base = np.log10((words + 0.1) / (tokens + 0.1 * (types + 1)))
        share = weights[bucket_of(before)]
        chance = (share[:, 0] * _ratio(pairs, before) + share[:, 1] * _ratio(words, float(tokens))
                  + share[:, 2] / (types + 1))
        total = lambda values: np.add.reduceat(values, block.starts)
        return pd.DataFrame({id_name: blocks[id_name].iloc[0], "learn": blocks["learn"].iloc[0], "n_tokens": block.sizes,
                             "n_known": total((words > 0).astype(np.int64)), "base_score": total(base),
                             "score": total(np.log10(chance))})

    return score


def language_model_scores(spark: SparkSession, documents: DataFrame, learn: Column, *, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that ``learn`` selects.

    The model mixes three estimates of the next word: its share after the
    word before it, its share of all words, and an even share for each known
    word and for all unknown ones together. The mixture depends on how often
    the word before was seen; it is learned from all training texts, each
    judged by counts from which its own are deleted.

    Returns, under these names: ``doc_id``, ``learn``, ``n_tokens`` (words and
    one end), ``n_known`` (of them, those seen in training), ``base_score``
    (single words, 0.1 added to each count), ``score`` and ``train_tokens``.
    Null and empty texts consist of the end alone. Without training texts all
    words are unknown and have probability 1.

    Texts are gathered to blocks. Each block sends its distinct words and
    pairs, packed, to groups that add up the counts of all blocks and answer
    with the sums for that block. So every count is exact, none has to fit in
    the memory of one machine, and a frequent word is one number a block.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    path = scratch_path(spark, "language-model")
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    (rows.mapInPandas(_make_blocks("doc_id"), f"doc_id array<{kind}>, learn array<boolean>, sizes array<bigint>, "
                                              "texts binary, tokens bigint")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks")
    size = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    groups = max(1, round(1.4 * size / GROUP_KEYS))
    asked = blocks.mapInPandas(_ask(groups), "part bigint, block bigint, keys binary, counts binary")
    (asked.groupBy("part").applyInPandas(_answer, "block bigint, part bigint, types bigint, tokens bigint, sums binary")
     .write.parquet(f"{path}/answers"))
    answers = spark.read.parquet(f"{path}/answers")
    types, tokens = answers.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def together(some: DataFrame, sums: DataFrame, function, schema: str) -> DataFrame:
        return some.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(function, schema)

    cells = together(blocks, answers, _deleted(tokens, types), "bucket bigint, pair bigint, word bigint, times bigint")
    # Ratios are counted in steps, so this stays a small table for any corpus.
    counted = cells.groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas()
    scored = together(blocks, answers, _score("doc_id", tokens, types, mixture_weights(counted)),
                      f"doc_id {kind}, learn boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned without the tenth that is held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    scored = language_model_scores(spark, documents, fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
