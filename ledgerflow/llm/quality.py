"""Document quality by attention over passages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerflow.llm.logistic import sigmoid
from ledgerflow.llm.text import encode, fold, training_sample

#: Bounds of the labelled sample from which the model is learned.
TRAIN_ROWS = 6_000
TRAIN_CHARS = 16_000_000
PASSAGE_WORDS = 64
THRESHOLD = 0.7
#: Texts are encoded in pieces of at most this many bytes, cut between words where there are any.
PIECE = 1 << 20

_PAIRS = 64  # hashed pairs of neighbouring bytes


def _classes() -> np.ndarray:
    """Class of each byte: letters in two cases, digits, white space, sentence marks, other ASCII, non-ASCII."""
    out = np.full(256, 5)
    for k, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:?!'\"()-")):
        out[list(members)] = k
    out[128:] = 6
    return out


_CLASS = _classes()
WIDTH = 7 + _PAIRS + 5


def _pieces(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        end = at + PIECE
        if end < len(data):
            end = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end)) + 1 or end
        yield data[at:end]
        at = end


def encode_passages(text: str | None) -> Iterator[np.ndarray]:
    """Feature rows of all passages of a text, a piece of it at a time; an empty text is one empty passage.

    A passage is ``PASSAGE_WORDS`` words. Its features are the shares of the
    byte classes and of hashed byte pairs, word length, how many of its words
    are distinct, repeat the word before or stood in the passage before, and
    how long it is.
    """
    before: set[bytes] = set()
    data = encode(text)
    if not data.split(None, 1):
        yield np.zeros((1, WIDTH), np.float32)
        return
    for piece in _pieces(data):
        words = piece.split()
        if not words:
            continue
        count = -(-len(words) // PASSAGE_WORDS)
        codes = np.frombuffer(piece, np.uint8)
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        starts = ~blank
        starts[1:] &= blank[:-1]
        passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
        size = np.maximum(np.bincount(passage, minlength=count), 1)[:, None]
        kinds = np.bincount(passage * 7 + _CLASS[codes], minlength=count * 7).reshape(count, 7) / size
        pair = (codes[:-1].astype(np.int64) * 31 + codes[1:] * 17) % _PAIRS
        pairs = np.bincount(passage[:-1] * _PAIRS + pair, minlength=count * _PAIRS).reshape(count, _PAIRS) / size
        more = np.zeros((count, 5))
        for k in range(count):
            own = words[k * PASSAGE_WORDS:(k + 1) * PASSAGE_WORDS]
            distinct = set(own)
            more[k] = (size[k, 0] / len(own) / 10, len(distinct) / len(own), len(distinct & before) / len(distinct),
                       sum(map(bytes.__eq__, own, own[1:])) / len(own), len(own) / PASSAGE_WORDS)
            before = distinct
        yield np.hstack((np.sqrt(kinds), np.sqrt(pairs), more)).astype(np.float32)


class AttentionModel:
    """Gated attention over the passages of a document.

    A passage is encoded as ``h = tanh(f E)``. Its weight among the passages
    of its document is the softmax of ``w . (tanh(h V) * sigmoid(h U))``, and
    the document is scored by a logistic function of the weighted mean of
    ``h``. Everything is learned from document labels by gradient descent
    (Adam) on the log loss.
    """

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.mean, self.scale = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32)
        self.weights = {"E": draw(WIDTH + 1, hidden), "V": draw(hidden, gate), "U": draw(hidden, gate),
                        "w": draw(gate), "c": draw(hidden), "b": np.zeros(1, np.float32)}
        self.rng = rng

    def _inputs(self, passages: np.ndarray) -> np.ndarray:
        scaled = np.clip((passages - self.mean) / self.scale, -8, 8)
        return np.hstack((scaled, np.ones((len(scaled), 1), np.float32)))

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.weights
        hidden = np.tanh(inputs @ p["E"])
        left, right = np.tanh(hidden @ p["V"]), sigmoid(hidden @ p["U"])
        return hidden, left, right, (left * right) @ p["w"]

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 24, batch: int = 64,
            rate: float = 4e-3, decay: float = 1e-4) -> None:
        """Learn from the passages of each document and its 0/1 label; without documents, all scores stay near 0.5."""
        if not documents:
            self.weights["c"][:] = 0
            return
        everything = np.concatenate(documents)
        self.mean, self.scale = everything.mean(0), everything.std(0) + 1e-3
        del everything
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        batches = -(-len(documents) // batch)
        epochs = max(epochs, 600 // batches)  # small samples are gone over more often
        step, steps = 0, epochs * batches
        for _ in range(epochs):
            order = self.rng.permutation(len(documents))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                slopes = self._slopes([documents[k] for k in chosen], labels[chosen])
                step += 1
                pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for k, slope in slopes.items():
                    slope = slope + decay * self.weights[k]
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope * slope - second[k])
                    self.weights[k] -= (pace * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)

    def _slopes(self, documents: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss of a batch."""
        p, sizes = self.weights, np.array([len(d) for d in documents])
        starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        inputs = self._inputs(np.concatenate(documents))
        hidden, left, right, energy = self._attend(inputs)
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
        share /= np.add.reduceat(share, starts)[owner]
        pooled = np.add.reduceat(share[:, None] * hidden, starts)
        error = (sigmoid(pooled @ p["c"] + p["b"]) - labels) / len(labels)
        back = error[:, None] * p["c"]
        gain = (hidden * back[owner]).sum(1)
        energy_back = share * (gain - np.add.reduceat(share * gain, starts)[owner])
        gated = energy_back[:, None] * p["w"]
        left_back, right_back = gated * right * (1 - left ** 2), gated * left * right * (1 - right)
        hidden_back = share[:, None] * back[owner] + left_back @ p["V"].T + right_back @ p["U"].T
        return {"E": inputs.T @ (hidden_back * (1 - hidden ** 2)), "V": hidden.T @ left_back, "U": hidden.T @ right_back,
                "w": (left * right).T @ energy_back, "c": pooled.T @ error, "b": error.sum(keepdims=True)}

    def score(self, passages: Iterable[np.ndarray]) -> float:
        """Score of a document from its passages, which may come in pieces: sums of the softmax are kept so far."""
        top, total, pooled = -np.inf, 0.0, 0.0
        for part in passages:
            hidden, _, _, energy = self._attend(self._inputs(part))
            high = max(top, float(energy.max()))
            share = np.exp(energy - high)
            shrink = np.exp(top - high)
            total, pooled, top = total * shrink + share.sum(), pooled * shrink + share @ hidden, high
        return float(sigmoid(pooled / total @ self.weights["c"] + self.weights["b"])[0])


def train_quality(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
                  max_rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> AttentionModel:
    """Learn from the labelled rows that ``learn`` allows, at most ``max_rows`` documents of ``max_chars`` in all."""
    rows = training_sample(documents, labels, "quality", F.lit(True) if learn is None else learn, max_rows, max_chars)
    model = AttentionModel()
    model.fit([np.concatenate(list(encode_passages(t))) for t in rows["text"]], rows["label"].to_numpy(np.float32))
    return model


def quality_score(spark: SparkSession, model: AttentionModel, text_col: Column) -> Column:
    """Quality of each whole text, from 0 to 1; null and empty texts are scored as one empty passage."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(encode_passages(text)) for text in batch], dtype="float64")

    return score.asNondeterministic()(text_col)  # evaluated once, also when a filter reads the result


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned without the quarter of the labels that is held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_quality(documents, labels, ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
