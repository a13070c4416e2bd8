"""Word splitting and training samples shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return text.encode("utf-8", "replace") if isinstance(text, str) else b""


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case.

    Works on UTF-8 bytes, where both rules touch ASCII alone and run at the
    speed of the byte functions.
    """
    return encode(text).lower().split()


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit key of each word, the same in every process.

    Sums the word's bytes weighted by powers of an odd number and mixes the
    result, for all words of a text at once.
    """
    if not words:
        return np.zeros(0, np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data), dtype=np.int64) - np.repeat(starts, sizes)
    with np.errstate(over="ignore"):
        keys = np.add.reduceat(data * _powers(int(sizes.max()))[place], starts)
    return mixed(keys)


def _powers(count: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < count:
        with np.errstate(over="ignore"):
            _POWERS = np.cumprod(np.full(max(64, 2 * count), base, np.uint64))
    return _POWERS


_POWERS = np.zeros(0, np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits (a one-to-one mapping)."""
    with np.errstate(over="ignore"):
        k = keys.astype(np.uint64)
        k = (k ^ (k >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        k = (k ^ (k >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return k ^ (k >> np.uint64(32))


def fold(id_col: Column, folds: int) -> Column:
    """Fold of a row, 0 to ``folds`` - 1, from the checksum of its id as text; a null id counts as empty."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column,
                    max_rows: int, max_chars: int) -> pd.DataFrame:
    """Texts and 0/1 labels of a bounded sample of the labelled documents, collected.

    ``learn`` says which label rows may be used; rows with a null label or id
    are left out, and a document with both labels counts as 1. The sample
    takes whole documents in the order of a hash of their id until either
    bound is met, so it is the same on every run. Of rows that repeat an id
    the one with the shortest text is taken, however many there are. Texts
    longer than a sixteenth of ``max_chars`` are left out, as a few of them
    would use up the sample. Returns columns ``text`` and ``label``.
    """
    picked = (labels.where(learn & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .withColumn("place", F.xxhash64("doc_id", F.lit(17)))
              .orderBy("place", "doc_id").limit(max_rows))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    version = F.struct(F.length("text").alias("chars"), F.xxhash64("text").alias("hash"))
    # At most one small row for each picked document from here on.
    versions = (texts.select("doc_id", version.alias("version")).join(F.broadcast(picked), "doc_id")
                .groupBy("doc_id", "label", "place").agg(F.min("version").alias("version"))
                .where(F.col("version.chars") <= max_chars // 16))
    upto = F.sum("version.chars").over(Window.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    chosen = versions.withColumn("upto", upto).where(F.col("upto") <= max_chars).drop("upto")
    rows = (texts.withColumn("version", version).join(F.broadcast(chosen), ["doc_id", "version"])
            .dropDuplicates(["doc_id"]).select("place", "doc_id", "text", "label").toPandas())
    return rows.sort_values(["place", "doc_id"], ignore_index=True)[["text", "label"]]
