"""Phrases whose words keep company: exact counts by Toivonen's sampling method, ranked by their weakest cut."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

#: Share of the documents whose phrases propose what to count, and how often a phrase must occur among them.
SAMPLE = 0.1
SAMPLE_COUNT = 2
#: Bits of the set of proposed phrases. A full set only means that more phrases are counted than need be.
SLOTS = 1 << 26
#: Bytes of text that are counted at a time in a task.
SLICE = 1 << 20

#: Characters that end a piece of text; no phrase reaches over them.
_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Words of texts in order, with b"." between pieces, about ``SLICE`` bytes at a time."""
    data = b".".join(texts).lower().translate(_ENDS)
    at = 0
    while at < len(data):
        end = data.find(b".", at + SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(b".", b" . ").split()
        at = end + 1


def _in_set(bits: np.ndarray, lang: str, phrases: pa.Array) -> np.ndarray:
    """Which phrases are in a set made by ``_phrase_set``; a few others are taken for members."""
    start = crc32(f"{lang} ".encode())
    slots = np.fromiter((crc32(p, start) for p in phrases.to_pylist()), np.int64, len(phrases)) % SLOTS
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _phrase_set(spark: SparkSession, phrases: DataFrame) -> np.ndarray:
    """A set of the phrases as ``SLOTS`` bits, gathered block by block; its size does not depend on the phrases."""
    slot = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % SLOTS
    blocks = (phrases.select(slot.alias("slot")).groupBy(F.expr("slot div 32768").alias("block"))
              .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")))
    out = np.zeros(SLOTS // 8, np.uint8)
    for block, bits in blocks.toLocalIterator():
        out[block * 4096:block * 4096 + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return out


def _count_words(lang: str, tokens: list[bytes], most: int, proposed, frequent) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(words in a phrase, distinct phrases, occurrences) of one slice; see ``count_phrases`` for the two sets."""
    coded = pa.array([*tokens, b"."], pa.binary()).dictionary_encode()
    words, at = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    at[at == at[-1]] = -1
    names, last = words, np.arange(len(words))
    counted = np.ones(len(words), bool)  # by the pass before this one
    for size in range(1, most + 1):
        times = np.bincount(at[at >= 0], minlength=len(names))
        new = times > 0 if frequent is None else ~counted
        if new.any():
            yield size, names.filter(pa.array(new)), times[new]
        if size == most:
            return
        hopeful = np.ones(len(names), bool) if proposed is None else _in_set(proposed, lang, names)
        followed = hopeful if frequent is None else ~counted | _in_set(frequent, lang, names)
        left, right = at[:-1], at[1:]
        real = np.flatnonzero((left >= 0) & (right >= 0))
        real = real[followed[left[real]] & followed[right[real]]]
        pairs, which = np.unique(left[real] * len(names) + right[real], return_inverse=True)
        first, second = np.divmod(pairs, len(names))
        at = np.full(len(left), -1)
        at[real] = which
        counted = (counted & hopeful)[first] & (counted & hopeful)[second]
        names, last = pc.binary_join_element_wise(names.take(first), words.take(last[second]), b" "), last[second]


def _pass(shared, most: int):
    """Count phrases in record batches of ``(lang, text)``; a row of size 0 has the number of words."""

    def rows(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        proposed, frequent = shared.value
        for tokens in _slices(texts):
            for size, names, times in _count_words(lang, tokens, most, proposed, frequent):
                yield _rows(lang, size, names, times)
                if size == 1 and frequent is None:
                    yield _rows(lang, 0, pa.array([b""]), times.sum(keepdims=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = defaultdict(list), Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                texts[lang].append(text.as_py())
                held[lang] += len(texts[lang][-1])
                if held[lang] >= SLICE:
                    held[lang] = 0
                    yield from rows(lang, texts.pop(lang))
        for lang in list(texts):
            yield from rows(lang, texts.pop(lang))

    return count


def _rows(lang: str, size: int, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    same = np.zeros(len(phrases), np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]).take(pa.array(same)), pa.array(same + np.int32(size)), phrases.cast(pa.string()),
         pa.array(times.astype(np.int64))], ["lang", "size", "phrase", "times"])


def count_phrases(spark: SparkSession, documents: DataFrame, *, most_words: int = 3, least_count: int = 10,
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact occurrences of all phrases of up to ``most_words`` words that occur ``least_count`` times in a language.

    Returns ``(lang, size, phrase, times)``; a row of size 0 and phrase ``''``
    holds the number of words of each language.

    * A sample of the documents proposes phrases.
    * One pass over all documents counts the proposed phrases and their
      negative border: the phrases that were not proposed, although all
      shorter phrases in them were. Single words are always counted.
    * If a phrase of the border turns out frequent, longer phrases around it
      may have been missed. Another pass counts all phrases that the first
      one left out and whose parts are frequent, or were left out as well.
      Nothing can be missed after that, so there is no third pass.

    The result does not depend on the sample. What tasks know of the proposed
    phrases is a set of fixed size, however many phrases there are.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def counted(rows: DataFrame, proposed, frequent, least: int) -> DataFrame:
        shared = spark.sparkContext.broadcast((proposed, frequent))
        return (rows.mapInArrow(_pass(shared, most_words), "lang string, size int, phrase string, times bigint")
                .groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times"))
                .where((F.col("times") >= least) | (F.col("size") == 0)))

    parts = F.col("size").between(1, most_words - 1)
    sample = texts.sample(SAMPLE, seed=7)
    sampled = _phrase_set(spark, counted(sample, None, None, SAMPLE_COUNT).where(parts))
    path = scratch_path(spark, "phrases")
    counted(texts, sampled, None, least_count).write.parquet(f"{path}/pass=1")
    found = spark.read.parquet(f"{path}/pass=1")
    frequent = _phrase_set(spark, found.where(parts))
    if (frequent & ~sampled).any():
        counted(texts, sampled, frequent, least_count).write.parquet(f"{path}/pass=2")
        found = found.unionByName(spark.read.parquet(f"{path}/pass=2"))
    return found


def collocations(spark: SparkSession, documents: DataFrame, *, top: int = 2000, most_words: int = 3,
                 least_count: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language whose words occur together most of the time.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at blanks and tabs, with A-Z in lower case. A phrase that
    occurs ``a`` times can be cut in two parts that occur ``l`` and ``r``
    times; its score is the least ``floor(1000000 * a * a / (l * r))`` over
    all cuts. Phrases that stand inside a longer frequent phrase in half of
    their occurrences or more are left out.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, the ``top`` phrases
    of each language by score, occurrences and phrase; ``n`` is the number of
    words in the language. A null language counts as ``und``, a null or empty
    text has no words, and repeated rows count each time. Other columns are
    ignored, and an empty table gives no rows.
    """
    found = count_phrases(spark, documents, most_words=most_words, least_count=least_count,
                          text_col=text_col, lang_col=lang_col)
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    times = found.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("times").alias("part_times"))

    # Of each cut two rows, one for each part; their counts meet again under the phrase and the cut.
    cuts = phrases.select("lang", "phrase", "times", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"), "size")
    sides = cuts.select("lang", "phrase", "times", "cut", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), part(F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(1).alias("side"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("part")))).alias("at"))
    joined = sides.select("lang", "phrase", "times", "cut", "at.side", "at.part").join(times, ["lang", "part"])
    pairs = joined.groupBy("lang", "phrase", "times", "cut").agg(
        F.max(F.when(F.col("side") == 0, F.col("part_times"))).alias("l"),
        F.max(F.when(F.col("side") == 1, F.col("part_times"))).alias("r"))
    score = F.expr("(cast(1000000 as decimal(7,0)) * (cast(times as decimal(15,0)) * cast(times as decimal(15,0))))"
                   " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = (pairs.groupBy("lang", "phrase", "times").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
               .select("lang", "phrase", F.col("times").alias("a"), "cut.l", "cut.r", "cut.score"))

    spans = F.flatten(F.transform(F.expr("sequence(2, size - 1)"), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length))))
    longer = (phrases.where("size > 2").select("lang", "times", F.explode(spans).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("times").alias("within")))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < 50 * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = found.where("size = 0").select("lang", F.col("times").alias("n"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(spark, spark.read.parquet(f"{root}/documents.parquet"))
