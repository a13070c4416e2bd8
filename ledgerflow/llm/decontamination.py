"""Find benchmark passages in documents with a Wu-Manber search over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import encode
from ledgerflow.session import checkpoint_root

WINDOW = 13
#: Bytes of benchmark text searched for at a time; a word of it takes some 200 bytes in each Python worker.
BLOCK_BYTES = 2 << 20
#: Bytes of benchmark text, in blocks, that one pass over the documents searches for.
PASS_BYTES = 64 << 20
#: Characters of documents that are kept while one block after another is searched for in them.
GATHERED_CHARS = 32 << 20

# ASCII letters in lower case and digits stay, other ASCII parts words, all other bytes stay.
_FOLD = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isalpha() else 32
              for b in range(256))

FOUND = "struct<words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def search_words(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, ASCII digits and all non-ASCII characters."""
    return encode(text).translate(_FOLD).split()


class PassageSearch:
    """Wu-Manber search for word sequences of one length.

    Blocks of two neighbouring words play the part of the method's character
    blocks. ``shift`` says how far the search may move on after reading the
    block at the end of its window; a block that ends a passage has no entry
    there but a bucket, split by the passage's first words, whose passages
    are then compared word by word. ``places`` gives the passages of each
    item in order; one that follows another brings only its last block.
    """

    def __init__(self, length: int, items: list[list[bytes]], places: list[tuple[int, int]]):
        self.length, self.items = length, items
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list[tuple[int, int]]]] = {}
        for item, at in places:
            words = items[item]
            for k in range(self.jump - 1 if at else 0, self.jump):
                part = tuple(words[at + k:at + k + self.block])
                self.shift[part] = min(self.shift.get(part, self.jump), self.jump - 1 - k)
            first = tuple(words[at:at + self.block])
            self.buckets.setdefault(part, {}).setdefault(first, []).append((item, at))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(position, item) of every occurrence."""
        end, n, shift, jump, block = self.length, len(words), self.shift, self.jump, self.block
        while end <= n:
            part = tuple(words[end - block:end])
            step = shift.get(part, jump)
            if step:
                end += step
                continue
            start = end - self.length
            for item, at in self.buckets[part].get(tuple(words[start:start + block]), ()):
                if self.items[item][at:at + self.length] == words[start:end]:
                    yield start, item
            end += 1


def build_searches(texts: list[str | None], window: int = WINDOW) -> list[PassageSearch]:
    """One search per window length: ``window`` words, or fewer for shorter texts."""
    items = [search_words(t) for t in texts]
    places: dict[int, list[tuple[int, int]]] = {}
    seen = set()
    for i, words in enumerate(items):
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            key = (i, *words[at:at + length])
            if key not in seen:  # a passage repeated within its item is looked for once
                seen.add(key)
                places.setdefault(length, []).append((i, at))
    return [PassageSearch(length, items, where) for length, where in sorted(places.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(rows: Iterable[tuple], limit: int) -> Iterator[list[tuple]]:
    """Rows of (id, text) in blocks of at most ``limit`` characters; a longer text is a block of its own."""
    block, size = [], 0
    for item, text in rows:
        if block and size + len(text or "") > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def find_benchmark_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, *,
                            text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                            window: int = WINDOW, block_bytes: int = BLOCK_BYTES, pass_bytes: int = PASS_BYTES,
                            output_col: str = "benchmark_hits") -> DataFrame:
    """Add to each document where benchmark passages occur in it.

    A passage is ``window`` consecutive words of a benchmark item, or the
    whole item if it has fewer. ``output_col`` (which replaces a column of
    that name) holds the document's number of ``words``, the word ``spans``
    covered by passages, merged, and the ids of the ``items`` they come from,
    distinct and sorted as text. Null and empty texts have no words; a null
    item id marks words but names no item; an empty benchmark finds nothing.
    All other columns stay as they are.

    The benchmark is searched for in blocks of at most ``block_bytes`` (a
    longer item is a block of its own), one after another while a part of the
    documents is in memory. So one pass over the documents does for up to
    ``pass_bytes`` of benchmark. A longer one takes further passes, each over
    a checkpoint of the last, and is searched whole in bounded memory as well.
    """
    checkpoint_root(spark)
    out = documents.withColumn(output_col, F.lit(None).cast(FOUND))
    items = benchmark.select(F.col(item_id_col).cast("string"), item_text_col).toLocalIterator()
    for number, rows in enumerate(_blocks(items, pass_bytes)):
        if number:
            out = out.checkpoint()
        search = _search_udf(spark, list(_blocks(rows, block_bytes)), window)
        out = out.withColumn(output_col, search(F.col(text_col), F.col(output_col)))
    return out


def _gathered(batches: Iterable[tuple[pd.Series, pd.DataFrame]], limit: int) -> Iterator[list[tuple]]:
    """(text, earlier spans, earlier items) of batches put together until they hold ``limit`` characters."""
    rows, size = [], 0
    for texts, earlier in batches:
        rows += zip(texts, earlier["spans"], earlier["items"])
        size += sum(len(text or "") for text in texts)
        if size >= limit:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _search_udf(spark: SparkSession, blocks: list[list[tuple]], window: int):
    shared = [spark.sparkContext.broadcast(rows) for rows in blocks]

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        build = lambda block: build_searches([text for _, text in block.value], window)
        searches = build(shared[0])
        for rows in _gathered(batches, GATHERED_CHARS if len(shared) > 1 else 0):
            sizes = [0] * len(rows)
            spans = [[(x["start"], x["end"]) for x in had] if had is not None else [] for _, had, _ in rows]
            items = [set(had if had is not None else ()) for _, _, had in rows]
            for block in shared:
                if len(shared) > 1:
                    searches = None  # frees the last block before the next is built
                    searches = build(block)
                for k, (text, _, _) in enumerate(rows):
                    words = search_words(text)
                    sizes[k] = len(words)
                    hits = [(at, at + s.length, item) for s in searches for at, item in s.find(words)]
                    if hits:
                        spans[k] = merge_spans([*spans[k], *((start, end) for start, end, _ in hits)])
                        items[k] |= {name for item in {h[2] for h in hits} if (name := block.value[item][0]) is not None}
            yield pd.DataFrame({"words": sizes, "spans": [[{"start": a, "end": b} for a, b in own] for own in spans],
                                "items": [sorted(own) for own in items]})

    return search.asNondeterministic()  # evaluated once, also when a filter reads the result


def contamination(documents: DataFrame, hits_col: str = "benchmark_hits") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``n_items`` and ``contaminated``: at least a twentieth of the words are hit."""
    hits = F.col(hits_col)
    n_hit = F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return (documents.withColumn("n_words", hits["words"]).withColumn("n_hit", n_hit)
            .withColumn("n_items", F.size(hits["items"]).cast("bigint"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report for every document how much of it repeats benchmark passages."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = contamination(find_benchmark_passages(spark, documents, benchmark))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "benchmark_hits.items"), 256).alias("items_sha256"), "contaminated")


def without_benchmark(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    hits = "benchmark_hits"
    while hits in documents.columns:
        hits += "_"
    found = find_benchmark_passages(spark, documents, benchmark, output_col=hits)
    n_hit = F.aggregate(F.col(hits)["spans"], F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.where((n_hit == 0) | (n_hit * 20 < F.col(hits)["words"])).select(*documents.columns)
