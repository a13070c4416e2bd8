"""Near-copies by SimHash fingerprints, matched by meeting in the middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerflow.llm.text import mixed, spaced_words
from ledgerflow.operators.components import connected_components
from ledgerflow.session import checkpoint_root, scratch_path

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
#: Variants that meet in one group; a group takes about 60 bytes of memory for each.
GROUP_VARIANTS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text, as a signed integer.

    A bit is set if it is set in more than half of the hashes (XXH64) of the
    text's shingles, repeats included. A text shorter than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


@F.pandas_udf(LongType())
def simhash(texts: pd.Series) -> pd.Series:
    """SimHash fingerprint of each text."""
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _flips() -> tuple[np.ndarray, int]:
    """Bit masks that lead from a fingerprint to its variants; the first 65 change at most one bit."""
    one = [1 << i for i in range(64)]
    half = [(1 << i) | (1 << j) for low in (0, 32) for i in range(low, low + 32) for j in range(i + 1, low + 32)]
    return np.array([*one, 0, *half], np.uint64), 65


_FLIPS, _NEAR = _flips()


def variants(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variants of fingerprints within half of ``MAX_BITS``, rounded up, and the number of the flip behind each.

    Two fingerprints at most three bits apart always share a variant:

    * one or three bits apart, one of them has an even number of set bits. It
      also emits itself and all variants with two bits changed in one half of
      the word. Of three bits two lie in one half; changing them leads one
      bit beside the other fingerprint, which emits that as well;
    * two bits apart, changing one bit in each leads to the same variant.

    So fingerprints with an odd count of bits need 64 variants, the others
    1,057, and a variant with only one owner costs a few bytes of shuffle.
    """
    even = np.bitwise_count(prints) % 2 == 0
    near = prints[:, None] ^ _FLIPS[None, :64]
    far = prints[even][:, None] ^ _FLIPS[None, 64:]
    codes = np.arange(len(_FLIPS), dtype=np.uint16)
    return (np.concatenate((near.ravel(), far.ravel())),
            np.concatenate((np.tile(codes[:64], len(near)), np.tile(codes[64:], len(far)))))


def _deal(groups: int):
    """Emit variants packed by group: one row for each group and block of fingerprints."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for at in range(0, len(prints), 1024):
                found, codes = variants(prints[at:at + 1024])
                group = (mixed(found) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                group, found, codes = group[order], found[order], codes[order]
                cuts = np.flatnonzero(np.diff(group)) + 1
                first = np.concatenate(([0], cuts))
                last = np.concatenate((cuts, [len(group)]))
                yield pd.DataFrame({
                    "part": group[first],
                    "variants": [found[a:b].tobytes() for a, b in zip(first, last)],
                    "flips": [codes[a:b].tobytes() for a, b in zip(first, last)],
                })

    return deal


def _meet(group: pd.DataFrame) -> pd.DataFrame:
    """Link the owners of each shared variant to one owner at most one bit away from it.

    All other owners are within three bits of that one, so the links of a
    variant follow the number of its owners and not their pairs. Variants
    with no such owner need no link: their owners meet elsewhere if they are
    close enough.
    """
    found = np.frombuffer(b"".join(group["variants"]), np.uint64)
    codes = np.frombuffer(b"".join(group["flips"]), np.uint16)
    order = np.argsort(found)
    found = found[order]
    same = found[1:] == found[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    found, codes = found[shared], codes[order[shared]]
    owners = found ^ _FLIPS[codes]
    order = np.lexsort((owners, codes >= _NEAR, found))
    found, codes, owners = found[order], codes[order], owners[order]
    start = np.concatenate(([True], found[1:] != found[:-1]))[:len(found)]
    hub = np.flatnonzero(start)[np.cumsum(start) - 1] if len(found) else np.zeros(0, np.int64)
    keep = (codes[hub] < _NEAR) & (owners != owners[hub]) if len(found) else np.zeros(0, bool)
    return pd.DataFrame({"a": owners[hub][keep].view(np.int64), "b": owners[keep].view(np.int64)}).drop_duplicates()


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most three bits apart.

    ``prints`` has a column ``fingerprint`` (bigint) of distinct values. The
    links connect the same fingerprints as all pairs would, but a dense group
    gets few of them. The number of groups follows the number of
    fingerprints, so each group stays near ``GROUP_VARIANTS``.
    """
    mean = (64 + 1057) / 2
    groups = max(1, round(prints.count() * mean / GROUP_VARIANTS))
    dealt = prints.select("fingerprint").mapInPandas(_deal(groups), "part bigint, variants binary, flips binary")
    met = dealt.groupBy("part").applyInPandas(_meet, "a bigint, b bigint")
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)


def _grouped_rows(spark: SparkSession, documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, first)`` of each row; ``first`` is the (doc_id, text_hash) that leads its group."""
    checkpoint_root(spark)
    path = scratch_path(spark, "fingerprints")
    (documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                      simhash(F.col(text_col)).alias("fingerprint")).write.parquet(path))
    marked = spark.read.parquet(path)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    prints = marked.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    linked = connected_components(spark, link_fingerprints(prints))
    groups = (prints.join(linked, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    led = groups.groupBy("component").agg(F.min("first").alias("first"))
    names = groups.select("fingerprint", "component").join(led, "component").select("fingerprint", "first")
    return marked.join(names, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def near_copy_groups(spark: SparkSession, documents: DataFrame, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked at three or fewer differing bits, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)`` for each row of
    ``documents``, under these names whatever its columns are called:
    ``fingerprint`` is a bigint, ``component_id`` the least id in the group.
    Null and empty texts share fingerprint 0 and are linked like any other;
    rows with a null id belong to their group without naming it. Equal texts
    are matched once, however many copies there are.

    Fingerprints are written to the shared scratch folder, so texts are read
    once and a lost executor only costs its part of the work.
    """
    return _grouped_rows(spark, documents, id_col, text_col).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copy_groups(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Keep one row of each near-copy group, with its own columns: the one with the least ``doc_id``.

    Rows are told apart by id and text. So different texts under one id both
    stay, unless they are near copies, and of rows that repeat id and text
    one stays. Rows without an id only stay if no row of their group has one.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    rows = (_grouped_rows(spark, documents, "doc_id", "text").groupBy("doc_id", "text_hash")
            .agg(F.count(F.lit(1)).alias("times"), F.max(stays).alias("stays")).checkpoint())

    def matched(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        k = keys.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        return docs.join(k, docs["doc_id"].eqNullSafe(k["_id"]) & (F.xxhash64(docs["text"]) == k["_hash"]), how)

    kept = matched(documents, rows.where(~F.col("stays")), "left_anti")
    repeated = rows.where("times > 1 and stays")
    if repeated.isEmpty():
        return kept
    once = matched(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matched(kept, repeated, "left_anti").unionByName(once)
