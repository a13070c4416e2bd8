"""Deal documents to shards through a fixed set of virtual slots."""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

SLOTS = 4096
SHARDS = 24


def slot_of(id_col: Column, text_col: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record: a hash of its id, or of its text if it has none."""
    key = F.when(id_col.isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col.cast("string")))
    return F.pmod(key, F.lit(slots)).cast("int")


def record_size(text_col: Column) -> Column:
    """UTF-8 bytes of the text plus eight for the id; a null text has none."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 8


def balanced_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of each slot, with near-equal bytes a shard: heaviest slot first, each to the lightest shard."""
    loads = [(0, shard) for shard in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        shard_of[slot] = shard
        # An empty slot counts as a byte, so that empty slots are spread as well.
        heapq.heappush(loads, (load + max(1, sizes.get(slot, 0)), shard))
    return shard_of


def edited_map(shard_of: list[int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Move as few slots as needed until no shard holds over ``1 + tolerance`` times the mean bytes.

    Serves grown data and added shards alike. Each step takes the slot that
    best evens out the heaviest and the lightest shard; it ends early when no
    single slot would help. Slots of shards beyond ``shards`` are all moved.
    """
    out = list(shard_of)
    held: list[set[int]] = [set() for _ in range(max(shards, *(s + 1 for s in out)))]
    for slot, shard in enumerate(out):
        held[shard].add(slot)
    loads = [sum(sizes.get(s, 0) for s in slots) for slots in held]
    for shard in range(shards, len(held)):  # the shards that are taken away
        for slot in sorted(held[shard], key=lambda s: -sizes.get(s, 0)):
            to = min(range(shards), key=loads.__getitem__)
            out[slot] = to
            held[to].add(slot)
            loads[to] += sizes.get(slot, 0)
    mean = sum(loads[:shards]) / shards
    while True:
        high = max(range(shards), key=loads.__getitem__)
        low = min(range(shards), key=loads.__getitem__)
        gap = loads[high] - loads[low]
        fits = [s for s in held[high] if 0 < sizes.get(s, 0) < gap]
        if loads[high] <= (1 + tolerance) * mean and loads[low] >= (1 - tolerance) * mean or not fits:
            return out
        slot = min(fits, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        out[slot] = low
        held[high].remove(slot)
        held[low].add(slot)
        loads[high] -= sizes[slot]
        loads[low] += sizes[slot]


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Write a new version of the slot-to-shard map; stored versions are never changed. One job may write at a time."""
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",").cast("array<int>")
    (spark.range(1, numPartitions=1).select(F.posexplode(listed).alias("slot", "shard"))
     .write.mode("append").parquet(f"{path}/version={version}"))


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``(slot, shard)`` of one stored version: one row for each slot."""
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def latest_map(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """Number and shards by slot of the latest version under ``path``: 0 and an empty list if there is none."""
    try:
        stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    version = stored.agg(F.max("version")).first()[0]
    if version is None:
        return 0, []
    return version, [row["shard"] for row in read_map(spark, path, version).orderBy("slot").collect()]


def slot_sizes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Bytes and records of each slot in use: ``(slot, bytes, records)``, at most one row a slot."""
    return (documents.select(slot_of(F.col(id_col), F.col(text_col), slots).alias("slot"),
                             record_size(F.col(text_col)).alias("size"))
            .groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records")))


def shard_documents(spark: SparkSession, documents: DataFrame, *, shards: int = SHARDS, map_path: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every document, replacing columns of these names.

    Records are hashed into a fixed number of slots, the bytes of each slot
    are summed, and a map with near-equal bytes a shard is stored as version
    1 under ``map_path`` (by default in the shared scratch folder). If a map is
    stored there already, its latest version is kept while it still balances
    ``documents``; else the next version moves few slots. Only the slot table,
    of fixed size, reaches the driver and is broadcast; the documents
    themselves are not shuffled.

    Rows with a null id are spread by their text. Repeated rows share a slot.
    An empty table gives an empty result.
    """
    path = map_path or scratch_path(spark, "slot-map")
    sizes = {row["slot"]: row["bytes"] for row in slot_sizes(documents, id_col, text_col).collect()}
    version, stored = latest_map(spark, path) if map_path else (0, [])
    shard_of = edited_map(stored, sizes, shards) if stored else balanced_map(sizes, shards)
    if shard_of != stored:
        version += 1
        store_map(spark, path, version, shard_of)
    where = read_map(spark, path, version).select(F.col("slot").alias("virtual_slot"), "shard")
    own = [c for c in documents.columns if c not in ("virtual_slot", "shard")]
    return (documents.select(*own, slot_of(F.col(id_col), F.col(text_col)).alias("virtual_slot"))
            .join(F.broadcast(where), "virtual_slot").select(*own, "virtual_slot", "shard"))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``: the gapless number, from 0, of each row in its shard.

    Rows are numbered within their virtual slot; the slots of a shard follow
    each other. So a shard is never sorted in one task, whatever its size.
    """
    counts = rows.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("records"))
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("records")
    starts = counts.select("virtual_slot", before.alias("start"))
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (rows.withColumn("place", own).join(F.broadcast(starts), "virtual_slot")
            .withColumn("place", F.col("start") + F.col("place") - 1).drop("start"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, with near-equal bytes in each of 24 shards."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = shard_documents(spark, documents).select(
        "doc_id", record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "virtual_slot", "shard")
    return numbered(rows, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
