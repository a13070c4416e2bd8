"""Lasting keys of vendors and customers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.silver import surrogate_key
from ..session import scratch_path
from ..sources.tables import read_table, write_table
from ..sources.versions import new_version, version_folder
from . import common
from .documents import utc_timestamp

PARTY = ["role", "name", "address"]
KEYS = "role string, name string, address string, party_id bigint"
DEFAULT_SINCE = "2025-01-01 00:00:00"


def party_rows(headers: DataFrame) -> DataFrame:
    """(role, name, address) and the other columns, for the vendor and the customer that each header names."""
    parties = F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"{role}_name").alias("name"),
                                 F.col(f"{role}_address").alias("address")) for role in ("vendor", "customer")])
    return headers.select("*", F.inline(parties)).where(F.col("name").isNotNull())


def hashed_key(attempt: int) -> Column:
    """A key from the party's text; every attempt gives another one."""
    name = F.col("name") if attempt == 0 else F.concat("name", F.lit(f"\u001f{attempt}"))
    return surrogate_key(name, F.col("address"))


def _missing(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose party is not in ``known``; a null address is a value of its own."""
    k = known.select(*[F.col(c).alias(f"_{c}") for c in PARTY])
    same = (F.col("role") == F.col("_role")) & (F.col("name") == F.col("_name")) & F.col("address").eqNullSafe(F.col("_address"))
    return rows.join(k, same, "left_anti")


def assign_keys(known: DataFrame, parties: DataFrame, key: Callable[[int], Column] = hashed_key) -> DataFrame:
    """``known`` keys and those of new parties; ids are unique within a role and old ones never change.

    A new party whose key is taken, by an old party or by another new one
    that comes first, tries its next key. With keys of 60 bits that hardly
    ever happens, so one round is the rule.
    """
    waiting = common.stored(_missing(parties.select(*PARTY).distinct(), known), "new_parties")
    attempt = 0
    while not waiting.isEmpty():
        tried = waiting.withColumn("party_id", key(attempt))
        first = Window.partitionBy("role", "party_id").orderBy("name", F.col("address").asc_nulls_first())
        free = (tried.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")
                .join(known.select("role", "party_id"), ["role", "party_id"], "left_anti"))
        known = common.stored(known.unionByName(free.select(known.columns)), "party_keys")
        waiting = common.stored(_missing(waiting, known), "new_parties")
        attempt += 1
    return known


def update_keys(spark: SparkSession, out: str, headers: DataFrame, key: Callable[[int], Column] = hashed_key) -> DataFrame:
    """Give keys to parties of ``headers`` that have none yet; returns the stored key table."""
    stored = version_folder(spark, out)
    known = read_table(spark, stored, "party_keys") if stored else spark.createDataFrame([], KEYS)
    keys = assign_keys(known, party_rows(headers), key)
    with new_version(spark, out) as folder:
        write_table(keys, folder, "party_keys")
    return read_table(spark, folder, "party_keys")


def maintain_party_keys(spark: SparkSession, root: str, t: str = DEFAULT_SINCE, out: str | None = None) -> DataFrame:
    """Keys of all parties after two runs, on the log before ``t`` and on all of it, with when each party was seen."""
    out = out or scratch_path(spark, "party-keys")
    log = common.header_log(spark, root)
    is_old = F.col("extracted_at") < utc_timestamp(t)
    update_keys(spark, out, log.where(is_old))
    keys = update_keys(spark, out, log)
    latest = log.groupBy("file_name").agg(F.max("extracted_at").alias("latest_at"))
    seen = (party_rows(log.join(latest, "file_name")).groupBy(*PARTY)
            .agg(F.max(is_old).alias("is_old"), F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen"),
                 F.max(F.col("extracted_at") == F.col("latest_at")).alias("is_current")))
    k = keys.select(F.col("role").alias("_role"), F.col("name").alias("_name"), F.col("address").alias("_address"), "party_id")
    same = (F.col("role") == F.col("_role")) & (F.col("name") == F.col("_name")) & F.col("address").eqNullSafe(F.col("_address"))
    return seen.join(k, same).select(*PARTY, "party_id", "is_old", "first_seen", "last_seen", "is_current")
