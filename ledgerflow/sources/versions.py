"""Sets of tables that are published as whole versions.

Every version lies in a folder of its own. Readers find it through a log of
versions, which gets its line only after all tables are written. So readers
never see half a version, a publish that fails leaves them where they were,
and earlier versions stay readable. One job at a time may publish under a root.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, write_table

LOG = "published_versions"
LOG_SCHEMA = "version int, folder string, published_at timestamp"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, folder, published_at) of every complete version under ``root``; none before the first."""
    try:
        return read_table(spark, root, LOG)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def version_folder(spark: SparkSession, root: str, version: int | None = None) -> str | None:
    """Folder with the tables of a version, by default the latest; None when there is no such version.

    A reader that needs several tables asks once and reads all of them there.
    """
    log = published_versions(spark, root)
    row = (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    return row and os.path.join(root, row["folder"])


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder for the tables of the next version, which is published when the block ends without an error."""
    folder = f"version-{uuid.uuid4().hex}"
    yield os.path.join(root, folder)
    last = published_versions(spark, root).agg(F.max("version")).first()[0] or 0
    line = spark.range(1).select(F.lit(last + 1).alias("version"), F.lit(folder).alias("folder"),
                                 F.current_timestamp().alias("published_at"))
    write_table(line, root, LOG, mode="append")


# ---- tables in buckets ---------------------------------------------------------

PARTS = "parts"
PARTS_SCHEMA = "table_name string, bucket int, folder string"
COUNT = "number of buckets"


class BucketedTables:
    """Tables dealt to buckets by a key, of which a new version only writes those that changed.

    The table ``parts`` of each version says in which version's folder the
    files of every bucket lie. Buckets that a version leaves alone keep their
    files, and it reads them where they are. One task merges a bucket, so
    there should be enough of them for one to be small.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.folder = version_folder(spark, root)
        #: Folder of each (table, bucket); at most ``buckets`` entries for each table.
        self.parts = {} if self.folder is None else {
            (r["table_name"], r["bucket"]): r["folder"] for r in read_table(spark, self.folder, PARTS).collect()}
        for name, count in [key for key in self.parts if key[0] == COUNT]:  # tables keep the number they began with
            self.buckets = count
            del self.parts[name, count]

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> set[int]:
        """The buckets that rows fall into."""
        return {r[0] for r in rows.select(self.bucket(key)).distinct().collect()}

    def read(self, name: str, like: DataFrame, only: set[int] | None = None, other_than: set[int] = frozenset()) -> DataFrame:
        """Rows of a table, or of some of its buckets; with the columns of ``like``, also when there are none."""
        paths = [os.path.join(self.root, folder, name, f"bucket={b}") for (table, b), folder in self.parts.items()
                 if table == name and (only is None or b in only) and b not in other_than]
        return self.spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)

    def write(self, folder: str, name: str, rows: DataFrame, replaced: set[int]) -> DataFrame:
        """Write the ``replaced`` buckets of a table to the new version's folder; returns what was stored.

        Rows have their ``bucket``. Every task writes a file for each bucket it
        holds, so they should be partitioned by it or come from a table in these buckets.
        """
        write_table(rows, folder, name, partition_by=["bucket"])
        stored = rows.sparkSession.read.schema(rows.schema).parquet(os.path.join(folder, name))
        filled = {r[0] for r in stored.select("bucket").distinct().collect()}
        kept = {k: v for k, v in self.parts.items() if k[0] != name or k[1] not in replaced}
        self.parts = kept | {(name, b): os.path.basename(folder) for b in filled}
        return stored

    def write_parts(self, folder: str) -> None:
        """Complete a version: say where the files of all its buckets are."""
        lines = [(COUNT, self.buckets, ""), *((name, bucket, place) for (name, bucket), place in sorted(self.parts.items()))]
        write_table(self.spark.createDataFrame(lines, PARTS_SCHEMA), folder, PARTS)
        self.folder = folder
