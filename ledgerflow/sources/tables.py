"""Stored tables: the four inputs under a root folder, and published outputs.

Inputs live as ``<root>/<name>.parquet``. Outputs are written with
``write_table`` (full overwrite, so a rerun adds no rows) in Parquet by
default; the format is a parameter.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import INPUT_SCHEMAS

INPUT_TABLES = ("invoice_files", "invoice_truth", "extracted_headers", "extracted_items")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the input tables (or any ``<name>.parquet`` under ``root``).

    The four input tables are read with their declared schemas, so no job
    is spent inferring them from file footers.
    """
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table written by ``write_table``."""
    return spark.read.format(fmt).load(os.path.join(root, name))


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Replace (or append to) a stored table and return its path; Parquet is compressed with zstd."""
    path = os.path.join(root, name)
    w = df.write.mode(mode).format(fmt)
    if fmt == "parquet":
        w = w.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_counted(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> int:
    """Replaces a table and returns its row count, read from the stored table.

    Counting stored Parquet reads only file metadata. (Observed metrics would
    avoid even that, but an observed session cannot serialize Spark ML models'
    training summaries, so they are not used here.)
    """
    write_table(df, root, name, fmt)
    return df.sparkSession.read.format(fmt).load(os.path.join(root, name)).count()


def write_tables(frames: dict[str, DataFrame], root: str, fmt: str = "parquet",
                 parallel: int = 4) -> dict[str, int]:
    """Replaces several independent tables, submitting up to ``parallel`` write jobs at
    once, and returns their stored row counts.

    Spark runs jobs from different driver threads side by side, so small
    tables do not leave the cluster idle while one large table is written.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_counted, df, root, name, fmt) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def table_of_name(spark: SparkSession, root: str, name: str, database: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Lets a catalog name point to a stored table and reads the table by that name.

    A name that exists is moved to the new files; the files it pointed to are
    left alone, so queries that still read them go on. It must hold the same
    columns.
    """
    full_name = f"{database}.{name}" if database else name
    stored = read_table(spark, root, name, fmt)
    if not spark.catalog.tableExists(full_name):
        return spark.catalog.createTable(full_name, path=os.path.join(root, name), source=fmt)
    if spark.table(full_name).dtypes != stored.dtypes:
        raise ValueError(f"the catalog table {full_name} has other columns than the one to publish")
    location = os.path.join(root, name).replace("'", "\\'")
    spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)


def bucketed_table(df: DataFrame, root: str, name: str, key: str, buckets: int = 32, database: str | None = None) -> DataFrame:
    """Stores a table in sorted buckets of ``key`` and reads it by its catalog name.

    Tables with the same number of buckets are joined on their keys, and
    grouped by them, without a shuffle. Each call writes a new table; ``name``
    is a view of the latest, so queries on an earlier one go on.
    """
    prefix = f"{database}." if database else ""
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", os.path.join(root, version)).saveAsTable(prefix + version))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT * FROM {prefix}{version}")
    return df.sparkSession.table(prefix + name)


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Declared column names, order and types; extra columns are dropped."""
    return df.to(schema)
