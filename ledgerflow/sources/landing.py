"""The landing folder of invoice files.

The landing listing is a table ``invoice_files(path, modified_at, size,
content)``: one row per file version written to ``/landing/...``. A folder of
PDF files can be read into the same shape with ``read_document_folder``.
"""

from __future__ import annotations

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_pdf_path(path: Column) -> Column:
    """Paths an extraction run reads: ending in '.pdf', case-sensitive."""
    return path.endswith(".pdf")


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files ending '.pdf' in one folder (not recursive) as landing rows.

    Spark's binary file source skips empty files and names starting with '_'
    or '.'; a landing table keeps them.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", "*.pdf")
          .option("recursiveFileLookup", "false")
          .load(folder))
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size"),
        F.col("content"),
    )


def document_folder_stream(spark: SparkSession, folder: str, max_files: int = 10_000) -> DataFrame:
    """Files ending '.pdf' in a folder and its subfolders as landing rows, as they arrive.

    ``path`` is the path below the folder. Spark's file source passes over
    empty files; ``empty_documents`` finds those.

    Spark looks up the files of every batch again, by default in a task for
    each file. The stream has a session of its own, in which few tasks do that.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    files = (own.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("pathGlobFilter", "*.pdf").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files).load(folder))
    below = F.substring_index("path", _plain(folder), -1)
    return files.select(below.alias("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size"), "content")


def empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The empty '.pdf' files below a folder, in the shape of ``document_folder_stream``.

    Lists the folder as Spark's file source does for every batch.
    """
    system, path = FileSystem.from_uri(folder)
    rows = [(f.path.removeprefix(path.rstrip("/")), f.mtime, 0, b"") for f in system.get_file_info(FileSelector(path, recursive=True))
            if f.is_file and f.size == 0 and f.base_name.endswith(".pdf") and f.base_name[0] not in "._"]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size bigint, content binary")


def _plain(folder: str) -> str:
    """A folder without scheme and host."""
    return FileSystem.from_uri(folder)[1].rstrip("/")


def latest_per_path(df: DataFrame) -> DataFrame:
    """Each path's row with the greatest modified_at (exact copies count once)."""
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def scan_invoice_files(files: DataFrame) -> DataFrame:
    """The current version of each landed '.pdf' path, with name, time and size.

    Only (path, modified_at, size) are read: the content column is pruned
    from the scan.
    """
    slim = files.where(is_pdf_path(F.col("path"))).select("path", "modified_at", "size")
    cur = latest_per_path(slim)
    return cur.select("path", file_name(F.col("path")).alias("file_name"), "modified_at", "size")
