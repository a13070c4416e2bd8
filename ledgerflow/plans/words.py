"""An index of the words in invoice documents, to find documents by what they say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as X
from ..session import scratch_path
from ..sources.tables import read_table, write_table
from .documents import landed_files

INDEX = "word_index"


def words_of(text: Column) -> Column:
    """Runs of letters and decimal digits, in lower case and in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def counted_words(documents: DataFrame) -> DataFrame:
    """(path, word, occurrences) for documents with ``path`` and ``lines``, one row per path.

    The words of a document are sorted, so that equal ones stand together and
    are counted in place. A task needs memory for one document, however many
    it reads.
    """
    words, ends = F.col("words"), F.col("ends")
    is_last = lambda end: (end == F.size(words)) | (F.get(words, end) != F.get(words, end - 1))
    run = lambda end, k: F.struct(F.get(words, end - 1).alias("word"),
                                  (end - F.coalesce(F.get(ends, k - 1), F.lit(0))).cast("bigint").alias("occurrences"))
    return (documents.select("path", F.array_sort(F.flatten(F.transform("lines", words_of))).alias("words"))
            .where(F.size(words) > 0)
            .select("path", "words", F.filter(F.sequence(F.lit(1), F.size(words)), is_last).alias("ends"))
            .select("path", F.inline(F.transform(ends, run))))


def word_index(documents: DataFrame) -> DataFrame:
    """(word, path, occurrences, files) for documents with ``path`` and ``lines``; ``files`` counts the word's paths.

    The files of a word are counted by partial sums, so a word that every
    document holds costs one row for each task.
    """
    counts = counted_words(documents)
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return counts.join(files, "word").select("word", "path", "occurrences", "files")


def write_index(index: DataFrame, out: str) -> DataFrame:
    """Stores an index in the order of its words and returns it.

    A search then skips all files and row groups that can't hold its words.
    Common words are spread over several files.
    """
    write_table(index.repartitionByRange("word", "path").sortWithinPartitions("word", "path"), out, INDEX)
    return read_table(index.sparkSession, out, INDEX)


def find_documents(index: DataFrame, text: str) -> DataFrame:
    """(path, occurrences) of the documents that have all words of ``text``, from a stored index alone.

    Case and order don't matter. A text without words finds nothing.
    """
    words = index.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    return (index.where(F.col("word").isin(words)).groupBy("path")
            .agg(F.count(F.lit(1)).alias("found"), F.sum("occurrences").alias("occurrences"))
            .where(F.col("found") == len(words)).drop("found"))


def index_invoice_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Indexes the words of all current '.pdf' files under ``out``, by default a new shared folder."""
    documents = X.current_versions(X.with_lines(landed_files(spark, root)))
    return write_index(word_index(documents), out or scratch_path(spark, "words"))
