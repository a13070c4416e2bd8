"""Clean, thin out, mix and shard a document corpus for training.

``STAGES`` lists the steps in order. Each takes the session, the documents
kept so far and the folder of the input tables, and returns a DataFrame that
is written as Parquet before the next step reads it. All steps but the last
return the columns of ``documents``.

Every step takes nulls in any column, empty texts, repeated rows, further
columns and an empty table, for which it returns an empty one. Further columns
are kept, but for ``virtual_slot`` and ``shard``, which the last step replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.decontamination import without_benchmark
from ledgerflow.llm.mixing import plan_mixture, realise_mixture
from ledgerflow.llm.sharding import shard_documents
from ledgerflow.llm.simhash import one_of_each_group
from ledgerflow.llm.toxicity import without_toxic
from ledgerflow.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the labelled ones among them, rejects.

    Null and empty texts score like a text without any toxic term. Equal texts are judged alike.
    """
    return without_toxic(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least id.

    Null texts and texts without words are copies of each other, so one of them stays. Different
    texts under one id both stay. A row without an id stays only if no row of its group has one.
    """
    return one_of_each_group(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more.

    Null and empty texts hold no passage and stay. Without any benchmark text every document stays.
    """
    return without_benchmark(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources to flatten the mixture; every document is used at least once.

    Documents without a source form one of their own. Rows that repeat id and text are used equally often.
    """
    return realise_mixture(docs, plan_mixture(spark, docs)).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document. Rows that repeat id and text share one; rows without an id go by their text."""
    return shard_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
