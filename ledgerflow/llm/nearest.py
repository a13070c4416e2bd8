"""Exact top-k inner-product search by narrowing score histograms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

#: Queries searched for in one pass over the rows, and histogram bins for each of them.
BLOCK = 4096
BINS = 512
#: Scores worked out at once in a task.
CELLS = 1 << 22


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def as_matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, and components beyond ``width`` meet only zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        part = vector[:width]
        row[:len(part)] = part
    return out


def _scores(rows: pd.DataFrame, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row ids, scores) for slices of rows; a query's own row scores below all others.

    Sums of whole numbers below 2^53 are exact as floats; larger ones are
    added up as 64-bit integers.
    """
    step = max(1, CELLS // max(1, len(ids)))
    for at in range(0, len(rows), step):
        part = rows.iloc[at:at + step]
        matrix, own = as_matrix(part["vector"].to_numpy(), queries.shape[1]), part["id"].to_numpy(np.int64)
        most = np.abs(matrix).max(initial=0) * np.abs(queries).max(initial=0) * max(1, queries.shape[1])
        found = ((matrix @ queries.T).astype(np.int64) if most < 2 ** 53
                 else matrix.astype(np.int64) @ queries.T.astype(np.int64))
        found[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
        yield own, found


def _count(shared, k: int):
    """Histogram cells that can hold the kth best score: those from a slice's own kth best upwards."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, low, width = shared.value
        for rows in batches:
            for _, scores in _scores(rows, ids, queries):
                kth = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else scores.min(0)
                row, query = np.nonzero((scores >= np.maximum(kth, low)[None, :]) | (scores >= (low + BINS * width)[None, :]))
                value = scores[row, query]
                real = value > np.iinfo(np.int64).min
                query, value = query[real], value[real]
                # Scores under the range so far share bin -1, those above it share the last bin.
                cell = np.clip((value - low[query]) // width[query], -1, BINS)
                keys, counts = np.unique(np.column_stack((query, cell)), axis=0, return_counts=True)
                yield pd.DataFrame({"query": keys[:, 0], "cell": keys[:, 1], "rows": counts})

    return count


def _keep(shared, k: int):
    """Rows that score at least the kth best; of those that tie with it, the least ids that can be needed."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, kth = shared.value
        for rows in batches:
            for own, scores in _scores(rows, ids, queries):
                order = np.argsort(own, kind="stable")
                own, scores = own[order], scores[order]
                tie = scores == kth[None, :]
                wanted = (scores > kth[None, :]) | (tie & (np.cumsum(tie, axis=0) <= k))
                row, query = np.nonzero(wanted & (scores > np.iinfo(np.int64).min))
                yield pd.DataFrame({"query_id": ids[query], "vec_id": own[row], "score": scores[row, query]})

    return keep


def _kth_scores(spark: SparkSession, rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int,
                longest: float) -> np.ndarray:
    """The kth best score of each query, or the least integer where fewer rows than that exist."""
    reach = np.ceil(np.sqrt((queries ** 2).sum(1)) * longest).astype(np.int64) + 1
    low, width = -reach, np.maximum(1, -(-2 * reach // BINS))
    lacking = np.zeros(len(ids), bool)
    best = Window.partitionBy("query").orderBy(F.desc("cell"))
    while True:
        shared = spark.sparkContext.broadcast((ids, queries, low, width))
        cells = rows.mapInPandas(_count(shared, k), "query bigint, cell bigint, rows bigint")
        upto = (cells.groupBy("query", "cell").agg(F.sum("rows").alias("rows"))
                .withColumn("upto", F.sum("rows").over(best)).where(F.col("upto") >= k)
                .groupBy("query").agg(F.max("cell")).collect())
        lacking[:] = True
        at = np.zeros(len(ids), np.int64)
        for query, cell in upto:
            lacking[query], at[query] = False, cell
        low = low + at * width
        if (width == 1).all() or lacking.all():
            return np.where(lacking, np.iinfo(np.int64).min, low)
        width = np.maximum(1, -(-width // BINS))


def top_inner_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, *,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, by exact search.

    Both tables hold an integer id and a vector of whole numbers. Returns
    ``(query_id, rank, vec_id, score)``, ties going to the smaller id; a query
    gets all rows if there are fewer than ``k``. Rows with the query's id don't
    count for it. Repeated rows are ranked one by one; of queries that share an
    id the one with the least vector is searched for. Null vectors, null ids and vectors with null or non-finite
    components take no part. Vectors of unequal length meet on their common
    components.

    All rows are scored against blocks of ``BLOCK`` queries. Histograms of the
    scores, summed over all tasks, narrow down the score of rank ``k`` by a
    factor of ``BINS`` in each pass, until it is known exactly; a last pass
    keeps the rows that reach it. So neither all scores nor long lists of ties
    are ever shuffled.
    """
    path = scratch_path(spark, "nearest")
    shape = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = shape(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    schema = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=0")
    for number, block in enumerate(_query_blocks(shape(queries).groupBy("id").agg(F.min("vector"))), 1):
        ids = np.array([row[0] for row in block], np.int64)
        matrix = as_matrix([row[1] for row in block], max(len(row[1]) for row in block))
        shared = spark.sparkContext.broadcast((ids, matrix, _kth_scores(spark, rows, ids, matrix, k, longest)))
        rows.mapInPandas(_keep(shared, k), schema).write.mode("overwrite").parquet(f"{path}/block={number}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (spark.read.schema(f"{schema}, block int").parquet(path).select("query_id", "vec_id", "score")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    block = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, on a grid of 1/256."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"))
    return top_inner_products(spark, vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
