"""Nearest neighbours by cosine from randomly rotated one-bit codes, with exact scores for the promising rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.nearest import as_matrix, usable
from ledgerflow.session import scratch_path

#: Queries answered in one pass over the codes, and estimates worked out at once in a task.
BLOCK = 4096
CELLS = 1 << 22
#: Width of the error bounds, in standard deviations of the estimate.
SURE = 3.0


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled by powers of two, which leaves cosines as they are but keeps squares finite, and their lengths."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random rotation of vectors with ``width`` components."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def _encode(shared):
    """Signs of the rotated components, packed in bits, and the cosine between them and the vector."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = shared.value
        for rows in batches:
            vectors, lengths = _unit(as_matrix(rows["vector"].to_numpy(), len(turn)))
            turned = vectors @ turn / lengths[:, None]
            rows["code"] = [bits.tobytes() for bits in np.packbits(turned >= 0, axis=1)]
            rows["fit"] = np.abs(turned).sum(axis=1) / np.sqrt(len(turn))
            yield rows[["id", "code", "fit", "vector"]]

    return encode


def _estimates(rows: pd.DataFrame, ids: np.ndarray, turned: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """(slice of rows, estimated cosines with each query, error of each row's estimates); a query's own row gets -inf."""
    width = turned.shape[1]
    step = max(1, CELLS // len(ids))
    for at in range(0, len(rows), step):
        part = rows.iloc[at:at + step]
        bits = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
        signs = np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1
        fit = part["fit"].to_numpy()[:, None]
        found = (signs @ turned.T.astype(np.float32)) / (fit * np.sqrt(width))
        found[part["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
        error = SURE * np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit / np.sqrt(max(1, width - 1)) + 1e-5
        yield part, found, error


def _lower_bounds(shared, k: int):
    """The k highest lower bounds that a task finds for each query."""

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, _, _, turned = shared.value
        best = np.full((k, len(ids)), -np.inf)
        for rows in batches:
            for _, found, error in _estimates(rows, ids, turned):
                best = np.partition(np.concatenate((best, found - error)), -k, axis=0)[-k:]
        at, query = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"query": query, "bound": best[at, query]})

    return bounds


def _rerank(shared, k: int):
    """Exact cosines of the rows whose upper bound reaches a query's limit; the k best of each slice."""

    def rerank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (ids, queries, lengths, turned), limits = shared.value
        for rows in batches:
            for part, found, error in _estimates(rows, ids, turned):
                row, query = np.nonzero((found + error >= limits[None, :]) & (found > -np.inf))
                vectors, sizes = _unit(as_matrix(part["vector"].to_numpy(), queries.shape[1]))
                score = np.empty(len(row))
                for at in range(0, len(row), 1 << 16):
                    r, q = row[at:at + (1 << 16)], query[at:at + (1 << 16)]
                    # Summed row by row, so that equal vectors get equal scores.
                    score[at:at + (1 << 16)] = (vectors[r] * queries[q]).sum(axis=1) / (sizes[r] * lengths[q])
                own = part["id"].to_numpy()[row]
                order = np.lexsort((own, -score, query))
                query, own, score = query[order], own[order], score[order]
                start = np.searchsorted(query, query)
                top = np.arange(len(query)) - start < k
                yield pd.DataFrame({"query_id": ids[query[top]], "vec_id": own[top], "score": score[top]})

    return rerank


def _with_direction(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that have an id and a finite vector other than zero."""
    real = usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    return rows.where(real).select(F.col(id_col).cast("bigint").alias("id"),
                                   F.col(vector_col).cast("array<double>").alias("vector"))


def build_codes(spark: SparkSession, rows: DataFrame, copies: int) -> tuple[DataFrame, np.ndarray]:
    """Write the codes of all ``(id, vector)`` rows to the shared scratch folder; returns them and the rotation.

    Of equal vectors the ``copies`` smallest ids are kept, which is all that a
    search for one neighbour fewer can return.
    """
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(width)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    different = rows.distinct().withColumn("place", place).where(F.col("place") <= copies).select("id", "vector")
    path = scratch_path(spark, "codes")
    (different.mapInPandas(_encode(spark.sparkContext.broadcast(turn)), "id bigint, code binary, fit double, vector array<double>")
     .write.parquet(path))
    return spark.read.parquet(path), turn


def nearest_by_cosine(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, *,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine to each query, found through one-bit codes.

    Returns ``(query_id, rank, vec_id, score)``, ties going to the smaller id;
    a query gets all rows if there are fewer than ``k``. The score is the
    exact cosine.

    * Every vector is rotated at random and stored as the signs of its
      components, with the cosine between the vector and its signs. The two
      give an unbiased estimate of its cosine with any query and an error
      bound that holds for all but about one estimate in 400.
    * A pass over the codes finds the ``k`` th highest lower bound of each query.
    * A second pass works out the exact cosine of the rows whose upper bound
      reaches it. So neither estimates nor vectors are ever shuffled.

    Rows with the query's id don't count for it, and rows that repeat an id
    and its vector count once; of queries that share an id the one with the
    least vector is searched for. Null ids and vectors that are null, zero or
    hold null or non-finite components take no part. Shorter vectors are
    taken to end in zeros. Other columns are ignored.
    """
    codes, turn = build_codes(spark, _with_direction(vectors, id_col, vector_col), k + 1)
    wanted = _with_direction(queries, id_col, vector_col)
    path = scratch_path(spark, "neighbours")
    schema = "query_id bigint, vec_id bigint, score double"
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=0")
    highest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound")))
    for number, block in enumerate(_blocks(wanted.groupBy("id").agg(F.min("vector"))), 1):
        ids = np.array([row[0] for row in block], np.int64)
        matrix, lengths = _unit(as_matrix([row[1] for row in block], len(turn)))
        about = (ids, matrix, lengths, matrix @ turn / lengths[:, None])
        bounds = codes.select("id", "code", "fit").mapInPandas(
            _lower_bounds(spark.sparkContext.broadcast(about), k), "query int, bound double")
        limits = np.full(len(ids), -np.inf)
        for query, bound in bounds.withColumn("at", highest).where(F.col("at") == k).select("query", "bound").collect():
            limits[query] = bound
        (codes.mapInPandas(_rerank(spark.sparkContext.broadcast((about, limits)), k), schema)
         .write.mode("overwrite").parquet(f"{path}/block={number}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (spark.read.schema(f"{schema}, block int").parquet(path).select("query_id", "vec_id", "score")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _blocks(queries: DataFrame) -> Iterator[list]:
    block = []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five other vectors with the largest cosine to every fiftieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_by_cosine(spark, vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
