"""Exact top-k search by inner product with MaxScore pruning.

Vector components play the part of terms. For one query, a component adds at most its query
weight times the largest (or, for negative weights, smallest) value of the component in the block.
Components are sorted by how much they can matter. The k-th best score found so far is the running
threshold: the last components, which together cannot lift a vector that gains nothing from the
others over it, are *non-essential*. Vectors are read in runs; the essential components are summed for
all of a run, the others are probed only for vectors that can still compete. Scores are sums of
integers below 2**53 and therefore exact.

Vectors travel in blocks of fixed size. Every block of queries meets every block of vectors, each
pair keeps at most k rows for a query, and the final ranking merges these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.tables import map_batches, stored
from portolan.sources import load

BLOCK = 4_096
_RUN, _STEP = 1_024, 16  # vectors read, and components probed, between two looks at the threshold


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``rows`` vectors of one length, as binary columns."""
    waiting: dict[int, list[tuple[int, list[int]]]] = {}

    def block(own: list) -> pa.RecordBatch:
        ids, values = np.array([i for i, _ in own], np.int64), np.array([v for _, v in own], np.int64)
        values = values.astype(np.result_type(np.min_scalar_type(-1), *map(np.min_scalar_type, (values.min(initial=0), values.max(initial=0)))))
        return pa.RecordBatch.from_pydict({
            "width": pa.array([values.shape[1]], pa.int32()), "ids": [ids.tobytes()], "vectors": [bytes([values.itemsize]) + values.tobytes()],
        })

    for batch in batches:
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("values").to_pylist()):
            own = waiting.setdefault(len(values), [])
            own.append((vec_id, values))
            if len(own) == rows:
                yield block(own)
                own.clear()
    yield from (block(own) for own in waiting.values() if own)


def _numbers(data: bytes, rows: int) -> np.ndarray:
    """Vectors of a block, which holds them in the smallest integers that fit."""
    return np.frombuffer(data[1:], f"i{data[0]}").reshape(rows, -1).astype(float)


def max_score(query: np.ndarray, vectors: np.ndarray, highest: np.ndarray, lowest: np.ndarray, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of ``vectors`` for ``query`` and their scores, ties by smaller id."""
    most, least = np.maximum(query * highest, query * lowest), np.minimum(query * highest, query * lowest)
    order = np.argsort(least - most, kind="stable")
    query, vectors = query[order], vectors[order]
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)  # what the components from each on can add
    best, scores = np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, vectors.shape[1], _RUN):
        threshold = scores[-1] if len(scores) == k else -np.inf
        # The floor of the essential part stands for a vector that gains nothing from it.
        floor = np.append(0.0, np.cumsum(least[order]))
        essential = max(1, int(np.argmax(np.append(floor + rest < threshold, True))))
        essential = min(essential, len(query))
        run = vectors[:, start : start + _RUN]
        rows, sums = np.arange(run.shape[1]), query[:essential] @ run[:essential]
        for at in range(essential, len(query) + _STEP, _STEP):
            keep = sums + rest[min(at, len(query))] >= threshold
            rows, sums = rows[keep], sums[keep]
            if at >= len(query) or not len(rows):
                break
            sums = sums + query[at : at + _STEP] @ run[at : at + _STEP, rows]
        best, scores = np.append(best, rows + start), np.append(scores, sums)
        top = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[top], scores[top]
    return best, scores


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            ids, query_ids = (np.frombuffer(pair[c], np.int64) for c in ("ids", "query_ids"))
            vectors, queries = (_numbers(pair[c], len(i)) for c, i in (("vectors", ids), ("queries", query_ids)))
            vectors = np.ascontiguousarray(vectors.T)
            highest, lowest = vectors.max(axis=1), vectors.min(axis=1)
            found = []
            for query_id, query in zip(query_ids.tolist(), queries):
                others = np.flatnonzero(ids != query_id)
                own = vectors if len(others) == len(ids) else vectors[:, others]
                best, scores = max_score(query, own, highest, lowest, k, ids[others])
                found.append((np.full(len(best), query_id), ids[others][best], scores.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` best other vectors for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and integer ``values``; only vectors of equal length are compared.
    Missing vectors and ids, and vectors with a missing component, take no part. Equal scores rank
    by smaller id. Repeated rows count once; different vectors with one id are separate candidates.
    """
    usable = vectors.select("vec_id", "values").where(
        "vec_id IS NOT NULL AND values IS NOT NULL AND NOT exists(values, v -> v IS NULL)"
    ).distinct()
    kind = "width int, ids binary, vectors binary"
    # One long task packs small tables into few blocks; larger ones keep their partitions.
    candidates = stored(map_batches(usable, lambda b: _pack(b, block), kind), "vector_blocks")
    queries = stored(map_batches(usable.where(is_query), lambda b: _pack(b, block), kind), "query_blocks").select(
        F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    # Blocks meet in pairs on purpose: an exact search has to see every vector for every query.
    pairs = candidates.hint("shuffle_replicate_nl").join(queries, F.col("width") == F.col("query_width"))
    found = map_batches(pairs, lambda b: _search(b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours, by inner product of 8-bit components, of every fiftieth embedding."""
    component = F.transform("embedding", lambda x: F.when(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double"))
    ))
    vectors = load(spark, data_dir, "embeddings").select("vec_id", component.alias("values"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
