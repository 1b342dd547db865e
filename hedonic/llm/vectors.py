"""Block-wise search of query vectors against all vectors, shared by the vector indexes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A task meets one shard of the index with one block of queries, whatever the table's size.
ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4_096


def is_finite(vector: Column) -> Column:
    """True for vectors with at least one component, all of them finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
        F.lit(False),
    )


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding, dim and mark: every vector of every id once.

    Rows without an id are left out. ``mark`` is a hash of id and vector, which tells
    different vectors under one id apart.
    """
    found = vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    return found.select("vec_id", "embedding").distinct().withColumns({"dim": F.size("embedding"), "mark": F.xxhash64("vec_id", "embedding")})


def shard_of(mark: Column, rows: int) -> Column:
    """The shard of a vector when ``rows`` rows are dealt out evenly, also those under one id."""
    return F.pmod(F.xxhash64(mark), F.lit(max(1, -(-rows // ROWS_PER_SHARD)))).cast("int")


def is_own(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray) -> np.ndarray:
    """True for the row that the query itself is: its id with its vector."""
    same = ids == own
    if same.any():
        same[same] = (vectors[same] == query).all(1)
    return same


def matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(kind, copy=False)


def search_blocks(
    index: DataFrame,
    shards: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """The ``k`` best rows of each query over all shards: query_id, rank (from 1), vec_id, score.

    ``index`` has columns dim and shard, ``queries`` query_id, mark and dim. ``search``
    gets one shard and one block of queries and returns query_id, mark, vec_id and score
    of at least that shard's best ``k`` for each query. Ties go to the smaller vec_id.
    """
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    met = queries.withColumn("block", F.pmod(F.xxhash64("mark"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    each = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ("dim", "shard", "block")
    found = each.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInArrow(
        search, f"query_id long, mark long, vec_id long, score {score_type}"
    )
    best = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def results(parts: list[tuple[int, int, np.ndarray, np.ndarray]], score_type: type) -> pa.Table:
    """(query id, its mark, vector ids, scores) of a block as one table."""
    ids, marks = (np.concatenate([np.full(len(p[2]), p[i], np.int64) for p in parts] or [np.empty(0, np.int64)]) for i in (0, 1))
    found = np.concatenate([p[2] for p in parts] or [np.empty(0, np.int64)])
    scores = np.concatenate([p[3] for p in parts] or [np.empty(0, score_type)])
    return pa.table({"query_id": ids, "mark": marks, "vec_id": found, "score": scores.astype(score_type)})
