"""Approximate nearest neighbours by randomly rotated one-bit codes.

Each vector keeps the signs of its randomly rotated components and two scalars.
From these an inner product is estimated with an error bound; only vectors whose
bound reaches the best results are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.vectors import distinct_vectors, is_own, matrix, results, search_blocks, shard_of, ROWS_PER_SHARD
from hedonic.session import reliable_checkpoint

# Bits per code, at least; more bits tighten the bounds. Longer vectors take a bit per component.
CODE_BITS = 256
# Standard errors by which a true inner product may miss its estimate and still be found.
CONFIDENCE = 2.5
QUERIES_AT_ONCE = 64


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthonormal map of ``dim`` components into the code's space."""
    bits = max(CODE_BITS, -(-dim // 8) * 8)
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((bits, dim)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: DataFrame, rows: int, seed: int) -> DataFrame:
    """The index: dim, shard, vec_id, embedding, code (packed signs), length and agreement of code and vector."""
    schema = "vec_id long, embedding array<double>, dim int, shard int, code binary, length double, agreement double"

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                vectors = matrix(part["embedding"], np.float64)
                length = np.linalg.norm(vectors, axis=1)
                turned = (vectors / length[:, None]).astype(np.float32) @ rotation(int(dim), seed).T
                codes = np.packbits(turned > 0, axis=1)
                agreement = np.abs(turned).sum(1, dtype=np.float64) / np.sqrt(turned.shape[1])
                columns = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(agreement)]
                yield pa.record_batch([*part.columns, *columns], names=[*part.schema.names, "code", "length", "agreement"])

    dealt = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "dim", shard_of(F.col("mark"), rows).alias("shard"))
    return dealt.mapInArrow(coded, schema)


def nearest_by_codes(vectors: DataFrame, every: int, k: int, seed: int = 7) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row whose vec_id ``every`` divides.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in
    double precision; ties go to the smaller vec_id, and a query never finds its own
    row. All rows are indexed. Null, empty and zero vectors, and those with null or
    non-finite components, take no part, nor do rows without a vec_id. Repeated
    rows count once; different vectors under one id all count, as queries and as
    results. Vectors meet only those of as many components. An empty table gives no rows.
    """
    usable = distinct_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    kept = reliable_checkpoint(usable)
    rows = kept.count()
    queries = kept.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), "mark", F.col("embedding").cast("array<double>").alias("query"), "dim"
    )

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(index) or not len(asked):
            return results([], np.float64)
        ids, base = index["vec_id"].to_numpy(), matrix(index["embedding"], np.float64)
        length, agreement = index["length"].to_numpy(), index["agreement"].to_numpy()
        packed = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        bits = signs.shape[1]
        scale = (length / (agreement * np.sqrt(bits))).astype(np.float32)
        spread = np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement / np.sqrt(bits - 1)
        error = (CONFIDENCE * length * spread).astype(np.float32)
        query_ids, marks, queries = asked["query_id"].to_numpy(), asked["mark"].to_numpy(), matrix(asked["query"], np.float64)
        turn, parts = rotation(base.shape[1], seed), []
        for at in range(0, len(query_ids), QUERIES_AT_ONCE):
            some = queries[at : at + QUERIES_AT_ONCE]
            sizes = np.linalg.norm(some, axis=1)
            estimate = ((some / sizes[:, None]).astype(np.float32) @ turn.T @ signs.T) * scale
            for own, mark, query, guess in zip(query_ids[at:], marks[at:], some, estimate):
                itself = is_own(ids, base, own, query)
                low = np.where(itself, -np.inf, guess - error)
                bar = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                likely = np.flatnonzero((guess + error >= bar) & ~itself)
                exact = base[likely] @ query
                order = np.lexsort((ids[likely], -exact))[:k]
                parts.append((own, mark, ids[likely][order], exact[order]))
        return results(parts, np.float64)

    shards = max(1, -(-rows // ROWS_PER_SHARD))
    return search_blocks(encode(kept, rows, seed), shards, queries, search, "double", k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_by_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every=20, k=20)
