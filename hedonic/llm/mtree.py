"""Exact top-k search by inner product in an M-tree, best page first.

Pages hold entries with their distance to the page's router and, above the leaves,
a covering radius. Both bound the distance to a query by the triangle inequality, so
that whole pages, and single distances, need no computation. An extra component
brings all vectors of a shard to one length; distances then order as inner products.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.vectors import distinct_vectors, is_finite, is_own, matrix, results, search_blocks, shard_of, ROWS_PER_SHARD
from hedonic.session import reliable_checkpoint

PAGE_ENTRIES = 256
PAGE_SCHEMA = (
    "dim int, shard int, page long, leaf boolean, reach double, vectors array<long>, ids array<long>,"
    " to_router array<double>, radii array<double>"
)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[dict]:
    """All pages of one shard's tree; page 0 is the root. In inner pages, ids are page numbers."""
    points = vectors.astype(np.float64)
    norms = squared_norms(points)
    reach = float(norms.max())
    lifted = np.column_stack([points, np.sqrt(reach - norms)])
    random = np.random.default_rng(len(ids))
    pages: list[dict] = [{}]
    open_pages = [(0, np.arange(len(ids)), None)]  # page, its points, its router
    while open_pages:
        page, members, router = open_pages.pop()
        away = lambda rows: np.zeros(len(rows)) if router is None else np.linalg.norm(lifted[rows] - lifted[router], axis=1)
        if len(members) <= PAGE_ENTRIES:
            own, shown, radii = members, ids[members], np.zeros(len(members))
        else:
            own = random.choice(members, min(PAGE_ENTRIES, -(-2 * len(members) // PAGE_ENTRIES)), replace=False)
            gaps = squared_norms(lifted[members])[:, None] - 2 * lifted[members] @ lifted[own].T + squared_norms(lifted[own])
            nearest = gaps.argmin(1)
            if np.bincount(nearest).max() > 0.9 * len(members):  # mostly equal vectors: any even split serves
                nearest = np.arange(len(members)) % len(own)
            filled = np.unique(nearest)
            groups = [members[nearest == g] for g in filled]
            own = own[filled]
            shown = np.arange(len(pages), len(pages) + len(groups))
            radii = np.array([np.linalg.norm(lifted[g] - lifted[o], axis=1).max() for g, o in zip(groups, own)])
            pages += [{} for _ in groups]
            open_pages += zip(shown.tolist(), groups, own)
        pages[page] = {
            "page": page, "leaf": len(members) <= PAGE_ENTRIES, "reach": reach, "vectors": vectors[own].ravel(),
            "ids": shown, "to_router": away(own), "radii": radii,
        }
    return pages


def search_pages(pages: dict[int, dict], query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` vectors with the largest inner product, by (score, smaller id)."""
    numbers = query.astype(np.float64)
    reach, size = pages[0]["reach"], float(numbers @ numbers)
    slack = 1e-7 * (1 + reach**0.5 + size**0.5)  # for rounding, so that bounds never cut off a result
    best_ids, best, bound = np.empty(0, np.int64), np.empty(0, np.int64), np.inf
    waiting = [(0.0, 0, None)]  # least possible distance, page, distance to its router
    while waiting:
        least, number, to_router = heappop(waiting)
        if least > bound:
            break
        page = pages[number]
        rows = slice(None)
        if to_router is not None and bound < np.inf:
            rows = np.flatnonzero(np.abs(to_router - page["to_router"]) - page["radii"] <= bound)
            if not len(rows):
                continue
        ids = page["ids"][rows]
        if page["leaf"]:
            vectors = page["vectors"][rows]
            scores = vectors @ query
            likely = ~is_own(ids, vectors, own, query)
            if len(best) == k:
                likely &= scores >= best[-1]
            if likely.any():
                best_ids, best = np.append(best_ids, ids[likely]), np.append(best, scores[likely])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    bound = max(0.0, size + reach - 2.0 * float(best[-1])) ** 0.5 + slack
        else:
            distances = np.sqrt(np.maximum(0, size + reach - 2 * (page["vectors"][rows] @ numbers)))
            for distance, radius, child in zip(distances.tolist(), page["radii"][rows].tolist(), ids.tolist()):
                if distance - radius <= bound:
                    heappush(waiting, (max(0.0, distance - radius), child, distance))
    return best_ids, best


def top_k_by_tree(vectors: DataFrame, every: int, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of fixed-point vectors for every row whose vec_id ``every`` divides.

    Components become floor(``scale`` * x), so scores are whole numbers and the same
    everywhere. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id, and a query never finds its own row. Null and empty vectors, and
    those with null or non-finite components, take no part, nor do rows without a
    vec_id. Repeated rows count once (rows that fixed-point numbers make equal, too);
    different vectors under one id all count, as queries and as results. Vectors meet
    only those of as many components. An empty table gives
    no rows. Scores must fit 53 bits.
    """
    fixed = vectors.where(is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding")
    )
    kept = reliable_checkpoint(distinct_vectors(fixed))
    rows = kept.count()
    queries = kept.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "mark", F.col("embedding").alias("query"), "dim")

    def build(key: tuple, shard: pa.Table) -> pa.Table:
        pages = build_pages(shard["vec_id"].to_numpy(), matrix(shard["embedding"], np.int64))
        dim, number = (pa.array([k.as_py()] * len(pages), pa.int32()) for k in key)
        return pa.table({"dim": dim, "shard": number, **{name: [p[name] for p in pages] for name in pages[0]}})

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(index) or not len(asked):
            return results([], np.int64)
        pages = {}
        for row in index.to_batches():
            for i in range(len(row)):
                page = {n: row[n][i].values.to_numpy() for n in ("vectors", "ids", "to_router", "radii")}
                page["vectors"] = page["vectors"].reshape(len(page["ids"]), -1)
                pages[row["page"][i].as_py()] = page | {"leaf": row["leaf"][i].as_py(), "reach": row["reach"][i].as_py()}
        asked_ids, marks, queries = asked["query_id"].to_pylist(), asked["mark"].to_pylist(), matrix(asked["query"], np.int64)
        return results([(q, mark, *search_pages(pages, v, q, k)) for q, mark, v in zip(asked_ids, marks, queries)], np.int64)

    dealt = kept.withColumn("shard", shard_of(F.col("mark"), rows))
    index = dealt.groupBy("dim", "shard").applyInArrow(build, PAGE_SCHEMA)
    shards = max(1, -(-rows // ROWS_PER_SHARD))
    return search_blocks(index, shards, queries, search, "long", k)


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest fixed-point inner products of every hundredth embedding."""
    return top_k_by_tree(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every=100, k=10)
