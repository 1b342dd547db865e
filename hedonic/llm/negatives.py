"""Hard negatives by a vertical scan of embedding dimensions (BOND).

Each task holds one shard of rows as columns. For an anchor it reads the columns by
falling size of the anchor's components. What the unread columns can still add lies
between bounds, so rows that cannot reach a result any more leave the scan early.
A first scan finds each anchor's positives, a second one the negatives that score
within the windows which these positives set.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.vectors import is_finite, matrix
from hedonic.session import reliable_checkpoint

# A task meets one shard of rows with one block of anchors, whatever the table's size.
ROWS_PER_SHARD = 32_768
ANCHORS_PER_BLOCK = 8_192
# Columns that a scan reads before it looks at its bounds again.
COLUMNS_AT_ONCE = 8


class Shard:
    """One shard's rows as columns, with each column's smallest and largest entry."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, useful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows that stay to the end, and their inner products with ``anchor``.

        ``useful`` tells from the least and the largest score that rows can still reach which of them to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the columns from each place on add at least and at most.
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in ends)
        scores = np.zeros(len(rows))
        for at in range(0, len(order), COLUMNS_AT_ONCE):
            read = order[at : at + COLUMNS_AT_ONCE]
            to = at + len(read)
            part = self.columns[read] if len(rows) == self.columns.shape[1] else self.columns[np.ix_(read, rows)]
            scores += anchor[read] @ part
            kept = useful(scores + least[to], scores + most[to])
            if not kept.all():
                rows, scores = rows[kept], scores[kept]
            if not len(rows):
                break
        return rows, scores


def best(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value, or less than any if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def scan_positives(shard: Shard, ids: np.ndarray, labels: np.ndarray, anchors: pa.Table, k: int) -> pa.Table:
    """Each anchor's ``k`` best rows of its own label in the shard."""
    found = []
    for number, anchor_id, label, vector in rows_of(anchors, "anchor", "anchor_id", "label", "vector"):
        rows = np.flatnonzero((labels == label) & (ids != anchor_id))
        rows, scores = shard.scan(vector, rows, lambda low, high: high >= best(low, k))
        top = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(top), number), ids[rows][top], scores[top]))
    return table_of(found, ("anchor", "found_id", "score"))


def scan_windows(shard: Shard, ids: np.ndarray, labels: np.ndarray, anchors: pa.Table, k: int) -> pa.Table:
    """For each of an anchor's windows its ``k`` best rows of other labels in the shard."""
    found = []
    for number, anchor_id, label, vector, lows, highs in rows_of(anchors, "anchor", "anchor_id", "label", "vector", "lows", "highs"):

        def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(low), bool)
            for floor, ceiling in zip(lows, highs):
                inside = low[(low >= floor) & (high <= ceiling)]
                keep |= (high >= max(floor, best(inside, k))) & (low <= ceiling)
            return keep

        rows = np.flatnonzero((labels != label) & (ids != anchor_id))
        rows, scores = shard.scan(vector, rows, useful)
        order = np.lexsort((ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        for place, (floor, ceiling) in enumerate(zip(lows, highs)):
            top = np.flatnonzero((scores >= floor) & (scores <= ceiling))[:k]
            found.append((np.full(len(top), number), ids[rows][top], scores[top], np.full(len(top), place)))
    return table_of(found, ("anchor", "found_id", "score", "place"))


def rows_of(table: pa.Table, *names: str):
    """The named columns' values row by row; lists become number arrays."""
    plain = lambda c: [v.values.to_numpy().astype(np.float64) for v in c] if pa.types.is_list(c.type) else c.to_pylist()
    return zip(*(plain(table[n]) for n in names))


def table_of(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def scan_shards(rows: DataFrame, anchors: DataFrame, scan: Callable, k: int, schema: str) -> DataFrame:
    """Run ``scan`` for every shard of ``rows`` and every block of ``anchors`` with equally long vectors."""
    shards = max(1, -(-rows.count() // ROWS_PER_SHARD))
    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.withColumns({"shard": F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"), "block": numbers(blocks)})
    asked = anchors.withColumns({"block": F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int"), "shard": numbers(shards)})

    def meet(shard: pa.Table, some: pa.Table) -> pa.Table:
        if not len(shard) or not len(some):
            return scan(None, None, None, some[:0], k)
        return scan(Shard(matrix(shard["vector"], np.float64)), shard["vec_id"].to_numpy(), shard["label"].to_numpy(), some, k)

    keys = ("dim", "shard", "block")
    return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(meet, schema)


def mine_hard_negatives(
    vectors: DataFrame, every: int, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's best rows of its own label.

    Anchors are the rows whose vec_id ``every`` divides. Components become
    floor(``scale`` * x), so scores, the inner products, are whole numbers. An anchor's
    positives are its ``positives`` best rows of the same label. For each, the best
    ``negatives`` rows of other labels are returned that score between ``window``
    percent of the positive's score: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Ties go to the smaller vec_id.

    Rows without vec_id, label or vector take no part, nor do empty vectors and those
    with null or non-finite components. Equal rows count once. A row never meets one with
    its own vec_id, nor vectors of other lengths. Where a positive's score is not above
    zero, or nothing lies in its window, there are no rows; so it is for an empty table.
    Scores must fit 53 bits.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    once = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), fixed.alias("vector")).distinct()
    rows = reliable_checkpoint(once.withColumns({"dim": F.size("vector"), "row": F.monotonically_increasing_id()}))
    anchors = rows.where(F.col("vec_id") % every == 0).select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "vector", "dim")

    near = scan_shards(rows, anchors, scan_positives, positives, "anchor long, found_id long, score long")
    order = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "found_id"))
    own = reliable_checkpoint(near.withColumn("place", order - 1).where(F.col("place") < positives))

    # 100 * score lies between both shares of the positive's score, in whole numbers.
    low, high = (F.transform("scores", lambda s: share(s)) for share in (
        lambda s: F.ceil(F.lit(window[0]) * s / 100), lambda s: F.floor(F.lit(window[1]) * s / 100)))
    listed = own.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("own"))
    windows = listed.withColumn("scores", F.col("own.score")).select("anchor", low.alias("lows"), high.alias("highs"))
    asked = reliable_checkpoint(anchors.join(windows, "anchor"))
    far = scan_shards(rows, asked, scan_windows, negatives, "anchor long, found_id long, score long, place long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "found_id"))
    kept = far.withColumn("rank", rank).where(F.col("rank") <= negatives)
    named = own.select("anchor", "place", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        kept.join(named, ["anchor", "place"])
        .join(anchors.select("anchor", "anchor_id"), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
