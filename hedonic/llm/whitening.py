"""Whitening of embeddings from a bidiagonal singular value decomposition.

Tasks reduce their centred rows to triangular factors, which are reduced again until
one is left; its squares are those of all rows, so no covariance matrix is formed.
That factor, as small as the vectors are long, is brought to two diagonals. The
differential quotient-difference iteration finds the singular values, and twisted
factorisations give the directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.llm.vectors import is_finite, matrix
from hedonic.session import reliable_checkpoint

EPS = np.finfo(float).eps
# Tasks whose triangular factors one task of the next level reduces.
FACTORS_PER_TASK = 64


def bidiagonalize(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U' A V by Householder reflections, and V."""
    a = square.astype(float)
    p = len(a)
    v = np.eye(p)

    def reflector(x: np.ndarray) -> np.ndarray:
        h = x.copy()
        h[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(h)
        return h / size if size else h

    for k in range(p):
        h = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k < p - 2:
            h = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One shifted quotient-difference pass: new q, new e and the remainders d; the shift was too large if one is negative."""
    d, new_q, new_e, remainders = q[0] - shift, [], [], []
    for link, following in zip(e, q[1:]):
        remainders.append(d)
        if d < 0:
            return q, e, remainders
        new_q.append(d + link)
        ratio = following / new_q[-1]
        new_e.append(link * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*remainders, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, each accurate in itself (dqds).

    The remainders of a pass without shift bound the least value from both sides. The next
    pass shifts close to the upper bound or, if that is too far, to the lower one, which is
    always safe. Where a link vanishes the matrix falls into two.
    """
    blocks, found = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        weak = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (moved + min(q[k], q[k + 1]))), None)
        if weak is not None:
            blocks += [(q[: weak + 1], e[:weak], moved), (q[weak + 1 :], e[weak + 1 :], moved)]
        elif len(q) == 1:
            found.append(q[0] + moved)
        else:
            q, e, remainders = qd_sweep(q, e, 0.0)
            least = min(remainders)
            if least > EPS * moved:
                for shift in (0.99 * least, (1 - 8 * EPS * len(q)) / sum(1 / d for d in remainders)):
                    new_q, new_e, left = qd_sweep(q, e, shift)
                    if min(left) >= 0:
                        q, e, moved = new_q, new_e, moved + shift
                        break
            blocks.append((q, e, moved))
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit right singular vector of an upper bidiagonal matrix for a squared singular value.

    The shifted product B'B - value is factored from the top and from the bottom; the
    vector is solved outwards from where both meet with the smallest remainder.
    """
    p, tiny = len(diagonal), EPS**2 * max(value, np.finfo(float).tiny / EPS**2)
    off = diagonal[:-1] * above
    main = diagonal**2 + np.append(0, above**2) - value
    safe = lambda x: x if abs(x) > tiny else tiny
    down, up = np.empty(p), np.empty(p)
    down[0], up[-1] = safe(main[0]), safe(main[-1])
    for k in range(1, p):
        down[k] = safe(main[k] - off[k - 1] ** 2 / down[k - 1])
        up[-1 - k] = safe(main[-1 - k] - off[-k] ** 2 / up[-k])
    twist = int(np.abs(down + up - main).argmin())
    z = np.zeros(p)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -off[k] * z[k + 1] / down[k]
    for k in range(twist + 1, p):
        z[k] = -off[k - 1] * z[k - 1] / up[k]
    return z / np.linalg.norm(z)


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` largest eigenvalues of factor' factor that are not zero, their unit vectors as columns, and the sum of all."""
    diagonal, above, v = bidiagonalize(factor)
    values = squared_singular_values(diagonal, above)
    scale = values[0] if len(values) else 0.0
    kept = values[:most][values[:most] > scale * EPS * len(values)]
    vectors = np.zeros((len(values), len(kept)))
    random = np.random.default_rng(len(values))
    band = np.diag(diagonal) + np.diag(above, 1)
    product = band.T @ band
    for i, value in enumerate(kept):
        z = twisted_vector(diagonal, above, value)
        near = vectors[:, :i][:, kept[:i] - value <= 1e-3 * scale]
        rest = z - near @ (near.T @ z)
        rest -= near @ (near.T @ rest)
        if np.linalg.norm(rest) < 0.9:
            # Equal or nearly equal values share their directions: look for one that is still free.
            rest = random.standard_normal(len(values))
            shifted = product - (value + 4 * EPS * scale) * np.eye(len(values))
            for _ in range(4):
                rest = np.linalg.solve(shifted, rest / np.linalg.norm(rest))
                rest -= near @ (near.T @ rest)
                rest /= np.linalg.norm(rest)
                rest -= near @ (near.T @ rest)
        vectors[:, i] = rest / np.linalg.norm(rest)
    return kept, v @ vectors, float(values.sum())


def triangular_factors(rows: DataFrame) -> DataFrame:
    """dim and row: each task's rows folded, batch by batch, into the rows of one triangular factor per length."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                block = matrix(batch.filter(pa.array(dims == dim))["row"], np.float64)
                factors[dim] = np.linalg.qr(np.vstack([factors.get(dim, block[:0]), block]), mode="r")
        for dim, factor in factors.items():
            yield pa.record_batch([pa.array([dim] * len(factor), pa.int32()), pa.array(list(factor))], names=["dim", "row"])

    return rows.select("dim", "row").mapInArrow(reduced, "dim int, row array<double>")


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project rows on the main directions of all rows, each scaled to variance 1.

    ``vectors`` has whole numbers in ``fixed`` (array<long>). Adds n (rows of the fit),
    sums (per dimension), whitened (one entry per component, by falling variance),
    explained (their shares of the total variance) and identity_error (the largest
    difference between the covariance of all whitened rows and the identity).

    Vectors of different lengths are fitted apart. Components without variance are left
    out, so equal rows get none. Null and empty vectors, and those with null entries,
    are left out; repeated rows count each. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where((F.size("fixed") > 0) & F.forall("fixed", lambda x: x.isNotNull()))
    rows = reliable_checkpoint(usable.withColumn("dim", F.size("fixed")))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                block = matrix(batch.filter(pa.array(dims == dim))["fixed"], np.int64)
                totals[dim] = totals.get(dim, 0) + np.append(block.sum(0), len(block))
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.int64()))], names=["dim", "sums"])

    partial = rows.select("dim", "fixed").mapInArrow(added, "dim int, sums array<long>")
    sums: dict[int, np.ndarray] = {}
    for r in partial.select("dim", F.posexplode("sums")).groupBy("dim", "pos").agg(F.sum("col").alias("sum")).collect():
        sums.setdefault(r["dim"], np.zeros(r["dim"] + 1, np.int64))[r["pos"]] = r["sum"]

    def centred(block: np.ndarray, dim: int) -> np.ndarray:
        n = sums[dim][-1]
        return (n * block - sums[dim][:-1]) / n  # exact up to the division

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                block = matrix(batch.filter(pa.array(dims == dim))["fixed"], np.int64)
                yield pa.record_batch([pa.array([dim] * len(block), pa.int32()), pa.array(list(centred(block, dim)))], names=["dim", "row"])

    tasks = rows.rdd.getNumPartitions()
    factors = triangular_factors(rows.select("dim", "fixed").mapInArrow(spread, "dim int, row array<double>"))
    while tasks > 1:
        tasks = -(-tasks // FACTORS_PER_TASK)
        factors = triangular_factors(factors.repartition(tasks))
    found: dict[int, list[np.ndarray]] = {}
    for r in factors.collect():  # one triangular factor per vector length
        found.setdefault(r["dim"], []).append(np.array(r["row"]))
    models = {}
    for dim, factor in found.items():
        square = np.zeros((dim, dim))
        square[: len(factor)] = factor
        values, directions, total = principal_directions(square, components)
        models[dim] = directions * np.sqrt(sums[dim][-1] / values), values / total if total else values
    shared = spark.sparkContext.broadcast(models)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                scores = centred(matrix(part["fixed"], np.int64), dim) @ shared.value[dim][0]
                yield pa.record_batch([*part.columns, pa.array(list(scores), pa.list_(pa.float64()))], names=[*part.schema.names, "whitened"])

    whitened = reliable_checkpoint(rows.mapInArrow(projected, T.StructType([*rows.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))])))

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                block = matrix(batch.filter(pa.array(dims == dim))["whitened"], np.float64)
                totals[dim] = totals.get(dim, 0) + np.append(block.T @ block, block.sum(0))
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["dim", "sums"])

    products: dict[int, np.ndarray] = {}
    partial = whitened.select("dim", "whitened").where(F.size("whitened") > 0).mapInArrow(squared, "dim int, sums array<double>")
    for r in partial.select("dim", F.posexplode("sums")).groupBy("dim", "pos").agg(F.sum("col").alias("sum")).collect():
        k = len(models[r["dim"]][1])
        products.setdefault(r["dim"], np.zeros(k * k + k))[r["pos"]] = r["sum"]
    facts = []
    for dim, (_, explained) in models.items():
        k, n = len(explained), int(sums[dim][-1])
        error = 0.0
        if k:
            mean = products[dim][k * k :] / n
            error = float(np.abs(products[dim][: k * k].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max())
        facts.append((dim, n, sums[dim][:-1].tolist(), explained.tolist(), error))
    table = spark.createDataFrame(facts, "dim int, n long, sums array<long>, explained array<double>, identity_error double")
    return whitened.join(table, "dim").drop("dim")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of all embeddings in fixed point, one row per embedding and component."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    found = whiten(table.where(is_finite(F.col("embedding"))).select("vec_id", fixed.alias("fixed")))
    apart = F.zip_with("fixed", "sums", lambda x, s: F.col("n") * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    each = found.withColumn("deviation", deviation).select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))
    )
    return each.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation",
        F.col("col.whitened").alias("whitened"), F.col("col.explained").alias("explained"), "identity_error",
    )
