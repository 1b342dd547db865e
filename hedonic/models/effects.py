"""Least squares with an effect per group, without a dummy column per group.

Taking each group's means away from its rows removes the effects, so that the slopes
follow from small sums of products; the effects then follow from the means. Only one
row per group and the slopes are ever held together, however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.models.design import training_rows
from hedonic.session import broadcast_if_small, reliable_checkpoint


def absorbed_slopes(rows: DataFrame, numbers: Sequence[str], label: str, groups: Sequence[str]) -> tuple[np.ndarray, DataFrame]:
    """Slopes of ``label`` on ``numbers`` with one effect per group, and the groups' means.

    Rows must be complete. The second result has the group columns, ``n`` and
    ``mean_<column>`` for the label and each number. Slopes that the data leave open
    get the smallest solution.
    """
    columns = [*numbers, label]
    means = reliable_checkpoint(
        rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in columns])
    )
    apart = rows.join(broadcast_if_small(means), list(groups)).select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(numbers) for b in columns[i:]]
    sums = apart.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(f"{a}:{b}") for a, b in pairs]).first()
    products = np.array([[sums[f"{a}:{b}"] if (a, b) in pairs else sums[f"{b}:{a}"] for b in numbers] for a in numbers])
    with_label = np.array([sums[f"{a}:{label}"] for a in numbers])
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1
    return np.linalg.pinv(products / np.outer(size, size), rcond=1e-11, hermitian=True) @ (with_label / size) / size, means


def effect(slopes: np.ndarray, numbers: Sequence[str], label: str) -> Column:
    """A group's effect: its mean label less what its mean numbers explain."""
    return F.col(f"mean_{label}") - sum(F.lit(float(b)) * F.col(f"mean_{c}") for b, c in zip(slopes, numbers))


def location_premiums(sales: DataFrame, places: Sequence[str] = ("street_name", "subzone")) -> DataFrame:
    """Price of a flat of average size, age and sale year in every street and subzone.

    One row per place column and level, case and surrounding blanks apart:
    column_name, level, n (sales), mean_price, adjusted_price (the fitted price at that
    level for the average flat) and relative_price (adjusted to the mean of all sales).
    """
    numbers = ["floor_area_sqm", "flat_age", "year"]
    known = sales.select(*[F.lower(F.trim(p)).alias(p) for p in places], *[F.col(c).cast("double").alias(c) for c in [*numbers, "resale_price"]])
    known = reliable_checkpoint(known.dropna(subset=[*numbers, "resale_price"]))
    out = None
    for place in places:
        slopes, means = absorbed_slopes(known.where(F.col(place).isNotNull()), numbers, "resale_price", [place])
        weighted = lambda c: (F.sum(F.col("n") * F.col(f"mean_{c}")) / F.sum("n")).alias(f"all_{c}")
        overall = means.agg(*[weighted(c) for c in [*numbers, "resale_price"]])
        average_flat = sum(F.lit(float(b)) * F.col(f"all_{c}") for b, c in zip(slopes, numbers))
        priced = means.crossJoin(F.broadcast(overall)).withColumn("adjusted_price", effect(slopes, numbers, "resale_price") + average_flat)
        part = priced.select(
            F.lit(place).alias("column_name"), F.col(place).alias("level"), "n", F.col("mean_resale_price").alias("mean_price"),
            "adjusted_price", (F.col("adjusted_price") / F.col("all_resale_price")).alias("relative_price"))
        out = part if out is None else out.unionByName(part)
    return out


def quality_adjusted_index(sales: DataFrame) -> DataFrame:
    """Quarterly price index of flats of constant size, age and position; the first quarter has 100.

    Returns year, quarter, n, mean_price and index; quarters without complete rows are absent.
    """
    numbers = ["floor_area_sqm", "flat_age", "latitude", "longitude"]
    known = sales.where(F.col("resale_price") > 0).dropna(subset=numbers).select(
        "year", "quarter", "resale_price", *[F.col(c).cast("double").alias(c) for c in numbers], F.log("resale_price").alias("log_price"))
    known = reliable_checkpoint(known)
    slopes, means = absorbed_slopes(known, numbers, "log_price", ["year", "quarter"])
    levels = means.withColumn("effect", effect(slopes, numbers, "log_price"))
    first = levels.agg(F.min_by("effect", F.struct("year", "quarter")).alias("first"))
    prices = known.groupBy("year", "quarter").agg(F.avg("resale_price").alias("mean_price"))
    return levels.crossJoin(F.broadcast(first)).join(prices, ["year", "quarter"]).select(
        "year", "quarter", "n", "mean_price", (100 * F.exp(F.col("effect") - F.col("first"))).alias("index"))


# ---------------------------------------------------------------- jobs

def location_premiums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each street and subzone adds to the price of an average flat."""
    return location_premiums(training_rows(spark, data_dir))


def quality_adjusted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index of current sales, free of shifts in what is sold."""
    return quality_adjusted_index(training_rows(spark, data_dir))
