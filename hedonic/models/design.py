"""Model design: seeded splits, category codes, dummies, scaling and the design frame.

Splits are reproducible whatever the partitioning: every row gets a seeded
hash of its ``row_id``, and exact-size selections rank rows by that hash. The
global rank is computed without a single-task sort: rows fall into hash
buckets, bucket sizes give each bucket's offset (a tiny table), and rows are
ranked inside their own bucket only.
"""

from __future__ import annotations

import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.operators.base import base_features
from hedonic.operators.profile import request_levels, seeded_uniform
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.tables import read_table

SEED = 1234
HOLDOUT_SHARE = 0.2
N_FOLDS = 5
# Rows are ranked within buckets of about this size.
ROWS_PER_BUCKET = 50_000

NUMERIC = ["year", "month_num", "floor_area_sqm", "flat_age", "latitude", "longitude"]
CATEGORICAL = ["flat_type", "storey_band", "town", "flat_model"]
LABEL = "resale_price"
INDEX_COLUMNS = ["flat_type", "storey_band", "town", "street_name", "flat_model", "subzone", "planning_area", "region"]
ONE_HOT_COLUMNS = ["flat_type", "storey_band", "town"]
SCALED_COLUMNS = ["floor_area_sqm", "lease_commence_date", "latitude", "longitude"]


# ---------------------------------------------------------------- design rows

def design_rows(current: DataFrame, with_price: bool = True) -> DataFrame:
    """Base features joined with the delivered columns models use (one row per sale or request)."""
    base = base_features(current, with_price=with_price)
    extra = current.select("row_id", "flat_model", "latitude", "longitude", "street_name", "subzone", "planning_area", "region")
    return base.join(extra, "row_id")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows of current sales with a price."""
    return design_rows(load_current_sales(spark, data_dir)).where(F.col(LABEL).isNotNull())


def request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows of valuation requests (no price)."""
    req = read_table(spark, data_dir, "valuation_requests")
    return design_rows(req.withColumn("resale_price", F.lit(None).cast("double")), with_price=False)


# ---------------------------------------------------------------- seeded ranks and splits

def seeded_rank(df: DataFrame, key: str, seed: int, purpose: str) -> DataFrame:
    """Add ``rank`` (1..n): a uniformly random permutation of rows fixed by the seed.

    Rows are ordered by a seeded hash of ``key`` (ties by key). Buckets of the
    hash, as many as the rows need, give per-bucket offsets; the row number
    is taken within a bucket, so no task ever sorts more than one bucket.
    """
    u = seeded_uniform(seed, purpose, F.col(key))
    buckets = F.ceil(df.agg(F.count(F.lit(1))).scalar() / F.lit(ROWS_PER_BUCKET))
    tagged = df.withColumns({"__u": u, "__b": F.floor(u * buckets)})
    sizes = tagged.groupBy("__b").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__b", (F.sum("__size").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("__off"))
    within = F.row_number().over(Window.partitionBy("__b").orderBy("__u", key))
    ranked = tagged.join(F.broadcast(offsets), "__b").withColumn(
        "rank", (F.coalesce(F.col("__off"), F.lit(0)) + within).cast("long"))
    return ranked.drop("__u", "__b", "__off")


def holdout_split(priced: DataFrame, seed: int = SEED, share: float = HOLDOUT_SHARE) -> DataFrame:
    """``row_id, is_holdout``: exactly ceil(share * n) rows are holdout."""
    n = priced.agg(F.count(F.lit(1))).scalar()
    k = F.ceil(n * F.lit(share) - F.lit(1e-9))
    ranked = seeded_rank(priced.select("row_id"), "row_id", seed, "holdout")
    return ranked.select("row_id", (F.col("rank") <= k).alias("is_holdout"))


def kfold_assign(rows: DataFrame, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """``row_id, fold``: a seeded shuffle dealt round-robin into ``k`` folds (sizes differ by at most 1)."""
    ranked = seeded_rank(rows.select("row_id"), "row_id", seed, "folds")
    return ranked.select("row_id", F.pmod(F.col("rank") - 1, F.lit(k)).cast("int").alias("fold"))


def split_assignment(priced: DataFrame, seed: int = SEED, share: float = HOLDOUT_SHARE, k: int = N_FOLDS) -> DataFrame:
    """``row_id, is_holdout, fold`` (fold null on holdout rows)."""
    hold = holdout_split(priced, seed, share)
    folds = kfold_assign(hold.where(~F.col("is_holdout")), k, seed)
    return hold.join(folds, "row_id", "left")


# ---------------------------------------------------------------- encoders

def fit_category_index(train: DataFrame, columns=INDEX_COLUMNS) -> StringIndexerModel:
    """Codes in ascending code-point order; one extra code for null and unseen levels."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}_code" for c in columns],
                         handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)


def category_table(model: StringIndexerModel, columns=INDEX_COLUMNS) -> DataFrame:
    """The fitted codes as a table ``column_name, level, code`` (model-sized)."""
    spark = SparkSession.getActiveSession()
    rows = []
    for c, labels in zip(columns, model.labelsArray):
        rows += [(c, lv, i) for i, lv in enumerate(labels)]
        rows.append((c, None, len(labels)))
    return spark.createDataFrame(rows, "column_name string, level string, code int")


def fit_one_hot(train: DataFrame, columns=ONE_HOT_COLUMNS) -> PipelineModel:
    """Indexer (unknown slot kept) + one-hot with the unknown slot dropped + assembler."""
    idx = StringIndexer(inputCols=list(columns), outputCols=[f"{c}_code" for c in columns],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}_code" for c in columns], outputCols=[f"{c}_vec" for c in columns], dropLast=True)
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in columns], outputCol="dummies_vec")
    return Pipeline(stages=[idx, ohe, asm]).fit(train)


def one_hot_sizes(model: PipelineModel) -> list[int]:
    return [len(labels) for labels in model.stages[0].labelsArray]


def one_hot(model: PipelineModel, rows: DataFrame, drop_first: bool = False) -> DataFrame:
    """``row_id, dummies``: per column one 0/1 slot per training level in code order."""
    arr = vector_to_array(F.col("dummies_vec"))
    if drop_first:
        keep, start = [], 0
        for size in one_hot_sizes(model):
            keep += list(range(start + 1, start + size))
            start += size
        arr = F.array(*[arr[i] for i in keep]) if keep else F.array().cast("array<double>")
    return model.transform(rows).select("row_id", arr.alias("dummies"))


def minmax_ranges(train: DataFrame, columns=SCALED_COLUMNS) -> DataFrame:
    """One row with ``lo_<c>`` and ``hi_<c>`` per column over training rows."""
    return train.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in columns],
                     *[F.max(c).cast("double").alias(f"hi_{c}") for c in columns])


def minmax_scaled(rows: DataFrame, ranges: DataFrame, columns=SCALED_COLUMNS) -> list[Column]:
    """Scaled columns using training ranges (a one-row frame read as scalar subqueries)."""
    out = []
    for c in columns:
        lo = ranges.select(f"lo_{c}").scalar()
        hi = ranges.select(f"hi_{c}").scalar()
        out.append(F.when(hi == lo, F.when(F.col(c).isNotNull(), F.lit(0.0)))
                   .otherwise((F.col(c).cast("double") - lo) / (hi - lo)).alias(c))
    return out


# ---------------------------------------------------------------- jobs

def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdout flag of every priced sale."""
    return holdout_split(training_rows(spark, data_dir).select("row_id"))


def kfold_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold of every non-holdout priced sale."""
    hold = holdout_split(training_rows(spark, data_dir).select("row_id"))
    return kfold_assign(hold.where(~F.col("is_holdout")))


def category_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of every category level of the training sales."""
    train = training_rows(spark, data_dir)
    model = fit_category_index(train)
    save_model(model, encoder_path(spark, data_dir, "category_index"))
    return category_table(model)


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummies of flat type, storey band and town for training sales."""
    train = training_rows(spark, data_dir)
    return one_hot(fit_one_hot(train), train)


def align_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request dummies built from the training levels."""
    model = fit_one_hot(training_rows(spark, data_dir))
    return one_hot(model, request_levels(read_table(spark, data_dir, "valuation_requests")))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request coordinates, area and lease year scaled by training ranges."""
    train = load_current_sales(spark, data_dir).where(F.col(LABEL).isNotNull())
    req = read_table(spark, data_dir, "valuation_requests")
    return req.select("row_id", *minmax_scaled(req, minmax_ranges(train)))


# ---------------------------------------------------------------- persistence

def input_signature(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """Identity of input files: paths, sizes and modification times (for cache keys)."""
    from hedonic.sources.stage_cache import files_signature
    return files_signature(spark, [os.path.join(data_dir, f"{t}.parquet") for t in tables])


def encoder_path(spark: SparkSession, data_dir: str, name: str) -> str:
    from hedonic.session import work_path
    sig = input_signature(spark, data_dir, ["flat_sales"])
    return work_path(spark, "encoders", f"{name}-{sig}")


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def ceil_share(n: int, share: float) -> int:
    return int(math.ceil(n * share - 1e-9))
