"""The table that the valuation model trains on: the feature table cut to a list of columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.plans.features import FeatureConfig, build_feature_table, build_scoring_features
from hedonic.session import fresh_work_path

SALE_NUMBERS = ("block_fours", "flat_age", "year", "floor_area_sqm", "latitude", "longitude")
# Beginnings of the names of all other default numbers, in the order of the model's inputs.
ENRICHED_NUMBERS = (
    "km_commercial_", "km_hawker", "km_malls", "km_mrt", "km_station_other", "km_interchange", "km_line_",
    "km_top_primary", "band_", "pop_", "lm_", "econ_annual_", "econ_monthly_", "econ_quarterly_",
)
CATEGORIES = ("flat_type", "street_name", "storey_band", "flat_model", "subzone", "planning_area", "region", "quarter", "month_num")


@dataclass(frozen=True)
class ModelColumns:
    """Feature table columns that enter the model, in order."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...] = CATEGORIES


def default_columns(features: DataFrame) -> ModelColumns:
    """The default list: sale numbers, amenity distances, residents, landmarks and economic series.

    Left out are the distance to secondary schools and the market statistics, which callers can add.
    """
    enriched = [c for beginning in ENRICHED_NUMBERS for c in features.columns if c.startswith(beginning)]
    return ModelColumns((*SALE_NUMBERS, *enriched))


def cut_features(features: DataFrame, columns: ModelColumns) -> DataFrame:
    """row_id, resale_price and the listed columns: numbers as double, categories as trimmed lower-case text."""
    numbers = [F.col(c).cast("double").alias(c) for c in columns.numbers]
    texts = [F.lower(F.trim(F.col(c).cast("string"))).alias(c) for c in columns.categories]
    return features.select("row_id", *numbers, *texts, "resale_price")


def as_arrays(table: DataFrame, columns: ModelColumns) -> DataFrame:
    """row_id, numeric, categories and target; missing values are nulls in their places."""
    return table.select("row_id", F.array(*columns.numbers).cast("array<double>").alias("numeric"),
                        F.array(*columns.categories).cast("array<string>").alias("categories"), F.col("resale_price").alias("target"))


# ---------------------------------------------------------------- jobs

def select_features(spark: SparkSession, data_dir: str, columns: ModelColumns | None = None) -> DataFrame:
    """Every current sale with the model's inputs; also written as a table with one named column per input."""
    features = build_feature_table(spark, data_dir, FeatureConfig(patch_amenities=False))
    columns, path = columns or default_columns(features), fresh_work_path(spark, "model_table")
    cut_features(features, columns).write.parquet(path)
    return as_arrays(spark.read.parquet(path), columns)


def select_request_features(spark: SparkSession, data_dir: str, columns: ModelColumns | None = None) -> DataFrame:
    """The same inputs, in the same order, for every valuation request, without a target."""
    features = build_scoring_features(spark, data_dir, FeatureConfig(patch_amenities=False))
    columns = columns or default_columns(features)
    return as_arrays(cut_features(features, columns), columns).drop("target")
