"""Base sale features: calendar parts, clean categories, storey band, age, unit price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.text import clean_flat_type, clean_town, count_char, storey_band
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.stage_cache import reuse_or_build
from hedonic.sources.tables import table_path

BASE_FEATURE_COLUMNS = [
    "row_id", "year", "month_num", "quarter", "town", "flat_type", "storey_band", "floor_area_sqm",
    "lease_commence_date", "flat_age", "resale_price", "price_per_sqm", "block_fours",
]


def period_parts(month: F.Column) -> tuple[F.Column, F.Column]:
    """Year and month from 'YYYY-MM'; requests may carry '2011-7' or '2014/03' (read leniently).

    An impossible month ('2019-13', '') is null; for well-formed months this is
    exactly the two integers of the label.
    """
    m = F.trim(month)
    year = F.when(m.rlike(r"^[0-9]{4}"), F.substring(m, 1, 4).try_cast("int"))
    mon = F.regexp_extract(m, r"^[0-9]{4}[^0-9]([0-9]{1,2})$", 1).try_cast("int")
    return year, F.when(mon.between(1, 12), mon)


def base_features(current: DataFrame, with_price: bool = True) -> DataFrame:
    """One projection over current sales (or requests); no shuffle.

    ``year``/``month_num`` come from the validated ``month``; the quarter is
    ``(month - 1) div 3 + 1``. Without a price column (requests) the price and
    unit price are null.
    """
    year, month = period_parts(F.col("month"))
    price = F.col("resale_price") if with_price else F.lit(None).cast("double")
    area = F.col("floor_area_sqm")
    return current.select(
        "row_id",
        year.alias("year"),
        month.alias("month_num"),
        (F.floor((month - 1) / 3) + 1).cast("int").alias("quarter"),
        clean_town("town").alias("town"),
        clean_flat_type("flat_type").alias("flat_type"),
        storey_band("storey_range").alias("storey_band"),
        area.alias("floor_area_sqm"),
        "lease_commence_date",
        (year - F.col("lease_commence_date")).cast("int").alias("flat_age"),
        price.alias("resale_price"),
        F.when(area != 0, price / area).alias("price_per_sqm"),
        count_char("block", "4").alias("block_fours"),
    )


def base_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base features of every current sale, written as a table (reused while inputs are unchanged)."""
    return feature_stage_reuse_job(spark, data_dir)


def storey_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current sale's storey label and its standard band."""
    return load_current_sales(spark, data_dir).select("row_id", "storey_range", storey_band("storey_range").alias("storey_band"))


def priced_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base features of current sales that carry a price (the training population)."""
    return base_features(load_current_sales(spark, data_dir)).filter(F.col("resale_price").isNotNull())


def feature_stage_reuse_job(spark: SparkSession, data_dir: str, trial_rows: int | None = None) -> DataFrame:
    """Base features, served from a saved table built from the same input files and options.

    ``trial_rows`` limits the build to the sales with the smallest row ids (a
    trial run); it is part of the key, so trial and full results never mix.
    """
    def build() -> DataFrame:
        current = load_current_sales(spark, data_dir)
        if trial_rows is not None:
            current = current.orderBy("row_id").limit(trial_rows)
        return base_features(current)

    options = {"stage": "base_features", "trial_rows": trial_rows, "columns": BASE_FEATURE_COLUMNS}
    df, _ = reuse_or_build(spark, "base_features", [table_path(data_dir, "flat_sales")], options, build)
    return df.select(*BASE_FEATURE_COLUMNS)
