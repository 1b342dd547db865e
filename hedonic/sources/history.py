"""Every version of every sale with the time it was valid, from the log of delivered records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.session import work_path
from hedonic.sources.ingest import CURRENT_SALE_COLUMNS, SALE_COLUMNS, valid_month, with_sale_period
from hedonic.sources.stage_cache import files_signature, stage_key
from hedonic.sources.tables import read_table, table_path

STATE_COLUMNS = [c for c in SALE_COLUMNS if c not in ("row_id", "reported_at")]


def sale_versions(flat_sales: DataFrame) -> DataFrame:
    """One row per version: a record that differs from the sale's record before it.

    ``valid_to`` is null for the newest version; ``changed`` names the columns that
    differ from the version before. Repeated records start no version, and records with a
    malformed month are versions like any other. The log is shuffled once.
    """
    by_time = Window.partitionBy("row_id").orderBy("reported_at")
    before = F.lag(F.struct(*STATE_COLUMNS)).over(by_time)
    records = flat_sales.select(*SALE_COLUMNS).withColumn("before", before)
    differs = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(STATE_COLUMNS)]
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = records.withColumn("changed", changed).where(first | (F.size("changed") > 0))
    return starts.select(
        "row_id", F.row_number().over(by_time).alias("version"), F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(by_time).alias("valid_to"), "changed", *STATE_COLUMNS)


def sales_as_of(versions: DataFrame, time: datetime) -> DataFrame:
    """The current sales table as it was known at ``time``; ``reported_at`` is when that state was first reported."""
    at = F.lit(time)
    held = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    known = held.where(valid_month(F.col("month"))).withColumnRenamed("valid_from", "reported_at")
    return with_sale_period(known).select(*CURRENT_SALE_COLUMNS)


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all delivered sales, written as a table below the work folder and read back."""
    key = stage_key(files_signature(spark, [table_path(data_dir, "flat_sales")]), {"stage": "sale_versions"})
    path = work_path(spark, "sale_versions", key)
    sale_versions(read_table(spark, data_dir, "flat_sales")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
