"""Ingest delivered records into typed, de-duplicated current tables.

``flat_sales`` arrives as an append-only log: re-deliveries repeat a record,
corrections repeat a ``row_id`` with a later ``reported_at``, and some months
are malformed. The current sales table keeps the latest record per sale and
quarantines sales whose latest record is malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.sources.tables import SCHEMAS, read_table, table_path

# A well-formed sale month: four digits, a hyphen, a month from 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"

SALE_COLUMNS = [f.name for f in SCHEMAS["flat_sales"].fields]
CURRENT_SALE_COLUMNS = SALE_COLUMNS + ["sale_year", "sale_month"]


def valid_month(c: Column) -> Column:
    return F.coalesce(c.rlike(MONTH_PATTERN), F.lit(False))


def latest_records(flat_sales: DataFrame) -> DataFrame:
    """The record with the greatest ``reported_at`` per ``row_id``.

    A hash aggregate of ``max(struct(reported_at, ...))`` combines map-side
    before the shuffle on ``row_id`` (no sort, no window). Records equal in
    ``(row_id, reported_at)`` are identical, so ties are harmless.
    """
    known = [c for c in SALE_COLUMNS if c in flat_sales.columns]
    others = [c for c in known if c not in ("row_id", "reported_at")]
    latest = flat_sales.groupBy("row_id").agg(F.max(F.struct("reported_at", *others)).alias("r"))
    return latest.select("row_id", *[F.col(f"r.{c}").alias(c) for c in others], F.col("r.reported_at").alias("reported_at")) \
        .select(*known)


def with_sale_period(df: DataFrame) -> DataFrame:
    """Add ``sale_year`` and ``sale_month`` from a well-formed ``month``."""
    return df.withColumns({
        "sale_year": F.substring("month", 1, 4).cast("int"),
        "sale_month": F.substring("month", 6, 2).cast("int"),
    })


def current_sales(flat_sales: DataFrame) -> DataFrame:
    """Latest valid record per sale, with integer sale year and month."""
    latest = latest_records(flat_sales)
    return with_sale_period(latest.filter(valid_month(F.col("month"))))


def quarantined_sales(flat_sales: DataFrame) -> DataFrame:
    """Sales whose latest record has a malformed month: ``row_id, month, reason``."""
    latest = latest_records(flat_sales)
    return latest.filter(~valid_month(F.col("month"))).select(
        "row_id", "month", "reported_at",
        F.when(F.col("month").isNull() | (F.trim("month") == ""), F.lit("empty month"))
        .otherwise(F.lit("malformed month")).alias("reason"),
    )


def load_current_sales(spark: SparkSession, data_dir: str, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Current sales with the delivered ``columns``, besides row_id, month and reported_at; only these are shuffled."""
    needed = {"row_id", "month", "reported_at", *columns}
    return current_sales(read_table(spark, data_dir, "flat_sales").select(*[c for c in SALE_COLUMNS if c in needed]))


def write_current_sales(current: DataFrame, path: str) -> None:
    """Write the current sales table partitioned by ``sale_year``.

    Each task sorts its rows by year and writes one file per year it holds, so
    a large year never lands in a single task. Dynamic partition overwrite
    makes a rerun (after a stop, say) replace exactly the years it rewrites:
    the same input gives the same table, never doubled rows.
    """
    current.sortWithinPartitions("sale_year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("sale_year").parquet(path)


def ingest_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales table: latest version of each sale, malformed months left out.

    The table (partitioned by sale year, quarantine included) is written below
    the work folder, keyed by the input files, and read back; a rerun after a
    stop rewrites the same folders, so no sale is lost or doubled.
    """
    from hedonic.session import work_path
    from hedonic.sources.stage_cache import files_signature, stage_key

    key = stage_key(files_signature(spark, [table_path(data_dir, "flat_sales")]), {"stage": "current_sales"})
    return ingest_flat_sales_to(spark, data_dir, work_path(spark, "ingest", key))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales left out of the current table because their newest record has a malformed month."""
    return quarantined_sales(read_table(spark, data_dir, "flat_sales"))


def latest_with_period(flat_sales: DataFrame) -> DataFrame:
    """Latest record per sale with ``sale_year``/``sale_month``; both are null when the month is malformed."""
    latest = latest_records(flat_sales)
    ok = valid_month(F.col("month"))
    return with_sale_period(latest).withColumns({
        "sale_year": F.when(ok, F.col("sale_year")),
        "sale_month": F.when(ok, F.col("sale_month")),
    }).select(*CURRENT_SALE_COLUMNS)


def ingest_flat_sales_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the ingest below ``out_dir`` and return the current table.

    One aggregation of the log feeds both outputs: the latest record of every
    sale is written once, partitioned by sale year, and sales whose latest
    month is malformed fall in the null-year partition, which is the
    quarantine (see :func:`read_quarantine`). The log is shuffled once.
    """
    write_current_sales(latest_with_period(read_table(spark, data_dir, "flat_sales")), f"{out_dir}/latest")
    return read_current(spark, out_dir)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table of an ingest: every year partition but the null one (pruned at the scan)."""
    return spark.read.parquet(f"{out_dir}/latest").where(F.col("sale_year").isNotNull()).select(*CURRENT_SALE_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine of an ingest: ``row_id, month, reported_at, reason``."""
    q = spark.read.parquet(f"{out_dir}/latest").where(F.col("sale_year").isNull())
    return q.select(
        "row_id", "month", "reported_at",
        F.when(F.col("month").isNull() | (F.trim("month") == ""), F.lit("empty month"))
        .otherwise(F.lit("malformed month")).alias("reason"),
    )
