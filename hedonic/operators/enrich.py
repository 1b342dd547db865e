"""Side-input enrichment: economic series, market statistics, demographics.

Side inputs (workbook cells, population) are fixed-size tables. They are
reduced to small dimension tables first (aggregate before join) and then
left-joined to sales on explicit keys; the planner broadcasts them from their
measured size, so the sale side is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.text import clean_flat_type, clean_town, null_sentinels, parse_number
from hedonic.operators.base import base_features, priced_base
from hedonic.operators.quantiles import exact_quantiles
from hedonic.session import broadcast_if_small
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.tables import SCHEMAS, read_table

SERIES_SHEETS = ("annual", "quarterly", "monthly")
PERIOD_COLUMN = "Variables"
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Age groups per cohort (every group must belong to one).
COHORTS = {
    "kids": ["0-4", "5-9", "10-14"],
    "youth": ["15-19", "20-24"],
    "youngads": ["25-29", "30-34", "35-39"],
    "middle": ["40-44", "45-49", "50-54"],
    "older": ["55-59", "60-64"],
    "elderly": ["65-69", "70-74", "75-79", "80-84", "85+"],
}
N_AGE_GROUPS = sum(len(v) for v in COHORTS.values())

# Manual population overrides by subzone.
POPULATION_OVERRIDES = {"city hall": 490}

SUPPLY_COLUMNS = {
    "hdb_completed": ("HDB", "Completed"),
    "hdb_under_construction": ("HDB", "Under Construction"),
    "dbss_completed": ("DBSS", "Completed"),
    "dbss_under_construction": ("DBSS", "Under Construction"),
}

MARKET_COLUMNS = ["median_resale_price", "resale_applications", "resale_transactions", *SUPPLY_COLUMNS]


# ---------------------------------------------------------------- workbook sheets

def sheet_records(cells: DataFrame, sheet: str, columns: list[str]) -> DataFrame:
    """One row per data row of a sheet with the named header columns (cell text)."""
    part = cells.where(F.col("sheet") == sheet).dropDuplicates(["workbook", "sheet", "row_no", "col_name"])
    return part.groupBy("workbook", "row_no").agg(
        *[F.max(F.when(F.col("col_name") == c, F.col("cell"))).alias(c) for c in columns])


def workbook_series(cells: DataFrame) -> DataFrame:
    """Typed long series ``grain, year, quarter, month, indicator, value`` from sheet cells."""
    part = cells.where(F.col("sheet").isin(*SERIES_SHEETS)).dropDuplicates(["workbook", "sheet", "row_no", "col_name"])
    p = F.trim(F.col("cell"))
    month_map = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m), F.lit(i + 1))])
    year = (F.when((F.col("sheet") == "annual") & p.rlike(r"^[0-9]{4}$"), p)
            .when((F.col("sheet") == "quarterly") & p.rlike(r"^[0-9]{4} [1-4]Q$"), F.substring(p, 1, 4))
            .when((F.col("sheet") == "monthly") & p.rlike(r"^[0-9]{4} [A-Za-z]{3}$")
                  & F.try_element_at(month_map, F.substring(p, 6, 3)).isNotNull(), F.substring(p, 1, 4)))
    periods = part.where(F.col("col_name") == PERIOD_COLUMN).select(
        "workbook", "sheet", "row_no",
        year.cast("int").alias("year"),
        F.when(F.col("sheet") == "quarterly", F.substring(p, 6, 1).cast("int")).alias("quarter"),
        F.when(F.col("sheet") == "monthly", F.try_element_at(month_map, F.substring(p, 6, 3))).cast("int").alias("month"),
    ).where(F.col("year").isNotNull())
    values = part.where(F.col("col_name") != PERIOD_COLUMN)
    return values.join(periods, ["workbook", "sheet", "row_no"]).select(
        F.col("sheet").alias("grain"), "year", "quarter", "month",
        F.col("col_name").alias("indicator"), parse_number("cell").alias("value"))


def write_series(series: DataFrame, path: str) -> None:
    """One series table per grain (a folder per grain value)."""
    series.write.mode("overwrite").partitionBy("grain").parquet(path)


def period_enrich(sales_base: DataFrame, series: DataFrame) -> DataFrame:
    """One row per sale and (grain, indicator): the value of the sale's exact period, else null.

    ``sales_base`` holds ``row_id, year, quarter, month_num``.
    """
    pairs = broadcast_if_small(series.select("grain", "indicator").distinct())
    rows = sales_base.select("row_id", "year", "quarter", "month_num").crossJoin(pairs).select(
        "row_id", "year", "grain", "indicator",
        F.when(F.col("grain") == "quarterly", F.col("quarter")).otherwise(F.lit(0)).alias("pq"),
        F.when(F.col("grain") == "monthly", F.col("month_num")).otherwise(F.lit(0)).alias("pm"),
    )
    dim = series.select("grain", "indicator", "year",
                        F.coalesce("quarter", F.lit(0)).alias("pq"), F.coalesce("month", F.lit(0)).alias("pm"), "value")
    dim = unique_dimension(dim, ["grain", "indicator", "year", "pq", "pm"], ["value"], "economic series")
    return rows.join(dim, ["grain", "indicator", "year", "pq", "pm"], "left").select("row_id", "grain", "indicator", "value")


def unique_dimension(dim: DataFrame, keys: list[str], values: list[str], what: str) -> DataFrame:
    """Collapse a dimension to one row per key and fail the job if any key repeats.

    The check runs inside the plan (``raise_error``), so no extra job is needed.
    """
    agg = dim.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *[F.first(v).alias(v) for v in values])
    err = F.raise_error(F.concat(F.lit(f"duplicate key in {what}: "), F.to_json(F.struct(*keys))))
    return agg.select(*keys, *[F.when(F.col("__n") > 1, err).otherwise(F.col(v)).alias(v) for v in values])


# ---------------------------------------------------------------- market sheets

def _year_quarter(c: Column) -> tuple[Column, Column]:
    t = F.trim(c)
    ok = t.rlike(r"^[0-9]{4}-Q[1-4]$")
    return F.when(ok, F.substring(t, 1, 4).cast("int")), F.when(ok, F.substring(t, 7, 1).cast("int"))


def supply_pivot(cells: DataFrame) -> DataFrame:
    """Units per (year, town), one column per scheme and completion status."""
    rec = sheet_records(cells, "completion-status", ["financial_year", "town_or_estate", "hdb_or_dbss", "status", "no_of_units"])
    rec = rec.select(
        F.trim(null_sentinels("financial_year")).try_cast("int").alias("year"),
        clean_town(null_sentinels("town_or_estate")).alias("town"),
        F.col("hdb_or_dbss"), F.col("status"), parse_number("no_of_units").alias("units"))
    return rec.groupBy("year", "town").agg(*[
        F.sum(F.when((F.col("hdb_or_dbss") == s) & (F.col("status") == st), F.col("units"))).alias(name)
        for name, (s, st) in SUPPLY_COLUMNS.items()
    ]).select("year", "town", *SUPPLY_COLUMNS)


def market_dimensions(cells: DataFrame) -> dict[str, DataFrame]:
    med = sheet_records(cells, "median-resale-prices", ["quarter", "town", "flat_type", "price"])
    y, q = _year_quarter(F.col("quarter"))
    med = med.select(y.alias("year"), q.alias("quarter"), clean_town(null_sentinels("town")).alias("town"),
                     clean_flat_type(null_sentinels("flat_type")).alias("flat_type"),
                     parse_number("price").alias("median_resale_price"))
    app = sheet_records(cells, "resale-applications", ["quarter", "flat_type", "no_of_resale_applications"])
    y, q = _year_quarter(F.col("quarter"))
    app = app.select(y.alias("year"), q.alias("quarter"), clean_flat_type(null_sentinels("flat_type")).alias("flat_type"),
                     parse_number("no_of_resale_applications").alias("resale_applications"))
    trn = sheet_records(cells, "resale-transactions", ["financial_year", "flat_type", "resale_transactions"])
    trn = trn.select(F.trim(null_sentinels("financial_year")).try_cast("int").alias("year"),
                     clean_flat_type(null_sentinels("flat_type")).alias("flat_type"),
                     parse_number("resale_transactions").alias("resale_transactions"))

    def keyed(df, keys, vals, what):
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        return unique_dimension(df.where(complete), keys, vals, what)

    return {
        "median": keyed(med, ["year", "quarter", "town", "flat_type"], ["median_resale_price"], "median-resale-prices"),
        "applications": keyed(app, ["year", "quarter", "flat_type"], ["resale_applications"], "resale-applications"),
        "transactions": keyed(trn, ["year", "flat_type"], ["resale_transactions"], "resale-transactions"),
        "supply": supply_pivot(cells),
    }


def published_price_check(priced: DataFrame, cells: DataFrame) -> DataFrame:
    """Published median prices beside those of the delivered sales, which fill gaps of the published series.

    ``priced`` holds ``year, quarter, town, flat_type, resale_price``. One row per key of
    either side; a published key that repeats is an error.
    """
    keys = ["year", "quarter", "town", "flat_type"]
    published = market_dimensions(cells)["median"].withColumnRenamed("median_resale_price", "published")
    own = exact_quantiles(priced, keys, "resale_price", [0.5]).select(*keys, F.col("n").alias("n_sales"), F.col("quantiles")[0].alias("own_median"))
    both = published.join(own, keys, "full")
    ratio = F.when(F.col("published") != 0, F.col("own_median") / F.col("published"))
    return both.select(*keys, "published", F.coalesce("n_sales", F.lit(0)).alias("n_sales"), "own_median", ratio.alias("ratio"),
                       F.coalesce("published", "own_median").alias("filled"))


def market_enrich(sales_base: DataFrame, cells: DataFrame) -> DataFrame:
    """Seven market statistics per sale; ``sales_base`` holds ``row_id, year, quarter, town, flat_type``."""
    d = market_dimensions(cells)
    df = sales_base.select("row_id", "year", "quarter", "town", "flat_type")
    df = df.join(d["median"], ["year", "quarter", "town", "flat_type"], "left")
    df = df.join(d["applications"], ["year", "quarter", "flat_type"], "left")
    df = df.join(d["transactions"], ["year", "flat_type"], "left")
    df = df.join(d["supply"], ["year", "town"], "left")
    return df.select("row_id", *MARKET_COLUMNS)


# ---------------------------------------------------------------- demographics

def cohort_of(age_group: Column) -> Column:
    mapping = F.create_map(*[x for c, groups in COHORTS.items() for g in groups for x in (F.lit(g), F.lit(c))])
    cohort = F.try_element_at(mapping, age_group)
    return F.when(cohort.isNull(), F.raise_error(F.concat(F.lit("unknown age group: "), F.coalesce(age_group, F.lit("NULL"))))) \
        .otherwise(cohort)


def cohort_pivot(population: DataFrame) -> DataFrame:
    """Residents per subzone in six cohorts; exact repeated rows count once."""
    pop = population.distinct().withColumn("cohort", cohort_of(F.col("age_group")))
    return pop.groupBy("subzone").agg(
        *[F.sum(F.when(F.col("cohort") == c, F.col("count"))).alias(c) for c in COHORTS])


def demographic_enrich(sales: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Six cohort counts of the sale's subzone; anything missing is 0."""
    df = sales.select("row_id", "subzone").join(cohorts, "subzone", "left")
    return df.select("row_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COHORTS])


def area_total_lookup(sales: DataFrame, population: DataFrame, overrides: dict = POPULATION_OVERRIDES) -> DataFrame:
    """Total population of the sale's subzone, with manual overrides; other misses stay null."""
    totals = population.distinct().groupBy("subzone").agg(F.sum("count").alias("population_total"))
    df = sales.select("row_id", "subzone").join(totals, "subzone", "left")
    value = F.col("population_total")
    for zone, total in overrides.items():
        value = F.when(F.col("subzone") == zone, F.lit(total)).otherwise(value)
    return df.select("row_id", "subzone", value.cast("long").alias("population_total"))


def coverage_audit(sales: DataFrame, population: DataFrame) -> DataFrame:
    """Sale subzones with fewer than all age groups in population, and how many sales they hold."""
    per_zone = sales.where(F.col("subzone").isNotNull()).groupBy("subzone").agg(F.count(F.lit(1)).alias("n_sales"))
    groups = population.groupBy("subzone").agg(F.count_distinct("age_group").alias("present_groups"))
    df = per_zone.join(groups, "subzone", "left").select(
        "subzone", "n_sales", F.coalesce("present_groups", F.lit(0)).cast("int").alias("present_groups"))
    return df.where(F.col("present_groups") < N_AGE_GROUPS)


def duplicate_keys(flat_sales: DataFrame, population: DataFrame) -> DataFrame:
    """Keys held by more than one row, with row and distinct-version counts.

    Whole rows are grouped first (versions), then versions per key: two
    partial aggregations, no distinct expansion.
    """
    def dups(df, table, key_text):
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(key_text.alias("key_text")).agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        return per_key.where(F.col("n_rows") > 1).select(
            F.lit(table).alias("table_name"), "key_text", "n_rows", "n_versions")

    sales_cols = [f.name for f in SCHEMAS["flat_sales"].fields]
    return dups(flat_sales.select(*sales_cols), "flat_sales", F.col("row_id").cast("string")).unionByName(
        dups(population, "population", F.concat_ws("|", "subzone", "age_group")))


# ---------------------------------------------------------------- jobs

def ingest_workbook_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic indicator values by grain and period, written as one table per grain and read back."""
    from hedonic.session import work_path
    from hedonic.sources.stage_cache import files_signature, stage_key
    from hedonic.sources.tables import table_path

    key = stage_key(files_signature(spark, [table_path(data_dir, "workbook_cells")]), {"stage": "series"})
    path = work_path(spark, "series", key)
    write_series(workbook_series(read_table(spark, data_dir, "workbook_cells")), path)
    return spark.read.parquet(path).select("grain", "year", "quarter", "month", "indicator", "value")


def period_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic indicator values of each sale's year, quarter and month."""
    base = base_features(load_current_sales(spark, data_dir))
    return period_enrich(base, workbook_series(read_table(spark, data_dir, "workbook_cells")))


def market_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven market statistics per sale."""
    base = base_features(load_current_sales(spark, data_dir))
    return market_enrich(base, read_table(spark, data_dir, "workbook_cells"))


def supply_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing units per year and town by scheme and status."""
    return supply_pivot(read_table(spark, data_dir, "workbook_cells"))


def cohort_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per subzone in six age cohorts."""
    return cohort_pivot(read_table(spark, data_dir, "population"))


def demographic_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort counts of each sale's subzone."""
    return demographic_enrich(load_current_sales(spark, data_dir), cohort_pivot(read_table(spark, data_dir, "population")))


def area_total_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population of each sale's subzone."""
    return area_total_lookup(load_current_sales(spark, data_dir), read_table(spark, data_dir, "population"))


def coverage_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale subzones with missing or partial demographics."""
    return coverage_audit(load_current_sales(spark, data_dir), read_table(spark, data_dir, "population"))


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in sales and population."""
    return duplicate_keys(read_table(spark, data_dir, "flat_sales"), read_table(spark, data_dir, "population"))


def published_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published median prices checked against the delivered sales."""
    return published_price_check(priced_base(spark, data_dir), read_table(spark, data_dir, "workbook_cells"))
