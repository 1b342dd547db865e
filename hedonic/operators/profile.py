"""Profiles and summaries of sales: frequencies, trends, quantiles, bins, correlations.

Exact quantiles are found by counting, in bounded memory per task (``quantiles``);
the approximate variants use ``percentile_approx`` with a stated rank error.
Global scalars (totals, ranges, fences) are scalar subqueries evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.text import clean_flat_type, clean_town, storey_band
from hedonic.operators.base import base_features, priced_base
from hedonic.operators.quantiles import exact_quantiles
from hedonic.session import broadcast_if_small, reliable_checkpoint
from hedonic.sources.ingest import CURRENT_SALE_COLUMNS, load_current_sales
from hedonic.sources.tables import read_table

# Flat types kept for training after the outlier filter.
COMMON_FLAT_TYPES = ["2 room", "3 room", "4 room", "5 room", "executive"]
IQR_FENCE = 1.5
# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 1000


def sales_with_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base features plus the delivered columns they do not carry (one row per current sale)."""
    current = load_current_sales(spark, data_dir)
    base = base_features(current)
    extra = current.select("row_id", "flat_model", "latitude", "longitude", "street_name", "subzone", "planning_area",
                           "region", "sale_year")
    return base.join(extra, "row_id")


# ---------------------------------------------------------------- frequencies and trends

def value_frequencies(df: DataFrame, columns: list[str], top_k: int = 10) -> DataFrame:
    """Count and percent of each value per column (null is a value), top ``top_k`` per column."""
    total = df.agg(F.count(F.lit(1))).scalar()
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("kv")
    ).select("kv.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= top_k).select(
        "column_name", "value", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def period_trend(base: DataFrame) -> DataFrame:
    """Sales, priced sales and mean price per sale quarter (``YYYY_Qn``)."""
    return base.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count("resale_price").alias("n_priced"), F.avg("resale_price").alias("mean_price"),
    ).select(F.concat_ws("_Q", F.col("year").cast("string"), F.col("quarter").cast("string")).alias("period"),
             "n_sales", "n_priced", "mean_price")


# ---------------------------------------------------------------- quantiles

def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier count per group."""
    qs = F.col("quantiles")
    q = exact_quantiles(df, [group], value, [0.25, 0.5, 0.75]).select(
        group, "n", qs[0].alias("q1"), qs[1].alias("median"), qs[2].alias("q3"))
    lo = F.col("q1") - IQR_FENCE * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + IQR_FENCE * (F.col("q3") - F.col("q1"))
    joined = df.select(group, value).join(broadcast_if_small(reliable_checkpoint(q)), group)
    v = F.col(value)
    return joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"),
    )


def approx_quartiles(df: DataFrame, group: str, value: str, probs=(0.25, 0.5, 0.75), names=("q1", "median", "q3"),
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles per group (actual values, rank error at most n / accuracy); exact n."""
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx(value, list(probs), accuracy).alias("qs"))
    return agg.select(group, "n", *[F.col("qs")[i].alias(nm) for i, nm in enumerate(names)])


def approx_iqr_fences(df: DataFrame, group: str, value: str) -> DataFrame:
    q = approx_quartiles(df, group, value, (0.25, 0.75), ("q1", "q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(group, "n", "q1", "q3", (F.col("q1") - IQR_FENCE * iqr).alias("lower"),
                    (F.col("q3") + IQR_FENCE * iqr).alias("upper"))


def iqr_outlier_filter(priced: DataFrame, column: str = "floor_area_sqm", flat_types=COMMON_FLAT_TYPES) -> DataFrame:
    """Drop rows strictly outside the interquartile fences of ``column`` (nulls stay); keep common flat types."""
    qs = exact_quantiles(priced, [], column, [0.25, 0.75]).select("quantiles").scalar()
    q1, q3 = qs[0], qs[1]
    lo = q1 - IQR_FENCE * (q3 - q1)
    hi = q3 + IQR_FENCE * (q3 - q1)
    v = F.col(column)
    outside = F.coalesce((v < lo) | (v > hi), F.lit(False))
    return priced.where(~outside & F.col("flat_type").isin(*flat_types))


# ---------------------------------------------------------------- bins and correlations

def binned_stats(df: DataFrame, x: str, y: str, nbins: int = 10) -> DataFrame:
    """Equal-width bins of ``x``: centre, count, mean and population deviation of ``y``."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    lo = rows.agg(F.min(x)).scalar()
    hi = rows.agg(F.max(x)).scalar()
    width = (hi - lo) / F.lit(float(nbins))
    raw = F.floor((F.col(x) - lo) / width) + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(nbins))).cast("int")
    centre = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 0.5) * width)
    return rows.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_price"), F.stddev_pop(y).alias("sd_price"),
    ).select("bin", centre.alias("centre"), "n", "mean_price", "sd_price")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows (null for n < 2 or a constant column)."""
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            key = f"{i}_{columns.index(b)}"
            aggs += [F.regr_count(F.col(b), F.col(a)).alias(f"n_{key}"), F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{key}"),
                     F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{key}"), F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{key}")]
            pairs.append((a, b, key))
    one = df.agg(*aggs)
    structs = []
    for a, b, key in pairs:
        n = F.col(f"n_{key}")
        denom = F.sqrt(F.col(f"sxx_{key}") * F.col(f"syy_{key}"))
        r = F.when((n >= 2) & (denom > 0), F.lit(1.0) if a == b else F.col(f"sxy_{key}") / denom)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("long").alias("n"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), n.cast("long").alias("n"), r.alias("r")))
    return one.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


# ---------------------------------------------------------------- column profile and envelope

def column_profile(df: DataFrame) -> DataFrame:
    """Missing count, distinct count and kind of every column (one unpivot, partial aggregation)."""
    kinds = {}
    items = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            missing = c.isNull() | c.rlike(r"^\s*$")
            kinds[f.name] = "string"
        else:
            missing = c.isNull()
            kinds[f.name] = "numeric" if isinstance(f.dataType, T.NumericType) else (
                "date" if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)) else "other")
        items.append(F.struct(F.lit(f.name).alias("column_name"), F.when(~missing, c.cast("string")).alias("v")))
    long = df.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    prof = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("cnt")).otherwise(0)).alias("n_missing"),
        F.count("v").alias("n_distinct"),
        F.bool_and(F.when(F.col("v").isNotNull(), F.col("v").rlike(r"^[0-9]{4}-[0-9]{2}$"))).alias("ym"),
    )
    kind_map = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])
    base_kind = F.try_element_at(kind_map, F.col("column_name"))
    kind = (F.when(F.col("n_distinct") == 2, F.lit("binary"))
            .when(base_kind == "numeric", F.lit("numeric"))
            .when(base_kind == "date", F.lit("date"))
            .when((base_kind == "string") & F.coalesce(F.col("ym"), F.lit(True)), F.lit("year-month"))
            .otherwise(F.lit("text")))
    return prof.select("column_name", F.col("n_missing").cast("long"), F.col("n_distinct").cast("long"), kind.alias("kind"))


def domain_summary(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Min, mean, max of numeric columns and sorted distinct levels of categorical ones."""
    aggs = []
    for c in numeric:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"), F.avg(c).alias(f"mean_{c}"), F.max(c).cast("double").alias(f"max_{c}")]
    for c in categorical:
        aggs.append(F.sort_array(F.collect_set(c)).alias(f"lv_{c}"))
    one = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min"), F.col(f"mean_{c}").alias("mean"),
                     F.col(f"max_{c}").alias("max"), F.lit(None).cast("array<string>").alias("levels")) for c in numeric]
    rows += [F.struct(F.lit(c).alias("column_name"), null_d.alias("min"), null_d.alias("mean"), null_d.alias("max"),
                      F.col(f"lv_{c}").alias("levels")) for c in categorical]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def extreme_rows(df: DataFrame, group: str, value: str, extra: list[str]) -> DataFrame:
    """All rows tied at the group's minimum ``value``."""
    mins = df.groupBy(group).agg(F.min(value).alias("__min"))
    return df.join(broadcast_if_small(reliable_checkpoint(mins)), group).where(F.col(value) == F.col("__min")).select("row_id", group, value, *extra)


def seeded_uniform(seed: int, purpose: str, key: Column) -> Column:
    """A reproducible uniform [0, 1) value per key: the same whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), key)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def seeded_sample(df: DataFrame, fraction: float = 0.01, n_fixed: int = 5000, seed: int = 1234) -> DataFrame:
    """Bernoulli flag with probability ``fraction`` and an exact-size uniform sample of ``n_fixed`` rows.

    The fixed sample is the ``n_fixed`` smallest seeded hashes: a per-partition
    top-k merged into one bounded list, then joined back as a broadcast semi-set.
    """
    u = seeded_uniform(seed, "fraction", F.col("row_id"))
    ranked = df.select("row_id", seeded_uniform(seed, "fixed", F.col("row_id")).alias("u"))
    chosen = ranked.orderBy("u", "row_id").limit(n_fixed).select("row_id", F.lit(True).alias("in_fixed"))
    return df.select("row_id", (u < fraction).alias("in_fraction")).join(F.broadcast(chosen), "row_id", "left").select(
        "row_id", "in_fraction", F.coalesce("in_fixed", F.lit(False)).alias("in_fixed"))


def missing_levels(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """Levels seen only in training ('train_only') or only in scoring rows ('score_only')."""
    def long(df, side):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])).alias("kv")
        ).select("kv.*").where(F.col("level").isNotNull()).select("column_name", "level", F.lit(side).alias("side"))
    both = long(train, "train").unionByName(long(score, "score"))
    seen = both.groupBy("column_name", "level").agg(
        F.max(F.col("side") == "train").alias("in_train"), F.max(F.col("side") == "score").alias("in_score"))
    return seen.where(F.col("in_train") != F.col("in_score")).select(
        "column_name", "level", F.when(F.col("in_train"), F.lit("train_only")).otherwise(F.lit("score_only")).alias("direction"))


# ---------------------------------------------------------------- jobs

def value_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten values per categorical column with shares over all current sales."""
    return value_frequencies(sales_with_base(spark, data_dir), ["town", "flat_type", "storey_band", "flat_model"])


def period_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and mean price per quarter."""
    return period_trend(base_features(load_current_sales(spark, data_dir)))


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles, whiskers and outliers per flat type."""
    return box_stats(priced_base(spark, data_dir), "flat_type", "resale_price")


def approx_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per town."""
    return approx_quartiles(priced_base(spark, data_dir), "town", "resale_price")


def approx_iqr_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate floor-area quartiles and fences per flat type."""
    rows = priced_base(spark, data_dir).where(F.col("floor_area_sqm").isNotNull())
    return approx_iqr_fences(rows, "flat_type", "floor_area_sqm")


def iqr_outlier_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sales after the floor-area fences and the flat-type filter."""
    return iqr_outlier_filter(priced_base(spark, data_dir)).select("row_id", "flat_type", "floor_area_sqm")


def binned_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price by ten equal-width floor-area bins."""
    return binned_stats(base_features(load_current_sales(spark, data_dir)), "floor_area_sqm", "resale_price")


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the main numeric columns."""
    cols = ["floor_area_sqm", "flat_age", "latitude", "longitude", "resale_price", "price_per_sqm"]
    return correlation_matrix(sales_with_base(spark, data_dir), cols)


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct counts and kind of every delivered column."""
    return column_profile(read_table(spark, data_dir, "flat_sales"))


def domain_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of the priced sales."""
    return domain_summary(priced_base(spark, data_dir), ["floor_area_sqm", "flat_age", "year", "resale_price"],
                          ["town", "flat_type", "storey_band"])


def extreme_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales tied at the lowest price of their flat type."""
    return extreme_rows(priced_base(spark, data_dir), "flat_type", "resale_price", ["town"])


def head_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty current sales with the smallest row ids."""
    return load_current_sales(spark, data_dir).orderBy("row_id").limit(50).select(*CURRENT_SALE_COLUMNS)


def seeded_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-percent and exact-5,000 reproducible samples of current sales."""
    return seeded_sample(load_current_sales(spark, data_dir))


def request_levels(requests: DataFrame) -> DataFrame:
    return requests.select("row_id", clean_town("town").alias("town"), clean_flat_type("flat_type").alias("flat_type"),
                           storey_band("storey_range").alias("storey_band"), "flat_model")


def missing_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels in training but not in requests, and the reverse."""
    cols = ["town", "flat_type", "storey_band", "flat_model"]
    train = sales_with_base(spark, data_dir).where(F.col("resale_price").isNotNull())
    score = request_levels(read_table(spark, data_dir, "valuation_requests"))
    return missing_levels(train, score, cols)
