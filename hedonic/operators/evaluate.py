"""Evaluation of earlier model runs: errors, alignment, ablations, routing and blends.

Predictions are keyed by ``row_id``; every comparison is a keyed join or a
single ``groupBy(row_id)`` with conditional aggregates, never positional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.text import clean_flat_type
from hedonic.operators.base import base_features
from hedonic.operators.quantiles import exact_quantiles
from hedonic.session import broadcast_if_small, reliable_checkpoint
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.tables import read_table

RUNS = ["baseline", "market", "trimmed", "market_trimmed"]
SCORED_SPLITS = ["validation", "holdout"]

# Market specialist's segment: sale years, inclusive.
MARKET_YEARS = (2008, 2019)

# Gross-miss thresholds on a prediction's relative error and ratio - 1.
GROSS_REL_ERROR = 0.5
GROSS_RATIO_HIGH = 1.5
GROSS_RATIO_LOW = -0.35


def scored(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("split").isin(*SCORED_SPLITS))


def attach_actuals(predictions: DataFrame, sales: DataFrame) -> DataFrame:
    """Predictions of priced current sales with the actual price (inner join by ``row_id``)."""
    actual = sales.where(F.col("resale_price").isNotNull()).select("row_id", F.col("resale_price").alias("actual"))
    return scored(predictions).join(actual, "row_id").select("run_name", "row_id", "split", "fold", "prediction", "actual")


def rmse(err: Column) -> Column:
    return F.sqrt(F.avg(err * err))


def rmse_report(paired: DataFrame) -> DataFrame:
    """RMSE per run and validation fold, pooled over validation rows, and on the holdout.

    One pass with grouping sets: (run, split, fold) and (run, split).
    """
    err = F.col("prediction") - F.col("actual")
    agg = paired.groupingSets([["run_name", "split", "fold"], ["run_name", "split"]], "run_name", "split", "fold").agg(
        F.count(F.lit(1)).alias("n"), rmse(err).alias("rmse"), F.grouping_id().alias("gid"))
    keep = ((F.col("gid") == 0) & (F.col("split") == "validation") & F.col("fold").isNotNull()) | (F.col("gid") == 1)
    return agg.where(keep).select("run_name", "split", "fold", "n", "rmse")


def row_errors(paired: DataFrame, run: str = "baseline") -> DataFrame:
    """Per-row errors of one run, flagging gross misses."""
    p, a = F.col("prediction"), F.col("actual")
    rel = F.when(a != 0, F.abs(p - a) / a)
    ratio = F.when(a != 0, p / a - 1)
    gross = F.coalesce((rel > GROSS_REL_ERROR) | (ratio > GROSS_RATIO_HIGH) | (ratio < GROSS_RATIO_LOW), F.lit(False))
    return paired.where(F.col("run_name") == run).select(
        "row_id", "split", "prediction", "actual", (p - a).alias("signed_error"), F.abs(p - a).alias("abs_error"),
        rel.alias("rel_error"), ratio.alias("ratio"), gross.alias("gross"))


def segment_errors(errors: DataFrame, segments: DataFrame, dimensions: list[str]) -> DataFrame:
    """Where one run's predictions fail: errors per split and level of every dimension.

    ``errors`` are rows of :func:`row_errors`; ``segments`` holds ``row_id`` and the
    ``dimensions``. ``error_share`` is a level's part of its split's squared error.
    """
    level = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dimensions]))
    long = errors.join(segments.select("row_id", *dimensions), "row_id").select(
        "split", "signed_error", "rel_error", "gross", level.alias("at")).select("*", "at.*")
    err = F.col("signed_error")
    levels = long.groupBy("split", "dimension", "level").agg(
        F.count(F.lit(1)).alias("n"), rmse(err).alias("rmse"), F.avg(err).alias("bias"), F.avg("rel_error").alias("mean_rel_error"),
        F.count_if("gross").alias("n_gross"), F.sum(err * err).alias("squares"))
    whole = F.sum("squares").over(Window.partitionBy("split", "dimension"))
    return levels.withColumn("error_share", F.try_divide("squares", whole)).drop("squares")


def valuation_ranges(requests: DataFrame, predictions: DataFrame, paired: DataFrame, flat_types: DataFrame,
                     run: str = "baseline", tails: tuple[float, float] = (0.05, 0.95)) -> DataFrame:
    """Each request's prediction with the range that earlier errors of its flat type suggest.

    ``paired`` are rows of :func:`attach_actuals`; ``flat_types`` gives the normalised type of
    every sale. A type without evidence uses that of all types.
    """
    evidence = paired.where((F.col("run_name") == run) & (F.col("split") == "holdout") & (F.col("prediction") > 0))
    ratios = evidence.join(flat_types.select("row_id", "flat_type"), "row_id").select("flat_type", (F.col("actual") / F.col("prediction")).alias("ratio"))
    ratios = reliable_checkpoint(ratios)
    own = exact_quantiles(ratios, ["flat_type"], "ratio", tails).withColumnsRenamed({"n": "own_n", "quantiles": "own"})
    every = exact_quantiles(ratios, [], "ratio", tails)
    mean = predictions.where((F.col("run_name") == run) & (F.col("split") == "score")).groupBy("row_id").agg(F.avg("prediction").alias("Predicted"))
    asked = requests.select("row_id", clean_flat_type("flat_type").alias("flat_type")).join(mean, "row_id", "left")
    used = asked.join(broadcast_if_small(own), "flat_type", "left").join(F.broadcast(every), how="left")
    ratio = F.coalesce("own", "quantiles")
    return used.select(F.col("row_id").alias("Id"), "Predicted", (F.col("Predicted") * ratio[0]).alias("low"),
                       (F.col("Predicted") * ratio[1]).alias("high"), F.coalesce("own_n", "n", F.lit(0)).alias("n_evidence"))


def align_predictions(predictions: DataFrame, runs=RUNS) -> DataFrame:
    """One row per predicted ``row_id`` with a column per run (a full outer alignment in one aggregate)."""
    df = scored(predictions)
    per_run = {r: F.max(F.when(F.col("run_name") == r, F.col("prediction"))).alias(r) for r in runs}
    splits = [F.max(F.when(F.col("run_name") == r, F.col("split"))).alias(f"__split_{r}") for r in runs]
    wide = df.groupBy("row_id").agg(*per_run.values(), *splits)
    return wide.select("row_id", F.coalesce(*[F.col(f"__split_{r}") for r in runs]).alias("split"), *runs)


def union_predictions(predictions: DataFrame, run: str = "baseline") -> DataFrame:
    """A run's out-of-fold and holdout predictions stacked and ordered by ``row_id``."""
    df = scored(predictions).where(F.col("run_name") == run)
    val = df.where(F.col("split") == "validation").select("row_id", "split", "fold", "prediction")
    hold = df.where(F.col("split") == "holdout").select("row_id", "split", "fold", "prediction")
    return val.unionByName(hold).orderBy("row_id", "split", "fold")


def intersect_segments(predictions: DataFrame, a: str = "market", b: str = "trimmed") -> DataFrame:
    """Row ids predicted by both runs."""
    df = scored(predictions)
    ids_a = df.where(F.col("run_name") == a).select("row_id")
    ids_b = df.where(F.col("run_name") == b).select("row_id")
    return ids_a.intersect(ids_b)


def ablation_compare(paired: DataFrame, sales: DataFrame, base: str = "baseline", other: str = "market") -> DataFrame:
    """RMSE of two runs on the holdout rows both predicted: overall and within the market years."""
    hold = paired.where(F.col("split") == "holdout")
    wide = hold.groupBy("row_id").agg(
        F.max(F.when(F.col("run_name") == base, F.col("prediction"))).alias("pb"),
        F.max(F.when(F.col("run_name") == other, F.col("prediction"))).alias("pm"),
        F.max("actual").alias("actual"),
    ).where(F.col("pb").isNotNull() & F.col("pm").isNotNull())
    wide = wide.join(sales.select("row_id", "sale_year"), "row_id", "left")
    in_years = F.coalesce(F.col("sale_year").between(*MARKET_YEARS), F.lit(False))
    eb = (F.col("pb") - F.col("actual")) ** 2
    em = (F.col("pm") - F.col("actual")) ** 2
    totals = wide.agg(
        F.count(F.lit(1)).alias("n_all"), F.sum(eb).alias("sb_all"), F.sum(em).alias("sm_all"),
        F.count_if(in_years).alias("n_my"), F.sum(F.when(in_years, eb)).alias("sb_my"), F.sum(F.when(in_years, em)).alias("sm_my"))
    rows = F.explode(F.array(
        F.struct(F.lit("all").alias("segment"), F.col("n_all").alias("n"), F.col("sb_all").alias("sb"), F.col("sm_all").alias("sm")),
        F.struct(F.lit("market_years").alias("segment"), F.col("n_my").alias("n"), F.col("sb_my").alias("sb"), F.col("sm_my").alias("sm")),
    ))
    out = totals.select(rows.alias("r")).select("r.*")
    rb = F.when(F.col("n") > 0, F.sqrt(F.col("sb") / F.col("n")))
    rm = F.when(F.col("n") > 0, F.sqrt(F.col("sm") / F.col("n")))
    return out.select("segment", F.col("n").cast("long").alias("n"), rb.alias("rmse_baseline"), rm.alias("rmse_market"),
                      (rb - rm).alias("gain"))


def segment_override(aligned: DataFrame, sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Specialists' predictions inside their segments, the baseline elsewhere.

    The trimmed specialist's area envelope (min and max area of the sales it
    predicted) is a scalar subquery, evaluated once and inlined.
    """
    s = sales.select("row_id", "sale_year", "floor_area_sqm")
    trimmed_ids = scored(predictions).where(F.col("run_name") == "trimmed").select("row_id").distinct()
    env = trimmed_ids.join(s, "row_id")
    lo = env.agg(F.min("floor_area_sqm")).scalar()
    hi = env.agg(F.max("floor_area_sqm")).scalar()
    df = aligned.where(F.col("baseline").isNotNull()).join(s, "row_id", "left")
    in_years = F.coalesce(F.col("sale_year").between(*MARKET_YEARS), F.lit(False))
    in_env = F.coalesce((F.col("floor_area_sqm") >= lo) & (F.col("floor_area_sqm") <= hi), F.lit(False))
    b = F.col("baseline")
    return df.select(
        "row_id", b.alias("baseline"),
        F.when(in_years & F.col("market").isNotNull(), F.col("market")).otherwise(b).alias("market_routed"),
        F.when(in_env & F.col("trimmed").isNotNull(), F.col("trimmed")).otherwise(b).alias("trimmed_routed"),
        F.when(in_years & in_env & F.col("market_trimmed").isNotNull(), F.col("market_trimmed")).otherwise(b).alias("both_routed"),
    )


def priority_blend(routed: DataFrame) -> DataFrame:
    """Combined specialist first, then the mean of two, then either single specialist, else the baseline."""
    b, m, t, c = (F.col(x) for x in ("baseline", "market_routed", "trimmed_routed", "both_routed"))
    dc, dm, dt = ~c.eqNullSafe(b), ~m.eqNullSafe(b), ~t.eqNullSafe(b)
    pred = F.when(dc, c).when(dm & dt, (m + t) / 2).when(dm, m).when(dt, t).otherwise(b)
    src = (F.when(dc, F.lit("combined")).when(dm & dt, F.lit("mean_of_two")).when(dm, F.lit("market"))
           .when(dt, F.lit("trimmed")).otherwise(F.lit("baseline")))
    return routed.select("row_id", pred.alias("prediction"), src.alias("source"))


# ---------------------------------------------------------------- run records

RUN_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _fold_mean(m: Column, prefix: str) -> Column:
    vals = F.map_values(F.map_filter(m, lambda k, v: k.rlike(f"^{prefix}_-?[0-9]+$")))
    nums = F.transform(vals, lambda v: v.try_cast("double"))
    nums = F.filter(nums, lambda v: v.isNotNull())
    total = F.aggregate(nums, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(nums) > 0, total / F.size(nums))


def parse_run_records(run_log: DataFrame) -> DataFrame:
    """One typed row per run from its JSON record (keys differ between runs)."""
    m = F.from_json(F.col("record"), "map<string,string>")
    df = run_log.select("run_id", m.alias("m"))
    start = F.try_to_timestamp(F.col("m")["starttime"], F.lit(RUN_TIME_FORMAT)).cast("timestamp_ntz")
    end = F.try_to_timestamp(F.col("m")["endtime"], F.lit(RUN_TIME_FORMAT)).cast("timestamp_ntz")
    val_keys = F.filter(F.map_keys("m"), lambda k: k.rlike("^Val_RMSE_-?[0-9]+$"))
    df = df.select(
        "run_id", start.alias("starttime"), end.alias("endtime"),
        F.col("m")["model"].alias("model"), F.col("m")["target"].alias("target"),
        F.col("m")["kfold"].try_cast("int").alias("kfold"),
        F.col("m")["tune"].try_cast("boolean").alias("tune"),
        F.col("m")["remove_outliers"].try_cast("boolean").alias("remove_outliers"),
        F.col("m")["use_hdb_data"].try_cast("boolean").alias("use_hdb_data"),
        F.col("m")["Val_RMSE"].try_cast("double").alias("val_rmse"),
        F.col("m")["Test_RMSE"].try_cast("double").alias("test_rmse"),
        _fold_mean(F.col("m"), "Val_RMSE").alias("fold_val_rmse"),
        _fold_mean(F.col("m"), "Test_RMSE").alias("fold_test_rmse"),
        F.coalesce(F.size(val_keys), F.lit(0)).cast("int").alias("n_folds_reported"),
    )
    duration = F.timestamp_diff("SECOND", F.col("starttime"), F.col("endtime"))
    return df.withColumn("duration_s", duration.cast("long")).select(
        "run_id", "starttime", "endtime", "duration_s", "model", "target", "kfold", "tune", "remove_outliers",
        "use_hdb_data", "val_rmse", "test_rmse", "fold_val_rmse", "fold_test_rmse", "n_folds_reported")


def run_ledger(runs: DataFrame) -> DataFrame:
    """Per model: runs, mean fold and overall errors, finished runs and mean duration."""
    return runs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("fold_val_rmse").alias("mean_fold_val_rmse"),
        F.avg("fold_test_rmse").alias("mean_fold_test_rmse"),
        F.avg("val_rmse").alias("mean_val_rmse"),
        F.avg("test_rmse").alias("mean_test_rmse"),
        F.count("endtime").alias("n_finished"),
        F.avg(F.when(F.col("endtime").isNotNull(), F.col("duration_s"))).alias("mean_duration_s"),
    )


# ---------------------------------------------------------------- jobs

def _paired(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_actuals(read_table(spark, data_dir, "run_predictions"), load_current_sales(spark, data_dir))


def attach_actuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale predictions of earlier runs with the current actual price."""
    return _paired(spark, data_dir)


def rmse_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE per run, fold, pooled and holdout."""
    return rmse_report(_paired(spark, data_dir))


def row_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row errors of the baseline run."""
    return row_errors(_paired(spark, data_dir))


def segment_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the baseline run per town, flat type, storey band and sale year."""
    segments = base_features(load_current_sales(spark, data_dir))
    return segment_errors(row_errors_job(spark, data_dir), segments, ["town", "flat_type", "storey_band", "year"])


def valuation_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price range for every request that holds nine in ten true prices, by the baseline's holdout errors."""
    return valuation_ranges(read_table(spark, data_dir, "valuation_requests"), read_table(spark, data_dir, "run_predictions"),
                            _paired(spark, data_dir), base_features(load_current_sales(spark, data_dir)))


def align_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four runs' predictions side by side per sale."""
    return align_predictions(read_table(spark, data_dir, "run_predictions"))


def union_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's out-of-fold and holdout predictions, ordered by row id."""
    return union_predictions(read_table(spark, data_dir, "run_predictions"))


def intersect_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows predicted by both the market and the trimmed specialist."""
    return intersect_segments(read_table(spark, data_dir, "run_predictions"))


def ablation_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline against market run on common holdout rows."""
    sales = load_current_sales(spark, data_dir)
    paired = attach_actuals(read_table(spark, data_dir, "run_predictions"), sales)
    return ablation_compare(paired, sales)


def segment_override_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialists routed to their segments."""
    preds = read_table(spark, data_dir, "run_predictions")
    return segment_override(align_predictions(preds), load_current_sales(spark, data_dir), preds)


def priority_blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of the baseline and routed specialists by precedence."""
    return priority_blend(segment_override_job(spark, data_dir))


def parse_run_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run records."""
    return parse_run_records(read_table(spark, data_dir, "run_log"))


def run_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run summary per model."""
    return run_ledger(parse_run_records(read_table(spark, data_dir, "run_log")))
