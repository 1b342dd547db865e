"""Splits, saved models and explanations on the smallest tables."""

import math

from pyspark.sql import functions as F

from hedonic.models import design


def test_holdout_is_exact_and_partition_independent(spark, sf_small):
    rows = design.training_rows(spark, sf_small).select("row_id")
    n = rows.count()
    a = design.holdout_split(rows)
    b = design.holdout_split(rows.repartition(7, "row_id").sortWithinPartitions(F.desc("row_id")))
    assert a.where("is_holdout").count() == math.ceil(0.2 * n - 1e-9)
    assert sorted(r[0] for r in a.where("is_holdout").collect()) == sorted(r[0] for r in b.where("is_holdout").collect())
    other = design.holdout_split(rows, seed=99)
    assert {r[0] for r in other.where("is_holdout").collect()} != {r[0] for r in a.where("is_holdout").collect()}


def test_folds_are_balanced(spark, sf_small):
    rows = design.training_rows(spark, sf_small).select("row_id")
    folds = design.split_assignment(rows)
    sizes = [r["count"] for r in folds.where(~F.col("is_holdout")).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert folds.where("is_holdout").where(F.col("fold").isNotNull()).count() == 0
