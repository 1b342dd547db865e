"""Grouped and wide distances on made-up places."""

import math

from pyspark.sql import functions as F
from hedonic.operators.proximity import landmark_distances

SALES = [(1, 1.30, 103.80), (2, 1.30, 103.80), (3, 1.35, 103.90), (4, None, 103.9), (5, None, None)]
PLACES = [("mall", "Plaza", 1.31, 103.81), ("mall", "PLAZA", 1.40, 103.70), ("mall", "Lost", None, 103.7), ("park", "Hill", None, None), (None, "x", 1.0, 103.0)]


def tables(spark):
    return (spark.createDataFrame(SALES, "row_id long, latitude double, longitude double"),
            spark.createDataFrame(PLACES, "family string, column string, lat double, lng double"))


def test_pairs_with_landmarks_follow_each_other_by_location(spark):
    _, places = tables(spark)
    sales = spark.createDataFrame([(i, 1.3 + i % 2, 103.8) for i in range(8)], "row_id long, latitude double, longitude double").coalesce(1)
    rows = landmark_distances(sales, places.withColumn("poi_id", F.lit(1).cast("long"))).collect()
    assert len(rows) == 8 * len(PLACES)
    assert [r.row_id % 2 for r in rows] == sorted(r.row_id % 2 for r in rows)
