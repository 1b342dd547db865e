"""The feature table's landmark columns and column list."""

import pytest

from hedonic.operators.proximity import landmark_distances_job
from hedonic.plans.features import FeatureConfig, build_feature_table


def test_configured_columns_and_landmarks(spark, sf_small):
    long = landmark_distances_job(spark, sf_small).orderBy("column", "row_id").limit(20).collect()
    name = f"lm_{long[0]['column']}"
    table = build_feature_table(spark, sf_small, FeatureConfig(demographics=False, economic=False, columns=("town", name)))
    assert table.columns == ["row_id", "town", "resale_price", name]
    wide = {r["row_id"]: r[name] for r in table.collect()}
    assert all(wide[r["row_id"]] == r["km"] for r in long if r["column"] == long[0]["column"])
    with pytest.raises(ValueError, match="no_such_column"):
        build_feature_table(spark, sf_small, FeatureConfig(amenities=False, demographics=False, economic=False, columns=("no_such_column",)))


def test_landmark_distances_are_worked_out_once_per_location(spark, sf_small):
    found = landmark_distances_job(spark, sf_small).select("column").distinct().orderBy("column").limit(3).collect()
    columns = tuple(f"lm_{r['column']}" for r in found)
    table = build_feature_table(spark, sf_small, FeatureConfig(demographics=False, economic=False, columns=columns))
    # One expression over (location, landmark) pairs, not one per landmark over all sales.
    assert table._jdf.queryExecution().optimizedPlan().toString().count("ATAN2") == 1
