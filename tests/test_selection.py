"""The model's inputs are the columns of the single feature jobs, in order."""

import os
from hedonic.plans.selection import ModelColumns, select_features, select_request_features


def test_requests_get_the_listed_columns_without_a_target(spark, sf_small):
    columns = ModelColumns(("floor_area_sqm", "km_mrt"), ("town",))
    requests = select_request_features(spark, sf_small, columns)
    assert requests.columns == ["row_id", "numeric", "categories"]
    assert {(len(r["numeric"]), len(r["categories"])) for r in requests.collect()} == {(2, 1)}
