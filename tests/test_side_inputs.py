"""Faulty side inputs stop a job, corrections change only what they name, and samples keep their promises."""

import pytest
from pyspark.sql import functions as F

from hedonic.operators.amenities import patch_cells
from hedonic.operators.enrich import cohort_pivot, market_enrich
from hedonic.operators.profile import seeded_sample


def test_repeated_market_key_is_an_error(spark):
    sales = spark.createDataFrame([(1, 2019, 3, "bedok", "3 room")], "row_id long, year int, quarter int, town string, flat_type string")

    def sheet(*towns):
        rows = [("w", "median-resale-prices", i, c, v) for i, town in enumerate(towns)
                for c, v in {"quarter": "2019-Q3", "town": town, "flat_type": "3-room", "price": "300,000"}.items()]
        return spark.createDataFrame(rows, "workbook string, sheet string, row_no int, col_name string, cell string")

    assert market_enrich(sales, sheet("Bedok", "Yishun")).first()["median_resale_price"] == 300_000
    with pytest.raises(Exception, match="duplicate key in median-resale-prices"):
        market_enrich(sales, sheet("Bedok", " BEDOK")).collect()


def test_unknown_age_group_is_an_error(spark):
    with pytest.raises(Exception, match="unknown age group: 7-9"):
        cohort_pivot(spark.createDataFrame([("east", "7-9", 5)], "subzone string, age_group string, count long")).collect()


def test_corrections_change_only_named_cells(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, 2.0), (3, "c", 3.0)], "poi_id long, name string, lat double")
    fixes = spark.createDataFrame([(1, "lat", "1.5"), (3, "name", None), (9, "name", "x")], "poi_id long, column string, value string")
    assert sorted(map(tuple, patch_cells(rows, fixes).collect())) == [(1, "a", 1.5), (2, None, 2.0), (3, None, 3.0)]


def test_samples_repeat_and_have_their_sizes(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    first, again, other = (
        {r["row_id"]: (r["in_fraction"], r["in_fixed"]) for r in seeded_sample(some, seed=seed).collect()}
        for some, seed in ((rows, 1), (rows.repartition(7), 1), (rows, 2))
    )
    assert first == again != other
    assert len(first) == 20_000 and sum(f for _, f in first.values()) == 5000
    assert abs(sum(f for f, _ in first.values()) - 200) <= 4 * 200**0.5 + 1
    assert seeded_sample(rows.where("row_id < 10")).where(F.col("in_fixed")).count() == 10
