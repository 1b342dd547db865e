"""Column functions and small operators on rows built here (including odd rows)."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hedonic.functions.geo import haversine_km, haversine_km_py
from hedonic.functions.text import clean_flat_type, count_char, null_sentinels, parse_number, storey_band
from hedonic.operators.amenities import abbreviation, consolidate_stations, feature_dictionary, rating_bin, station_known
from hedonic.operators.matching import score_keys
from hedonic.operators.profile import binned_stats, correlation_matrix, iqr_outlier_filter
from hedonic.operators.proximity import distance_bands

# Worked distances from one flat to six places (degrees in, km out, 4 decimals).
ORIGIN = (1.29480140149802, 103.854467487996)
GOLDEN = [
    (1.302874, 103.863876, 1.3783),
    (1.293320941, 103.8555038, 0.2009),
    (1.292935576, 103.8525856, 0.2946),
    (1.296062, 103.8588075, 0.5024),
    (1.286768414, 103.8545286, 0.8933),
    (1.29398185, 103.8360847, 2.0456),
]


def test_distance_goldens(spark):
    df = spark.createDataFrame([(ORIGIN[0], ORIGIN[1], a, b, km) for a, b, km in GOLDEN] + [(None, 1.0, 1.0, 1.0, None)],
                               "lat1 double, lng1 double, lat2 double, lng2 double, km double")
    for r in df.select("km", haversine_km("lat1", "lng1", "lat2", "lng2").alias("d")).collect():
        assert r["d"] == r["km"]


def test_text_cleaning(spark):
    rows = [("4-ROOM", "04 to 06", "na", "404a"), ("multi-generation", "06 to 10", "NA", "17B"),
            (" 3 room ", "01 to 03", "1,234.5 (p)", "44"), ("EXECUTIVE", "49 to 51", "-0.5", "")]
    df = spark.createDataFrame(rows, "ft string, st string, cell string, block string")
    out = df.select(clean_flat_type("ft").alias("ft"), storey_band("st").alias("band"),
                    null_sentinels("cell").alias("s"), parse_number("cell").alias("n"),
                    parse_number("cell", keep_sign=False).alias("u"), count_char("block", "4").alias("fours")).collect()
    assert [r["ft"] for r in out] == ["4 room", "multi-generation", "3 room", "executive"]
    assert [r["band"] for r in out] == ["01 to 06", "06 to 10", "01 to 06", "46 to 51"]
    assert out[0]["s"] is None and out[1]["s"] == "NA"
    assert out[2]["n"] == 1234.5 and out[3]["n"] == -0.5 and out[3]["u"] == 0.5 and out[0]["n"] is None
    assert [r["fours"] for r in out] == [2, 0, 2, 0]


def test_distance_bands_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (4.0001,), (None,)], "km double")
    out = df.select(*[c.alias(n) for n, c in distance_bands(F.col("km")).items()]).collect()
    assert [tuple(r) for r in out] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]


def test_rating_bins_and_station_gate(spark):
    df = spark.createDataFrame([(4.0, 6, 71), (3.9, 6, 71), (4.5, 5, 99), (4.4, 6, 70), (None, 50, 90)],
                               "rating double, total int, score int")
    got = [r[0] for r in df.select(rating_bin(F.col("rating"), F.col("total"), F.col("score"))).collect()]
    assert got == ["4_0", "lt_4_0", None, None, None]
    years = spark.createDataFrame([(2010,), (2015,), (2016,), (2019,)], "y int")
    gate = [r[0] for r in years.select(station_known(F.lit(2020), F.col("y"))).collect()]
    assert gate == [False, False, True, True]


def test_feature_names(spark):
    # Made-up amenity names for the test.
    am = spark.createDataFrame([(0, "malls", "Sun City"), (1, "malls", "Star Court"), (2, "malls", "OneWord"),
                                (3, "hawker", "Block 22 Food-Centre"), (4, "hawker", "Sun City")],
                               "poi_id long, family string, name string")
    got = {r["poi_id"]: (r["label"], r["column"]) for r in feature_dictionary(am).collect()}
    assert got[0] == ("SC", "malls_SC") and got[1] == ("SCV1", "malls_SCV1") and got[2] == ("OneWord", "malls_OneWord")
    assert got[3][0] == "B22F" and got[4] == ("SC", "hawker_SC")


def test_consolidate_stations(spark):
    st = spark.createDataFrame(
        [(5, "station", "Alpha", "mrt", "NS25", 1.0, 2.0, 2001), (3, "station", "Alpha", "mrt", "EW13", 3.0, None, 1999),
         (7, "station", "Beta", None, None, None, None, None), (8, "station", "Beta", None, "DT1", 1.0, 1.0, None)],
        "poi_id long, family string, name string, kind string, codes string, lat double, lng double, opening_year int")
    got = {r["name"]: r for r in consolidate_stations(st).collect()}
    a = got["Alpha"]
    assert (a["poi_id"], a["codes"], a["lat"], a["lng"], a["opening_year"], a["n_lines"]) == (3, "EW13/NS25", 2.0, 2.0, 1999, 2)
    assert a["interchange"] and a["on_ew"] and a["on_ns"] and not a["on_dt"]
    b = got["Beta"]
    assert (b["poi_id"], b["codes"], b["n_lines"], b["interchange"], b["on_dt"]) == (7, "DT1", 1, False, True)


def test_name_scores():
    assert score_keys("alpine mall", "alpine mall") == 100
    assert score_keys("alpine", "alpine mall") == 71
    assert score_keys("", "x") == 0


def test_iqr_filter_keeps_nulls(spark):
    df = spark.createDataFrame([(i, "4 room", a) for i, a in enumerate([1.0, 2.0, 4.0, 10.0, None])],
                               "row_id long, flat_type string, floor_area_sqm double")
    assert iqr_outlier_filter(df).count() == 5
    qs = df.agg(F.percentile("floor_area_sqm", [0.25, 0.75])).first()[0]
    assert list(qs) == [1.75, 5.5]


def test_bins_and_correlation_edges(spark):
    df = spark.createDataFrame([(float(x), float(2 * x), 5.0) for x in range(11)], "x double, y double, c double")
    bins = {r["bin"]: r for r in binned_stats(df, "x", "y").collect()}
    assert max(bins) == 10 and bins[10]["n"] == 2  # the maximum falls in the last bin
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert corr[("x", "y")] == pytest.approx(1.0) and corr[("x", "c")] is None and corr[("x", "x")] == 1.0
    assert corr[("y", "x")] == corr[("x", "y")]


def test_python_distance_matches_column(spark):
    d = haversine_km_py(ORIGIN[0], ORIGIN[1], GOLDEN[0][0], GOLDEN[0][1])
    assert math.isclose(round(d, 4), GOLDEN[0][2])


def test_abbreviation_rule(spark):
    df = spark.createDataFrame([Row(n="Golden Mile Food Centre"), Row(n="Central Business District"), Row(n="X")])
    assert [r[0] for r in df.select(abbreviation(F.col("n"))).collect()] == ["GMFC", "CBD", "X"]
