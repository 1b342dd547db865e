"""Declared schemas of the input tables and a reader that uses them.

Reading with a declared schema (instead of inferring one) keeps every output
schema known before a job runs, and lets Parquet prune columns and push
filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SALE_COLUMNS = [
    ("row_id", T.LongType()),
    ("month", T.StringType()),
    ("town", T.StringType()),
    ("flat_type", T.StringType()),
    ("block", T.StringType()),
    ("street_name", T.StringType()),
    ("storey_range", T.StringType()),
    ("floor_area_sqm", T.DoubleType()),
    ("flat_model", T.StringType()),
    ("eco_category", T.StringType()),
    ("lease_commence_date", T.IntegerType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation", T.DoubleType()),
    ("subzone", T.StringType()),
    ("planning_area", T.StringType()),
    ("region", T.StringType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "flat_sales": _struct(_SALE_COLUMNS + [("resale_price", T.DoubleType()), ("reported_at", T.TimestampType())]),
    "valuation_requests": _struct(_SALE_COLUMNS + [("requested_at", T.TimestampType())]),
    "run_predictions": _struct([
        ("run_name", T.StringType()), ("row_id", T.LongType()), ("fold", T.IntegerType()),
        ("split", T.StringType()), ("prediction", T.DoubleType()),
    ]),
    "amenities": _struct([
        ("poi_id", T.LongType()), ("family", T.StringType()), ("name", T.StringType()),
        ("kind", T.StringType()), ("codes", T.StringType()), ("lat", T.DoubleType()),
        ("lng", T.DoubleType()), ("opening_year", T.IntegerType()), ("rank_index", T.DoubleType()),
        ("over_2020", T.DoubleType()), ("over_2019", T.DoubleType()), ("over_2018", T.DoubleType()),
        ("over_2017", T.DoubleType()),
    ]),
    "amenity_ratings": _struct([
        ("poi_id", T.LongType()), ("name", T.StringType()), ("rating", T.DoubleType()),
        ("user_ratings_total", T.IntegerType()), ("price_level", T.IntegerType()),
        ("business_status", T.StringType()), ("types", T.StringType()), ("fuzzy_score", T.IntegerType()),
    ]),
    "places": _struct([
        ("place_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
        ("lat", T.DoubleType()), ("lng", T.DoubleType()), ("rating", T.DoubleType()),
        ("user_ratings_total", T.IntegerType()), ("price_level", T.IntegerType()),
        ("business_status", T.StringType()), ("types", T.StringType()),
    ]),
    "population": _struct([("subzone", T.StringType()), ("age_group", T.StringType()), ("count", T.LongType())]),
    "workbook_cells": _struct([
        ("workbook", T.StringType()), ("sheet", T.StringType()), ("row_no", T.IntegerType()),
        ("col_name", T.StringType()), ("cell", T.StringType()),
    ]),
    "school_rankings": _struct([
        ("list_name", T.StringType()), ("entry_no", T.IntegerType()), ("school", T.StringType()),
        ("score", T.DoubleType()), ("registered", T.IntegerType()), ("vacancy", T.IntegerType()),
    ]),
    "run_log": _struct([("run_id", T.LongType()), ("record", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
