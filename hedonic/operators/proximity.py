"""Distance features of sales: nearest amenity per family, kind, tag and line.

All searches run on distinct sale locations through
:func:`hedonic.operators.nearest.nearest_by_group` and are joined back to the
sales by location, so repeated addresses cost one search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.geo import haversine_km
from hedonic.operators.amenities import (
    BIN_NAMES,
    LINES,
    consolidate_stations,
    rated_amenities,
    select_landmarks,
    station_known,
)
from hedonic.operators.nearest import nearest_by_group, pivot_nearest
from hedonic.session import broadcast_if_small
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.tables import read_table

FAMILIES = ["commercial", "hawker", "malls", "prisch", "secsch", "station"]
COMMERCIAL_KINDS = ["CR", "IEBP", "IEPB", "BN", "IHL"]
STATION_KINDS = ["mrt", "other"]

LOC = ["lat", "lng"]
LOC_YEAR = ["lat", "lng", "sale_year"]


def sale_locations(sales: DataFrame, with_year: bool = False) -> DataFrame:
    cols = [F.col("row_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng")]
    if with_year:
        cols.append(F.col("sale_year"))
    return sales.select(*cols)


def poi_rows(df: DataFrame, group: F.Column, extra: Sequence[str] = ()) -> DataFrame:
    """POIs in the shape the nearest search expects: ``poi_id, grp, p_lat, p_lng, extra...``."""
    return df.select("poi_id", group.alias("grp"), F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"), *extra)


def attach(sales_locs: DataFrame, per_location: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join location-level results back to every sale.

    Sales that lack a key, such as those without coordinates, are kept but never
    shuffled: they would all meet in one task.
    """
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    found = sales_locs.where(complete).join(per_location, list(keys), "left")
    return found.unionByName(sales_locs.where(~complete), allowMissingColumns=True)


def _families_features(sales: DataFrame, pois: DataFrame, columns: dict[str, str], keys=LOC, eligible=None) -> DataFrame:
    locs = sale_locations(sales, with_year="sale_year" in keys)
    found = nearest_by_group(locs, pois, keys, list(columns), eligible=eligible)
    wide = pivot_nearest(found, keys, columns)
    return attach(locs, wide, keys).select("row_id", *columns.values())


# ---------------------------------------------------------------- family features

def commercial_features(sales: DataFrame, amenities: DataFrame) -> DataFrame:
    pois = poi_rows(amenities.where(F.col("family") == "commercial"), F.col("kind"))
    return _families_features(sales, pois, {k: f"km_{k.lower()}" for k in COMMERCIAL_KINDS})


def food_centre_pois(amenities: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = rated_amenities(amenities, ratings, ("hawker",))
    return poi_rows(rated, F.explode(F.array_compact(F.array(
        F.lit("hawker"), F.when(F.col("high_rating"), F.lit("highrating")),
        F.when(F.col("established"), F.lit("established"))))))


def food_centre_features(sales: DataFrame, amenities: DataFrame, ratings: DataFrame) -> DataFrame:
    pois = food_centre_pois(amenities, ratings)
    return _families_features(sales, pois, {"hawker": "km_hawker", "highrating": "km_highrating", "established": "km_established"})


def mall_pois(amenities: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = rated_amenities(amenities, ratings, ("malls",))
    return poi_rows(rated, F.explode(F.array_compact(F.array(
        F.lit("malls"), F.when(F.col("bin").isNotNull(), F.concat(F.lit("bin_"), F.col("bin"))),
        F.when(F.col("established"), F.lit("established"))))))


def mall_features(sales: DataFrame, amenities: DataFrame, ratings: DataFrame) -> DataFrame:
    cols = {"malls": "km_malls", **{f"bin_{b}": f"km_bin_{b}" for b in BIN_NAMES}, "established": "km_established"}
    return _families_features(sales, mall_pois(amenities, ratings), cols)


def school_pois(amenities: DataFrame) -> DataFrame:
    score = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in ["rank_index", "over_2020", "over_2019", "over_2018", "over_2017"])
    grp = F.when((F.col("family") == "prisch") & (score > 0), F.lit("top_primary")).when(F.col("family") == "secsch", F.lit("secondary"))
    return poi_rows(amenities.where(F.col("family").isin("prisch", "secsch")), grp).where(F.col("grp").isNotNull())


def distance_bands(km: F.Column) -> dict[str, F.Column]:
    """0/1 flags for <= 1, (1, 2] and (2, 4] km; a null distance gives zeros."""
    def flag(cond):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return {
        "band_le_1": flag(km <= 1),
        "band_1_2": flag((km > 1) & (km <= 2)),
        "band_2_4": flag((km > 2) & (km <= 4)),
    }


def school_features(sales: DataFrame, amenities: DataFrame) -> DataFrame:
    df = _families_features(sales, school_pois(amenities), {"top_primary": "km_top_primary", "secondary": "km_secondary"})
    return df.withColumns(distance_bands(F.col("km_top_primary"))).select(
        "row_id", "km_top_primary", "band_le_1", "band_1_2", "band_2_4", "km_secondary")


def station_pois(stations: DataFrame) -> DataFrame:
    """Consolidated stations, one row per group they belong to: kind, interchange, each line."""
    groups = F.array_compact(F.array(
        F.col("kind"),
        F.when(F.col("interchange"), F.lit("interchange")),
        *[F.when(F.col(f"on_{line.lower()}"), F.lit(line.lower())) for line in LINES],
    ))
    return poi_rows(stations, F.explode(groups), ["opening_year"])


def gated(pairs: DataFrame) -> F.Column:
    return station_known(F.col("opening_year"), F.col("sale_year"))


def transit_features(sales: DataFrame, amenities: DataFrame) -> DataFrame:
    cols = {"mrt": "km_mrt", "other": "km_other", "interchange": "km_interchange", **{l.lower(): f"km_{l.lower()}" for l in LINES}}
    pois = station_pois(consolidate_stations(amenities))
    return _families_features(sales, pois, cols, keys=LOC_YEAR, eligible=gated)


# ---------------------------------------------------------------- nearest with identity

def nearest_amenity(sales: DataFrame, amenities: DataFrame) -> DataFrame:
    """Nearest amenity of every family for every sale (ties to the smallest ``poi_id``)."""
    locs = sale_locations(sales)
    found = nearest_by_group(locs, poi_rows(amenities, F.col("family")), LOC, FAMILIES)
    fam = locs.withColumn("family", F.explode(F.array(*[F.lit(f) for f in FAMILIES])))
    res = found.withColumnRenamed("grp", "family")
    return attach(fam, res, LOC + ["family"]).select("row_id", "family", "poi_id", "km")


def nearest_station_as_of(sales: DataFrame, amenities: DataFrame) -> DataFrame:
    """Nearest station of each kind that was known in the sale year (no consolidation)."""
    locs = sale_locations(sales, with_year=True)
    pois = poi_rows(amenities.where(F.col("family") == "station"), F.col("kind"), ["opening_year"])
    found = nearest_by_group(locs, pois, LOC_YEAR, STATION_KINDS, eligible=gated)
    kinds = locs.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in STATION_KINDS])))
    res = found.withColumnRenamed("grp", "kind")
    return attach(kinds, res, LOC_YEAR + ["kind"]).select("row_id", "kind", "poi_id", "km")


def nearest_place_by_category(sales: DataFrame, places: DataFrame, categories: DataFrame) -> DataFrame:
    """Nearest directory place of every category and the count within 1 km, per sale.

    ``categories`` is the distinct category list; every sale gets one row per category.
    """
    locs = sale_locations(sales)
    pois = places.select(F.col("place_id").alias("poi_id"), F.col("category").alias("grp"),
                         F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"))
    found = nearest_by_group(locs, pois.where(F.col("grp").isNotNull()), LOC, count_within_km=1.0)
    per_sale = locs.crossJoin(broadcast_if_small(categories.where(F.col("category").isNotNull())))
    res = found.withColumnRenamed("grp", "category")
    return attach(per_sale, res, LOC + ["category"]).select(
        "row_id", "category", F.col("poi_id").alias("place_id"), F.col("km").alias("km_nearest"),
        F.coalesce(F.col("n_within"), F.lit(0)).cast("long").alias("n_within_1km"))


def landmark_distances(sales: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Distance from every sale to every chosen landmark: one row per (sale, landmark).

    The output is the full product by definition. The landmarks, a selection from the
    fixed-size amenity table, are handed to every task as one array, so no sale row is
    shuffled. Each task takes its sales by location: their equal distances then follow each
    other, and a written table is a fraction of the size.
    """
    lm = landmarks.select(F.struct("poi_id", "column", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng")).alias("landmark"))
    every = lm.agg(F.collect_list("landmark")).scalar()
    pairs = sales.select("row_id", "latitude", "longitude").sortWithinPartitions("latitude", "longitude").select("*", F.inline(every))
    return pairs.select("row_id", "poi_id", "column",
                        haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lng")).alias("km"))


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str):
    return load_current_sales(spark, data_dir), read_table(spark, data_dir, "amenities")


def commercial_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the nearest commercial centre of each kind."""
    return commercial_features(*_inputs(spark, data_dir))


def food_centre_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the nearest food centre, high-rating and established food centre."""
    sales, amenities = _inputs(spark, data_dir)
    return food_centre_features(sales, amenities, read_table(spark, data_dir, "amenity_ratings"))


def mall_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the nearest mall, per rating bin, and established mall."""
    sales, amenities = _inputs(spark, data_dir)
    return mall_features(sales, amenities, read_table(spark, data_dir, "amenity_ratings"))


def school_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the nearest ranked primary school (with bands) and secondary school."""
    return school_features(*_inputs(spark, data_dir))


def transit_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the nearest known station by kind, interchange and line."""
    return transit_features(*_inputs(spark, data_dir))


def nearest_amenity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest amenity of each family per sale."""
    return nearest_amenity(*_inputs(spark, data_dir))


def nearest_station_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest known station of each kind per sale."""
    return nearest_station_as_of(*_inputs(spark, data_dir))


def nearest_place_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest directory place per category and the count within 1 km, per sale."""
    places = read_table(spark, data_dir, "places")
    return nearest_place_by_category(load_current_sales(spark, data_dir), places, places.select("category").distinct())


def landmark_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every sale to every chosen landmark."""
    amenities = read_table(spark, data_dir, "amenities")
    lm = select_landmarks(amenities, read_table(spark, data_dir, "amenity_ratings")).join(
        amenities.select("poi_id", "lat", "lng"), "poi_id")
    return landmark_distances(load_current_sales(spark, data_dir), lm)
