"""The full feature table of sales (training) or valuation requests (scoring).

One plan: base features, then every amenity distance from two nearest-amenity
searches over distinct locations (static amenities by location; stations by
location and sale year, for the opening-year gate), then demographics and
economic series joined as small dimensions. One row per sale or request.
"""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.text import clean_flat_type, clean_town, count_char, storey_band
from hedonic.operators.base import period_parts
from hedonic.operators.amenities import BIN_NAMES, LINES, consolidate_stations, default_corrections, patch_cells, select_landmarks
from hedonic.operators.distances import distances_by_location
from hedonic.operators.enrich import (
    COHORTS,
    MARKET_COLUMNS,
    cohort_pivot,
    market_enrich,
    workbook_series,
)
from hedonic.operators.nearest import nearest_by_group, pivot_nearest
from hedonic.operators.proximity import (
    COMMERCIAL_KINDS,
    attach,
    distance_bands,
    food_centre_pois,
    gated,
    mall_pois,
    poi_rows,
    school_pois,
    station_pois,
)
from hedonic.session import broadcast_if_small, reliable_checkpoint
from hedonic.sources.ingest import load_current_sales
from hedonic.sources.tables import read_table


@dataclass(frozen=True)
class FeatureConfig:
    """Which side inputs enter the feature table, and which columns it keeps.

    ``landmarks`` adds a distance column ``lm_<feature name>`` per landmark amenity.
    ``columns`` cuts the table to the named columns, besides row_id and resale_price;
    by default all stay.
    """

    amenities: bool = True
    demographics: bool = True
    economic: bool = True
    market: bool = False
    patch_amenities: bool = True
    landmarks: bool = True
    columns: tuple[str, ...] = ()

    def as_dict(self) -> dict:
        return asdict(self)


def _slug(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def lenient_period(df: DataFrame) -> DataFrame:
    """Sale year, month and quarter, reading imperfect request months leniently."""
    year, mon = period_parts(F.col("month"))
    return df.withColumns({"year": year, "month_num": mon, "quarter": (F.floor((mon - 1) / 3) + 1).cast("int")})


def base_columns(rows: DataFrame, with_price: bool) -> DataFrame:
    """Base features for sales or requests (requests may carry imperfect months)."""
    df = lenient_period(rows)
    price = F.col("resale_price") if with_price else F.lit(None).cast("double")
    area = F.col("floor_area_sqm")
    return df.select(
        "row_id", "year", "month_num", "quarter",
        clean_town("town").alias("town"), clean_flat_type("flat_type").alias("flat_type"),
        storey_band("storey_range").alias("storey_band"), "flat_model", "floor_area_sqm", "lease_commence_date",
        (F.col("year") - F.col("lease_commence_date")).cast("int").alias("flat_age"),
        price.alias("resale_price"), F.when(area != 0, price / area).alias("price_per_sqm"),
        count_char("block", "4").alias("block_fours"),
        "latitude", "longitude", "street_name", "subzone", "planning_area", "region",
    )


def _static_groups(amenities: DataFrame, ratings: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    def tagged(df, prefix):
        return df.withColumn("grp", F.concat(F.lit(prefix), F.col("grp")))
    parts = [
        tagged(poi_rows(amenities.where(F.col("family") == "commercial"), F.col("kind")), "commercial:"),
        tagged(food_centre_pois(amenities, ratings), "hawker:"),
        tagged(mall_pois(amenities, ratings), "malls:"),
        tagged(school_pois(amenities), "school:"),
    ]
    pois = parts[0]
    for p in parts[1:]:
        pois = pois.unionByName(p)
    cols = {f"commercial:{k}": f"km_commercial_{k.lower()}" for k in COMMERCIAL_KINDS}
    cols.update({"hawker:hawker": "km_hawker", "hawker:highrating": "km_hawker_highrating",
                 "hawker:established": "km_hawker_established", "malls:malls": "km_malls",
                 **{f"malls:bin_{b}": f"km_malls_bin_{b}" for b in BIN_NAMES}, "malls:established": "km_malls_established",
                 "school:top_primary": "km_top_primary", "school:secondary": "km_secondary"})
    return pois, cols


def amenity_distances(base: DataFrame, amenities: DataFrame, ratings: DataFrame, landmarks: bool = False) -> DataFrame:
    """``base`` with every amenity distance column, joined on location (and sale year for stations).

    With ``landmarks``, the distances to single landmarks follow; like the others they are worked out once per location.
    """
    # Materialised, since both searches and the landmarks start from it.
    locs = reliable_checkpoint(base.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), F.col("year").alias("sale_year")).distinct())
    pois, cols = _static_groups(amenities, ratings)
    static = pivot_nearest(nearest_by_group(locs, pois, ["lat", "lng"], list(cols)), ["lat", "lng"], cols)
    tcols = {"mrt": "km_mrt", "other": "km_station_other", "interchange": "km_interchange",
             **{line.lower(): f"km_line_{line.lower()}" for line in LINES}}
    stations = station_pois(consolidate_stations(amenities))
    transit = pivot_nearest(nearest_by_group(locs, stations, ["lat", "lng", "sale_year"], list(tcols), eligible=gated),
                            ["lat", "lng", "sale_year"], tcols)
    static = static.withColumnsRenamed({"lat": "latitude", "lng": "longitude"})
    transit = transit.withColumnsRenamed({"lat": "latitude", "lng": "longitude", "sale_year": "year"})
    places = landmark_places(amenities, ratings) if landmarks else {}
    if places:
        here = locs.select(F.col("lat").alias("latitude"), F.col("lng").alias("longitude")).dropna()
        static = distances_by_location(here, list(places.values())).join(static, ["latitude", "longitude"], "left")
    # The many distances by location come last, so that no later join has to move them.
    out = attach(attach(base, transit, ["latitude", "longitude", "year"]), static, ["latitude", "longitude"])
    bands, keys = distance_bands(F.col("km_top_primary")), ["latitude", "longitude", "year"]
    return out.withColumns(bands).select(*keys, *[c for c in base.columns if c not in keys], *cols.values(), *tcols.values(), *bands,
                                         *[F.col("km")[i].alias(name) for i, name in enumerate(places)])


def landmark_places(amenities: DataFrame, ratings: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Latitude and longitude of each landmark by its column's name, in ascending order; landmarks are a part of the fixed amenity table.

    A landmark without a coordinate gives a column of nulls.
    """
    chosen = select_landmarks(amenities, ratings).join(amenities.select("poi_id", "lat", "lng"), "poi_id")
    found = chosen.select("column", "lat", "lng").collect()
    places: dict[str, tuple[float | None, float | None]] = {}
    for r in sorted(found, key=lambda r: r["column"]):
        name, same = f"lm_{r['column']}", 1
        while name.lower() in {c.lower() for c in places}:  # column names do not tell cases apart
            same += 1
            name = f"lm_{r['column']}_{same}"
        places[name] = (r["lat"], r["lng"])
    return places


def column_names(series: DataFrame, limit: int = 10_000) -> list[tuple[str, str]]:
    """The (grain, indicator) pairs that become columns; a table with more than ``limit`` is refused."""
    rows = series.select("grain", "indicator").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} economic indicators")
    return sorted((r["grain"], r["indicator"]) for r in rows)


def economic_columns(pairs: list[tuple[str, str]]) -> dict[tuple[str, str], str]:
    """A column name per (grain, indicator), also where indicators differ only in signs or case."""
    names: dict[tuple[str, str], str] = {}
    for grain, indicator in pairs:
        name, same = f"econ_{grain}_{_slug(indicator)}", 1
        while name in names.values():
            same += 1
            name = f"econ_{grain}_{_slug(indicator)}_{same}"
        names[grain, indicator] = name
    return names


def economic_dimensions(series: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Per grain: join keys and a wide table with one column per indicator."""
    names = economic_columns(column_names(series))
    dims = []
    for grain, keys in (("annual", ["year"]), ("quarterly", ["year", "quarter"]), ("monthly", ["year", "month"])):
        inds = [i for g, i in names if g == grain]
        if not inds:
            continue
        part = series.where(F.col("grain") == grain)
        wide = part.groupBy(*keys).agg(*[F.max(F.when(F.col("indicator") == i, F.col("value"))).alias(
            names[grain, i]) for i in inds])
        if grain == "monthly":
            wide = wide.withColumnRenamed("month", "month_num")
            keys = ["year", "month_num"]
        dims.append((keys, wide))
    return dims


def feature_table(spark: SparkSession, data_dir: str, rows: DataFrame, cfg: FeatureConfig = FeatureConfig(),
                  with_price: bool = True) -> DataFrame:
    """Base features plus the configured enrichments; one row per input row.

    Every enrichment joins on its own key (location, subzone, period); the
    side tables (one row per subzone or period) are broadcast after a row-count
    check, so only the location joins move sale rows.
    """
    out = base_columns(rows, with_price)
    if cfg.amenities:
        amenities = read_table(spark, data_dir, "amenities")
        if cfg.patch_amenities:
            amenities = patch_cells(amenities, default_corrections(amenities))
        ratings = read_table(spark, data_dir, "amenity_ratings")
        out = amenity_distances(out, amenities, ratings, cfg.landmarks)
    if cfg.demographics:
        cohorts = cohort_pivot(read_table(spark, data_dir, "population"))
        out = out.join(broadcast_if_small(cohorts), "subzone", "left").withColumns(
            {f"pop_{c}": F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COHORTS}).drop(*COHORTS)
    cells = None
    if cfg.economic:
        cells = read_table(spark, data_dir, "workbook_cells")
        for keys, wide in economic_dimensions(workbook_series(cells)):
            out = out.join(broadcast_if_small(wide), keys, "left")
    if cfg.market:
        cells = cells if cells is not None else read_table(spark, data_dir, "workbook_cells")
        out = out.join(market_enrich(out, cells), "row_id", "left")
    kept = {"row_id", "resale_price", *cfg.columns}
    unknown = sorted(kept - set(out.columns))
    if unknown:
        raise ValueError(f"no such feature columns: {unknown}")
    return out.select(*[c for c in out.columns if c in kept]) if cfg.columns else out


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric model inputs of a feature table (everything except keys, label and categories)."""
    skip = {"row_id", "resale_price", "price_per_sqm", "town", "flat_type", "storey_band", "flat_model", "street_name", "subzone", "planning_area", "region"}
    return [c for c, t in df.dtypes if c not in skip and t in ("int", "bigint", "double", "float")]


def build_feature_table(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Training feature table: one row per current sale."""
    return feature_table(spark, data_dir, load_current_sales(spark, data_dir), cfg)


def build_scoring_features(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Scoring feature table: one row per valuation request, no price."""
    req = read_table(spark, data_dir, "valuation_requests").withColumn("resale_price", F.lit(None).cast("double"))
    return feature_table(spark, data_dir, req, cfg, with_price=False)


MARKET_FEATURES = MARKET_COLUMNS
