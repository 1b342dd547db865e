"""Amenity preparation: corrections, rating tags and bins, station merging, feature names.

Amenity tables are small and of fixed size (hundreds of rows), so the windows
here (partitioned by family or by name) never see sale-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.sources.tables import SCHEMAS, read_table

AMENITY_COLUMNS = [f.name for f in SCHEMAS["amenities"].fields]

# Trust thresholds for a matched rating record.
MIN_MATCH_SCORE = 70          # fuzzy_score must be above this
MIN_REVIEWS_RATED = 5         # reviews above this make a rating usable
MIN_REVIEWS_ESTABLISHED = 15  # reviews above this make a place established
HIGH_RATING = 4.0             # rating above this is high

# Mall rating bins: (bin name, inclusive lower edge), tested top down; the rest go to 'lt_4_0'.
RATING_BINS = [("ge_4_5", 4.5), ("4_4", 4.4), ("4_3", 4.3), ("4_2", 4.2), ("4_1", 4.1), ("4_0", 4.0)]
LOWEST_BIN = "lt_4_0"
BIN_NAMES = [b for b, _ in RATING_BINS] + [LOWEST_BIN]

# Station lines with their own distance feature.
LINES = ["EW", "NS", "NE", "CC", "DT"]

# A station counts for a sale when it opened before this year ...
STATION_ALWAYS_KNOWN_BEFORE = 2004
# ... or when the sale year is later than its opening year minus this many years.
STATION_ANNOUNCE_YEARS = 5


# ---------------------------------------------------------------- corrections

def default_corrections(amenities: DataFrame) -> DataFrame:
    """Known data fixes, addressed by position within a family in ``poi_id`` order.

    The 95th mall gets coordinates (1.3670, 103.9644); the 140th station is an
    'mrt' station opened in 2011. Returns ``poi_id, column, value`` (value as text).
    """
    ranked = amenities.select(
        "poi_id", "family", F.row_number().over(Window.partitionBy("family").orderBy("poi_id")).alias("pos"))
    fixes = [
        ("malls", 95, "lat", "1.3670"),
        ("malls", 95, "lng", "103.9644"),
        ("station", 140, "kind", "mrt"),
        ("station", 140, "opening_year", "2011"),
    ]
    fix_df = amenities.sparkSession.createDataFrame(fixes, "family string, pos int, column string, value string")
    return ranked.join(F.broadcast(fix_df), ["family", "pos"]).select("poi_id", "column", "value")


def patch_cells(amenities: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite named cells of named rows; every other value stays as it was.

    ``corrections`` holds ``poi_id, column, value`` (value as text, cast to the
    column's type). A correction may set a cell that was null; one naming an
    unknown ``poi_id`` changes nothing.
    """
    types = dict(amenities.dtypes)
    patchable = [c for c in amenities.columns if c != "poi_id"]
    wide = corrections.groupBy("poi_id").agg(
        *[F.max(F.when(F.col("column") == c, F.lit(True))).alias(f"__set_{c}") for c in patchable],
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"__val_{c}") for c in patchable],
    )
    joined = amenities.join(F.broadcast(wide), "poi_id", "left")
    return joined.select(
        "poi_id",
        *[F.when(F.coalesce(F.col(f"__set_{c}"), F.lit(False)), F.col(f"__val_{c}").cast(types[c]))
          .otherwise(F.col(c)).alias(c) for c in patchable],
    ).select(*amenities.columns)


# ---------------------------------------------------------------- ratings

def high_rating(rating: Column, total: Column, score: Column) -> Column:
    return F.coalesce((score > MIN_MATCH_SCORE) & (total > MIN_REVIEWS_RATED) & (rating > HIGH_RATING), F.lit(False))


def established(total: Column, score: Column) -> Column:
    return F.coalesce((score > MIN_MATCH_SCORE) & (total > MIN_REVIEWS_ESTABLISHED), F.lit(False))


def rating_bin(rating: Column, total: Column, score: Column) -> Column:
    """Bin of a trusted rating; null when the rating is untrusted or missing."""
    trusted = (score > MIN_MATCH_SCORE) & (total > MIN_REVIEWS_RATED) & rating.isNotNull()
    expr = None
    for name, edge in RATING_BINS:
        expr = F.when(rating >= edge, F.lit(name)) if expr is None else expr.when(rating >= edge, F.lit(name))
    expr = expr.otherwise(F.lit(LOWEST_BIN))
    return F.when(F.coalesce(trusted, F.lit(False)), expr)


def rated_amenities(amenities: DataFrame, ratings: DataFrame, families=("hawker", "malls")) -> DataFrame:
    """Food centres and malls with their rating record (left join by ``poi_id``) and tags."""
    r = ratings.select("poi_id", "rating", "user_ratings_total", "fuzzy_score", "business_status")
    df = amenities.where(F.col("family").isin(*families)).join(r, "poi_id", "left")
    hr = high_rating(F.col("rating"), F.col("user_ratings_total"), F.col("fuzzy_score"))
    est = established(F.col("user_ratings_total"), F.col("fuzzy_score"))
    return df.withColumns({
        "high_rating": hr,
        "established": est,
        "tags": F.array_compact(F.array(F.when(hr, F.lit("highrating")), F.when(est, F.lit("established")))),
        "bin": F.when(F.col("family") == "malls", rating_bin(F.col("rating"), F.col("user_ratings_total"), F.col("fuzzy_score"))),
    })


def rating_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each food centre and mall with its rating record, tagged high-rating and/or established."""
    df = rated_amenities(read_table(spark, data_dir, "amenities"), read_table(spark, data_dir, "amenity_ratings"))
    return df.select("poi_id", "family", "name", "rating", "user_ratings_total", "fuzzy_score", "business_status",
                     "high_rating", "established", "tags")


def rating_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted mall ratings placed in seven bins; malls without a trusted rating are absent."""
    df = rated_amenities(read_table(spark, data_dir, "amenities"), read_table(spark, data_dir, "amenity_ratings"), ("malls",))
    return df.where(F.col("bin").isNotNull()).select("poi_id", "name", "rating", "bin")


def patch_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenities with the default corrections applied."""
    amenities = read_table(spark, data_dir, "amenities")
    return patch_cells(amenities, default_corrections(amenities))


# ---------------------------------------------------------------- stations

def consolidate_stations(amenities: DataFrame) -> DataFrame:
    """Merge station rows sharing (name, kind): lines joined in ``poi_id`` order, mean position, earliest year."""
    st = amenities.where(F.col("family") == "station")
    grouped = st.groupBy("name", "kind").agg(
        F.min("poi_id").alias("poi_id"),
        F.sort_array(F.collect_list(F.when(F.col("codes").isNotNull(), F.struct("poi_id", "codes")))).alias("parts"),
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
        F.min("opening_year").alias("opening_year"),
    )
    codes = F.array_join(F.transform("parts", lambda p: p["codes"]), "/")
    codes = F.when(F.size("parts") > 0, codes)
    out = grouped.select("poi_id", "name", "kind", codes.alias("codes"), "lat", "lng", "opening_year")
    n_lines = F.when(F.col("codes").isNull() | (F.col("codes") == ""), F.lit(0)).otherwise(F.size(F.split("codes", "/")))
    return out.withColumns({
        "n_lines": n_lines.cast("int"),
        "interchange": n_lines > 1,
        **{f"on_{line.lower()}": F.coalesce(F.col("codes").contains(line), F.lit(False)) for line in LINES},
    })


def consolidate_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations merged by name and kind."""
    return consolidate_stations(read_table(spark, data_dir, "amenities"))


def station_known(opening_year: Column, sale_year: Column) -> Column:
    """Could buyers know of the station in the sale year?"""
    return (opening_year.isNull() | (opening_year < STATION_ALWAYS_KNOWN_BEFORE)
            | (sale_year > opening_year - STATION_ANNOUNCE_YEARS))


# ---------------------------------------------------------------- feature names

def abbreviation(name: Column) -> Column:
    """Initials of capitalised tokens plus numeric tokens; a name without a space is kept whole."""
    tokens = F.split(name, " ")
    parts = F.transform(tokens, lambda t: F.when(t.rlike("^[0-9]+$"), t)
                        .when(F.substring(t, 1, 1).rlike("^[A-Z]$"), F.substring(t, 1, 1)).otherwise(F.lit("")))
    return F.when(~name.contains(" "), name).otherwise(F.array_join(parts, ""))


def feature_dictionary(amenities: DataFrame) -> DataFrame:
    """A short, unique, safe feature name for every amenity.

    Within a family the smallest ``poi_id`` keeps a shared abbreviation and the
    others get ``V<poi_id>`` appended; characters outside A-Z, a-z, 0-9 are dropped.
    """
    df = amenities.select("poi_id", "family", "name", abbreviation(F.col("name")).alias("abbr"))
    first = F.min("poi_id").over(Window.partitionBy("family", "abbr"))
    named = F.when(F.col("poi_id") == first, F.col("abbr")).otherwise(F.concat("abbr", F.lit("V"), F.col("poi_id").cast("string")))
    label = F.regexp_replace(named, "[^A-Za-z0-9]", "")
    return df.select("poi_id", "family", "name", label.alias("label")).withColumn(
        "column", F.concat("family", F.lit("_"), "label"))


def feature_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature name of every amenity; the mapping (family, name, label, column) is also written as a table."""
    from hedonic.session import work_path
    from hedonic.sources.stage_cache import files_signature, stage_key
    from hedonic.sources.tables import table_path

    names = feature_dictionary(read_table(spark, data_dir, "amenities"))
    key = stage_key(files_signature(spark, [table_path(data_dir, "amenities")]), {"stage": "feature_dictionary"})
    write_feature_dictionary(names, work_path(spark, "feature_dictionary", key))
    return names


def write_feature_dictionary(dictionary: DataFrame, path: str) -> None:
    dictionary.select("family", "name", "label", "column").write.mode("overwrite").parquet(path)


def select_landmarks(amenities: DataFrame, ratings: DataFrame) -> DataFrame:
    """Amenities that earn their own distance column: established food centres, malls rated 4.4 or more."""
    rated = rated_amenities(amenities, ratings)
    trusted_mall = (F.col("fuzzy_score") > MIN_MATCH_SCORE) & (F.col("user_ratings_total") > MIN_REVIEWS_RATED) & (F.col("rating") >= 4.4)
    chosen = rated.where(
        ((F.col("family") == "hawker") & F.col("established"))
        | ((F.col("family") == "malls") & F.coalesce(trusted_mall, F.lit(False))))
    names = feature_dictionary(amenities).select("poi_id", "column")
    return chosen.join(names, "poi_id").select("poi_id", "family", "name", "column")


def select_landmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen landmark amenities and their feature names."""
    return select_landmarks(read_table(spark, data_dir, "amenities"), read_table(spark, data_dir, "amenity_ratings"))
