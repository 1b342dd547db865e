"""Name matching: ranked lists to schools, amenities to directory places.

Name score of two names: lower-case, every non-alphanumeric character becomes
a space, tokens are sorted and joined by one space; the score is
``round_half_even(200 * L / (len a + len b))`` with ``L`` the length of the
longest common subsequence (0 when either name is empty). Key normalisation
runs as built-in expressions; the LCS length is a small vectorised helper
(bit-parallel LCS, Hyyroe 2004) applied to Arrow batches of candidate pairs.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.geo import haversine_km
from hedonic.operators.nearest import ROUND_SLACK, _block, _cells
from hedonic.session import broadcast_if_small
from hedonic.sources.tables import read_table

# A match scoring above this stops the search at the first such candidate.
STRONG_MATCH = 95
# Matches below this are still assigned but flagged as low confidence.
LOW_CONFIDENCE = 50
# Radius (km) within which directory places are candidates for an amenity.
CONFLATION_RADIUS_KM = 1.0
TOP_N = 50


def name_key(c: Column) -> Column:
    """Lower-case, non-alphanumerics to spaces, tokens sorted and joined by one space."""
    tokens = F.split(F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " ")), " ")
    tokens = F.filter(tokens, lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the characters of ``a``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def score_keys(a: str, b: str) -> int:
    if not a or not b:
        return 0
    x = 200.0 * lcs_length(a, b) / (len(a) + len(b))
    r = math.floor(x + 0.5)
    if r - x == 0.5 and r % 2 == 1:
        r -= 1
    return int(r)


@F.pandas_udf(T.IntegerType())
def name_score_keys(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([score_keys(x, y) for x, y in zip(a.fillna(""), b.fillna(""))], dtype="int32")


def name_score(a: Column, b: Column) -> Column:
    """Name score of two raw names (0-100)."""
    return name_score_keys(name_key(a), name_key(b))


# ---------------------------------------------------------------- ranked lists

def rankings(school_rankings: DataFrame) -> DataFrame:
    """Ranked-list entries, exact copies removed, with their value (index score or registered per vacancy)."""
    df = school_rankings.dropDuplicates(["list_name", "entry_no"])
    ratio = F.when(F.col("vacancy") != 0, F.col("registered") / F.col("vacancy"))
    return df.withColumn("value", F.when(F.col("list_name") == "index_ranking", F.col("score")).otherwise(ratio))


def top_n_by_ratio(school_rankings: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` entries of each phase list by registrations per vacancy (ties by entry number)."""
    df = rankings(school_rankings).where(F.col("list_name").startswith("phase_") & F.col("value").isNotNull())
    w = Window.partitionBy("list_name").orderBy(F.desc("value"), F.asc("entry_no"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "list_name", "rank", "entry_no", "school", F.col("value").alias("ratio"))


def fuzzy_rank_join(school_rankings: DataFrame, schools: DataFrame) -> DataFrame:
    """Give each entry's value to its best-matching school; one row per (list, school) that received one.

    Both inputs are fixed-size reference lists (hundreds of rows); every entry
    is scored against every school of the school list (broadcast under the row
    bound), which is what an exact best match needs.
    """
    entries = rankings(school_rankings).withColumn("ekey", name_key(F.col("school")))
    cand = schools.select("poi_id", name_key(F.col("name")).alias("skey"))
    pairs = entries.crossJoin(broadcast_if_small(cand)).withColumn("match_score", name_score_keys(F.col("ekey"), F.col("skey")))
    best_w = Window.partitionBy("list_name", "entry_no").orderBy(F.desc("match_score"), F.asc("poi_id"))
    best = pairs.withColumn("r", F.row_number().over(best_w)).where(F.col("r") == 1)
    win_w = Window.partitionBy("list_name", "poi_id").orderBy(F.desc("entry_no"))
    won = best.withColumn("r2", F.row_number().over(win_w)).where(F.col("r2") == 1)
    return won.select("list_name", "poi_id", "entry_no", "school", "value", "match_score",
                      (F.col("match_score") < LOW_CONFIDENCE).alias("low_confidence"))


# ---------------------------------------------------------------- radius + name match

def within_radius_pairs(left: DataFrame, right: DataFrame, radius_km: float, same_key: str | None = None) -> DataFrame:
    """Pairs (left, right) with rounded distance at most ``radius_km``, via a grid-cell equi-join.

    ``left`` has ``l_id, l_lat, l_lng``, ``right`` has ``r_id, r_lat, r_lng``
    (plus ``same_key`` on both sides when pairs must share it). The cell size
    is the finest whose 3 x 3 block is guaranteed to hold every point within
    the radius at the largest latitude of ``left`` (one scalar of a small table).
    """
    max_abs_lat = left.agg(F.max(F.abs("l_lat"))).first()[0]
    if max_abs_lat is None:
        return left.join(right, F.lit(False))
    k = 1
    for level in range(20, 0, -1):
        cell = 360.0 / 2 ** level
        c_rad = math.radians(cell)
        far = min(max_abs_lat + 2 * cell, 90.0)
        s = math.sqrt(max(math.cos(math.radians(max_abs_lat)) * math.cos(math.radians(far)), 0.0)) * math.sin(c_rad / 2)
        guaranteed = min(6371.0088 * c_rad, 2 * 6371.0088 * math.asin(min(s, 1.0)))
        if guaranteed > radius_km + ROUND_SLACK:
            k = level
            break
    n_lng = 2 ** k
    cell = 360.0 / n_lng
    lx, ly = _cells(F.col("l_lat"), F.col("l_lng"), cell, n_lng)
    rx, ry = _cells(F.col("r_lat"), F.col("r_lng"), cell, n_lng)
    probes = left.where(F.col("l_lat").isNotNull() & F.col("l_lng").isNotNull()).select(
        "*", F.explode(_block(lx, ly, n_lng)).alias("cell")).select("*", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy")).drop("cell")
    cells = right.where(F.col("r_lat").isNotNull() & F.col("r_lng").isNotNull()).withColumns({"cx": rx, "cy": ry})
    keys = ["cx", "cy"] + ([same_key] if same_key else [])
    pairs = probes.join(cells, keys).drop("cx", "cy")
    pairs = pairs.withColumn("km", haversine_km(F.col("l_lat"), F.col("l_lng"), F.col("r_lat"), F.col("r_lng")))
    return pairs.where(F.col("km") <= radius_km)


def place_conflation(amenities: DataFrame, places: DataFrame, radius_km: float = CONFLATION_RADIUS_KM) -> DataFrame:
    """Best-named directory place of the amenity's category within the radius.

    Among candidates scoring above 95 the smallest ``place_id`` wins; otherwise
    the highest score, ties to the smallest ``place_id``. Amenities without a
    candidate (or without coordinates) get nulls.
    """
    am = amenities.where(F.col("family").isin("hawker", "malls"))
    left = am.select(F.col("poi_id").alias("l_id"), F.col("family").alias("category"), F.col("lat").alias("l_lat"),
                     F.col("lng").alias("l_lng"), name_key(F.col("name")).alias("akey"))
    right = places.select(F.col("place_id").alias("r_id"), "category", F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"),
                          name_key(F.col("name")).alias("pkey"))
    pairs = within_radius_pairs(left, right, radius_km, "category")
    scored = pairs.withColumn("score", name_score_keys(F.col("akey"), F.col("pkey")))
    strong = F.col("score") > STRONG_MATCH
    order = Window.partitionBy("l_id").orderBy(F.desc(strong), F.when(strong, F.col("r_id")).asc_nulls_last(),
                                               F.desc("score"), F.asc("r_id"))
    best = scored.withColumn("r", F.row_number().over(order)).where(F.col("r") == 1).select(
        F.col("l_id").alias("poi_id"), F.col("r_id").alias("place_id"), "score")
    info = places.select("place_id", F.col("name").alias("place_name"), "rating", "user_ratings_total")
    return am.select("poi_id", "family", "name").join(best, "poi_id", "left").join(info, "place_id", "left").select(
        "poi_id", "family", "name", "place_id", "place_name", F.col("score").cast("int").alias("score"), "rating",
        "user_ratings_total")


# ---------------------------------------------------------------- jobs

def top_n_by_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 entries of each phase list by registrations per vacancy."""
    return top_n_by_ratio(read_table(spark, data_dir, "school_rankings"))


def fuzzy_rank_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked-list values assigned to the best-matching primary schools."""
    schools = read_table(spark, data_dir, "amenities").where(F.col("family") == "prisch")
    return fuzzy_rank_join(read_table(spark, data_dir, "school_rankings"), schools)


def place_conflation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory match of each food centre and mall, written as a table keyed by ``poi_id`` and read back."""
    from hedonic.session import work_path
    from hedonic.sources.stage_cache import files_signature, stage_key
    from hedonic.sources.tables import table_path

    key = stage_key(files_signature(spark, [table_path(data_dir, t) for t in ("amenities", "places")]), {"stage": "matches"})
    path = work_path(spark, "place_matches", key)
    write_match_table(place_conflation(read_table(spark, data_dir, "amenities"), read_table(spark, data_dir, "places")), path)
    return spark.read.parquet(path)


def write_match_table(matches: DataFrame, path: str) -> None:
    matches.write.mode("overwrite").parquet(path)
