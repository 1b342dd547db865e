"""The grid nearest search equals brute force, also near the poles and across the antimeridian."""

import random

from pyspark.sql import functions as F

from hedonic.functions.geo import haversine_km_py
from hedonic.operators.matching import within_radius_pairs
from hedonic.operators.nearest import nearest_by_group


def brute(locs, pois, groups, radius=None, eligible=None):
    out = {}
    for lid, la, ln, yr in locs:
        if la is None or ln is None:
            continue
        for g in groups:
            cands = []
            for pid, pg, pa, pn, oy in pois:
                if pg != g or pa is None or (eligible and not eligible(yr, oy)):
                    continue
                cands.append((round(haversine_km_py(la, ln, pa, pn), 4), pid))
            if cands:
                km, pid = min(cands)
                n = sum(1 for d, _ in cands if radius is not None and d <= radius)
                out[(lid, g)] = (pid, km, n)
    return out


def make(rng, n_loc, n_poi, lat_range, lng_range):
    locs = [(i, rng.uniform(*lat_range), rng.uniform(*lng_range), rng.choice([1990, 2005, 2020])) for i in range(n_loc)]
    locs.append((n_loc, None, None, 2000))  # a location without coordinates
    locs.append((n_loc + 1, locs[0][1], locs[0][2], locs[0][3]))  # a repeated location
    pois = [(100 + j, rng.choice(["a", "b"]), rng.uniform(*lat_range), rng.uniform(*lng_range), rng.choice([None, 1995, 2010]))
            for j in range(n_poi)]
    pois.append((999, "a", None, None, None))  # an amenity without coordinates
    return locs, pois


def run(spark, locs, pois, groups, radius=None, eligible=None):
    ldf = spark.createDataFrame(locs, "id long, lat double, lng double, yr int")
    pdf = spark.createDataFrame(pois, "poi_id long, grp string, p_lat double, p_lng double, oy int")
    elig = (lambda df: F.col("oy").isNull() | (F.col("yr") > F.col("oy"))) if eligible else None
    found = nearest_by_group(ldf, pdf, ["lat", "lng", "yr"], groups, eligible=elig, count_within_km=radius)
    res = ldf.join(found, ["lat", "lng", "yr"]).collect()
    return {(r["id"], r["grp"]): (r["poi_id"], r["km"], r["n_within"] if radius is not None else 0) for r in res}


def test_city_scale_matches_brute_force(spark):
    rng = random.Random(3)
    locs, pois = make(rng, 300, 120, (1.25, 1.47), (103.6, 104.0))
    got = run(spark, locs, pois, ["a", "b", "c"], radius=1.0)
    assert got == brute(locs, pois, ["a", "b", "c"], radius=1.0)


def test_world_scale_with_gate_matches_brute_force(spark):
    rng = random.Random(5)
    locs, pois = make(rng, 150, 60, (-85.0, 85.0), (-180.0, 180.0))
    # Points straddling the antimeridian and near a pole.
    locs += [(500, 10.0, 179.99, 2020), (501, 89.9, 0.0, 2020)]
    pois += [(2000, "a", 10.0, -179.99, None), (2001, "b", 89.95, 170.0, None)]
    def elig(yr, oy):
        return oy is None or yr > oy
    got = run(spark, locs, pois, ["a", "b"], eligible=True)
    exp = brute(locs, pois, ["a", "b"], eligible=elig)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in exp.items()}


def test_radius_pairs_match_brute_force(spark):
    rng = random.Random(7)
    left = [(i, rng.uniform(1.25, 1.47), rng.uniform(103.6, 104.0)) for i in range(80)]
    right = [(j, rng.uniform(1.25, 1.47), rng.uniform(103.6, 104.0)) for j in range(400)]
    ldf = spark.createDataFrame(left, "l_id long, l_lat double, l_lng double")
    rdf = spark.createDataFrame(right, "r_id long, r_lat double, r_lng double")
    got = {(r["l_id"], r["r_id"]) for r in within_radius_pairs(ldf, rdf, 1.0).collect()}
    exp = {(a, b) for a, la, lo in left for b, ra, ro in right if round(haversine_km_py(la, lo, ra, ro), 4) <= 1.0}
    assert got == exp
