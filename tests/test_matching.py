"""Names matched to directory places and schools, against plain comparisons of all pairs."""

import math
import re

from hedonic.operators.matching import fuzzy_rank_join_job, lcs_length, place_conflation_job
from hedonic.sources.tables import read_table


def key(name):
    return " ".join(sorted(re.sub("[^a-z0-9]", " ", (name or "").lower()).split()))


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def score(a, b, common):
    return round(200 * common(a, b) / (len(a) + len(b))) if a and b else 0


def km(a, b):
    if None in (a.lat, a.lng, b.lat, b.lng):
        return math.inf
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lng - a.lng) / 2) ** 2
    return round(2 * 6371.0088 * math.asin(math.sqrt(h)), 4)


def test_places_match_plain_search(spark, sf_small):
    places = read_table(spark, sf_small, "places").where("category in ('hawker', 'malls')").collect()
    found = {r.poi_id: (r.place_id, r.score) for r in place_conflation_job(spark, sf_small).collect()}
    amenities = read_table(spark, sf_small, "amenities").where("family in ('hawker', 'malls')").collect()
    assert len(found) == len(amenities)
    for a in amenities:
        near = [p for p in places if p.category == a.family and km(a, p) <= 1]
        scored = [(score(key(a.name), key(p.name), longest_common), p.place_id) for p in near]
        strong = [(s, i) for s, i in scored if s > 95]
        best = min(strong, key=lambda x: x[1]) if strong else min(scored, key=lambda x: (-x[0], x[1]), default=(None, None))
        assert found[a.poi_id] == best[::-1], a


def test_ranked_schools_match_plain_search(spark, sf_small):
    schools = [(r.poi_id, key(r.name)) for r in read_table(spark, sf_small, "amenities").where("family = 'prisch'").collect()]
    expected = {}
    for e in read_table(spark, sf_small, "school_rankings").distinct().orderBy("entry_no").collect():
        best, poi_id = min((-score(key(e.school), name, lcs_length), poi_id) for poi_id, name in schools)
        ratio = e.registered / e.vacancy if e.vacancy and e.registered is not None else None
        expected[e.list_name, poi_id] = (e.entry_no, e.score if e.list_name == "index_ranking" else ratio, -best, -best < 50)
    found = fuzzy_rank_join_job(spark, sf_small).collect()
    assert {(r.list_name, r.poi_id): (r.entry_no, r.value, r.match_score, r.low_confidence) for r in found} == expected
    assert len(found) == len(expected)
