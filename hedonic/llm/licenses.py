"""License texts inside documents, found by patience alignment.

Words that occur once in both a passage and a license template are anchors; their
longest run in common order is kept, and the gaps between them are aligned likewise.
Coverage is the share of the template's words that the alignment matches.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"\w+")
SHORT = 20  # words; a shorter notice must name its license exactly
COMMON = frozenset("a is licensed released terms the this under version work".split())  # these name no license


def license_notices() -> dict[str, str]:
    """Common license notices and the opening terms of common licenses, by name."""
    return json.loads(Path(__file__).with_name("license_notices.json").read_text(encoding="utf-8"))


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[i] = at[pile - 1] if pile else -1
        tops[pile : pile + 1], at[pile : pile + 1] = [b], [i]
    i, run = at[-1] if at else -1, []
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched places (in text, in template), both rising."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: j for j, w in enumerate(template[b:b_end], b) if in_template[w] == 1}
        anchors = longest_rising([(i, place[w]) for i, w in enumerate(text[a:a_end], a) if w in place and in_text[w] == 1])
        if anchors:
            matched += anchors
            starts = [(a, b), *((i + 1, j + 1) for i, j in anchors)]
            gaps += [(i, k, j, m) for (i, j), (k, m) in zip(starts, [*anchors, (a_end, b_end)])]
    return sorted(matched)


def names_license(pairs: list[tuple[int, int]], template: list[str]) -> bool:
    """True if all words that name the license are matched, without other words of the text between them."""
    naming = {j for j, word in enumerate(template) if word not in COMMON}
    places = [i for i, j in pairs if j >= min(naming, default=0)]
    return naming <= {j for _, j in pairs} and places[-1] - places[0] < len(places)


def passages(words: list[str], places: dict[str, list[int]], template: list[str], least: float) -> Iterator[tuple[int, int, int]]:
    """(matched words, first place, place after the last) of each passage that covers enough of a template.

    A passage with coverage of ``least`` misses few template words, so it holds one of
    any larger number of them. The passages around all places of the rarest ones are
    aligned; each may have a quarter more words than the template. In a template of
    few words, the one that is missing or added can name another license, so there
    the naming words must match exactly.
    """
    size = len(template)
    needed = max(1, math.ceil(least * size))
    rarest = sorted(range(size), key=lambda j: (len(places.get(template[j], ())), j))[: size - needed + 1]
    slack = size // 4 + 1
    for start in sorted({i - j for j in rarest for i in places.get(template[j], ())}):
        low = max(0, start - slack)
        pairs = align(words[low : start + size + slack], template)
        if len(pairs) >= needed and (size >= SHORT or names_license(pairs, template)):
            yield len(pairs), low + pairs[0][0], low + pairs[-1][0] + 1


def without_overlap(hits: list[tuple[str, float, int, int, int]], n_words: int) -> list[tuple[str, float, int, int, int]]:
    """Of overlapping passages the one with most matched words, then the largest coverage, then the earliest."""
    taken, kept = bytearray(n_words), []
    for hit in sorted(hits, key=lambda h: (-h[2], -h[1], h[3], h[4], h[0])):
        first, end = hit[3:]
        if not any(taken[first:end]):
            taken[first:end] = b"\1" * (end - first)
            kept.append(hit)
    return sorted(kept, key=lambda h: h[3])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """Each license passage of a document: doc_id, license, coverage, matched_words, first_word, end_word.

    Whole texts are searched for every template; upper case and punctuation do not
    count. A passage covers at least ``least`` of its template; of passages that overlap,
    as for licenses that differ in a word, the best match stays. Words are counted from 0. Null and empty texts hold no
    license, so give no row, as does an empty table. Repeated rows each give theirs;
    other columns are not read.
    """
    known = {name: WORD.findall(text.lower()) for name, text in (templates or license_notices()).items()}
    known = {name: words for name, words in known.items() if words}
    vocabulary = frozenset(word for words in known.values() for word in words)

    def found(text: str) -> list[tuple[str, float, int, int, int]]:
        words, hits = WORD.findall(text.lower()), []
        places = defaultdict(list)
        for i, word in enumerate(words):
            if word in vocabulary:
                places[word].append(i)
        for name, template in known.items():
            held = sum(word in places for word in template)
            if held >= least * len(template):
                hits += [(name, hit[0] / len(template), *hit) for hit in passages(words, places, template, least)]
        return without_overlap(hits, len(words))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch["text"]) for hit in found(text.as_py())]
            at, names, coverage, *places = zip(*rows) if rows else [()] * 6
            columns = [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(coverage, pa.float64())]
            yield pa.record_batch([*columns, *(pa.array(p, pa.int64()) for p in places)], names=out.names)

    rows = docs.select("doc_id", "text").where(F.length("text") > 0)
    out = T.StructType([rows.schema["doc_id"], T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType())])
    for name in ("matched_words", "first_word", "end_word"):
        out.add(name, T.LongType())
    return rows.mapInArrow(scanned, out)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common licenses in all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
