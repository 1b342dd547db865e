"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are sorted by their rank in Gray code order, in which neighbours share
most bits. Nodes over consecutive fingerprints keep the bits that all of them share;
two nodes whose shared bits differ too often are pruned with all that lies below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from hedonic.llm.components import connect
from hedonic.session import reliable_checkpoint

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
SLICE = 1 << 16  # shingles, and pairs of nodes, that are held at once
FANOUT = 8
FINGERPRINTS_PER_TASK = 500_000


def fingerprint(text: str, shingle: int) -> int:
    """Each bit is set if it is in over half of the hashes of the text's word shingles; 0 without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in map(b" ".join, parts)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        ones += np.unpackbits(hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, *others: Column) -> DataFrame:
    """doc_id, ``others`` and fingerprint (as a signed number) of every row."""
    rows = docs.select("doc_id", *others, F.coalesce("text", F.lit("")).alias("text"))
    out = T.StructType([*rows.schema.fields[:-1], T.StructField("fingerprint", T.LongType())])
    names = out.names

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            yield pa.record_batch([*kept, pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())], names=names)

    return rows.mapInArrow(of_texts, out)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Places of codes in Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class Groups:
    """Components of numbered items, joined link by link."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (above := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = above


def link_codes(codes: np.ndarray, most_bits: int, lead: int) -> np.ndarray:
    """For distinct codes, the number of one that each is linked to, directly or over others, or its own.

    Links join codes that differ in at most ``most_bits`` bits, none of them among the leading ``lead``.
    """
    order = np.argsort(gray_rank(codes))
    full = np.uint64(2**64 - 1)
    levels = [(codes[order], np.full(len(codes), full))]  # bits of each node, and which of them all below share
    while len(levels[-1][0]) > 1:
        bits, shared = levels[-1]
        starts = np.arange(0, len(bits), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(bits | ~shared, starts), np.bitwise_or.reduceat(bits & shared, starts)
        levels.append((ones & zeros, ~(ones ^ zeros) & np.bitwise_and.reduceat(shared, starts)))
    leading = ~(full >> np.uint64(lead))
    groups = Groups(len(codes))
    below = np.arange(FANOUT)
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            groups.join(order[a], order[b])
            continue
        if len(a) > SLICE // FANOUT:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        bits, shared = levels[level - 1]
        a = np.repeat(a[:, None] * FANOUT + below, FANOUT, axis=1).ravel()
        b = np.tile(b[:, None] * FANOUT + below, FANOUT).ravel()
        real = (b < len(bits)) & (a <= b if level > 1 else a < b)
        a, b = a[real], b[real]
        differ = (bits[a] ^ bits[b]) & shared[a] & shared[b]
        near = (np.bitwise_count(differ) <= most_bits) & (differ & leading == 0)
        if near.any():
            waiting.append((level - 1, a[near], b[near]))
    return groups.root


def near_links(codes: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``most_bits`` differing bits.

    The 64 bits are cut into one block more than bits may differ, so two near codes
    agree on a whole block. Each code is sent out once per block, turned so that the
    block leads; codes with an equal leading block meet in one task, which searches
    them through the Gray-order index and returns a link per code at most.
    """
    lead = 64 // (most_bits + 1)
    tasks = max(1, -(-codes.count() * (most_bits + 1) // FINGERPRINTS_PER_TASK), codes.sparkSession.sparkContext.defaultParallelism)
    turns = F.array(*[F.lit(i * lead) for i in range(most_bits + 1)])
    spread = codes.select("fingerprint", F.explode(turns).alias("turn"))
    turned = F.expr("shiftleft(fingerprint, turn) | if(turn = 0, 0L, shiftrightunsigned(fingerprint, 64 - turn))")
    block = F.shiftrightunsigned(turned, 64 - lead)
    dealt = spread.select("turn", turned.alias("code"), F.pmod(F.xxhash64("turn", block), F.lit(tasks)).alias("task"))

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        turn, found = int(key[0]), group["code"].to_numpy().view(np.uint64)
        root = link_codes(found, most_bits, lead)
        joined = np.flatnonzero(root != np.arange(len(found)))
        back = lambda c: ((c >> np.uint64(turn)) | (c << np.uint64(64 - turn)) if turn else c).view(np.int64)
        return pd.DataFrame({"a": back(found[joined]), "b": back(found[root[joined]])})

    return dealt.groupBy("turn", "task").applyInPandas(linked, "a long, b long")


def with_roots(first: DataFrame, most_bits: int) -> DataFrame:
    """``first``, which has a row per distinct fingerprint, with the root of each one's group."""
    roots = connect(near_links(first.select("fingerprint"), most_bits))
    placed = first.join(roots, first["fingerprint"] == roots["node"], "left")
    return placed.select(*(first[c] for c in first.columns), F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits;
    component_id is the smallest doc_id that links reach. Texts with fewer words than
    ``shingle`` have one shingle; null texts and those without words have fingerprint
    zero and are linked like any other. Rows with a null doc_id are linked but never
    name a component that has other ids. Repeated rows each give a row; an empty
    table gives none; other columns are not read.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle))
    first = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    placed = with_roots(first, most_bits)
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = placed.join(named, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(component, "fingerprint").select("doc_id", digits, "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``.

    The row with the smallest doc_id stays; rows without an id come last, and a
    checksum of the whole row decides between equal ids. Rows that share an id, or
    have none, but differ in text are in groups of their own, so each group keeps one.
    """
    checksum = F.md5(F.to_json("row"))
    rows = docs.select(F.struct("*").alias("row"))
    marked = fingerprints(rows.select("row.doc_id", "row.text", "row"), shingle, checksum.alias("checksum"))
    equal = marked.groupBy("fingerprint", "doc_id", "checksum").agg(F.count("*").alias("n_rows"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "checksum", "n_rows")
    first = reliable_checkpoint(equal.groupBy("fingerprint").agg(F.min(order).alias("first")))
    staying = with_roots(first, most_bits).groupBy("root").agg(F.min("first").alias("first"))
    staying = reliable_checkpoint(staying.select("first.checksum", "first.n_rows"))
    summed = rows.withColumn("checksum", checksum)
    single, repeated = (summed.join(staying.where(which), "checksum", "left_semi") for which in ("n_rows = 1", "n_rows > 1"))
    return single.unionByName(repeated.dropDuplicates(["checksum"])).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
