"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only piece lengths are shuffled. Pieces
are placed by the sum-of-squares rule: each goes where the squared counts of open
sequences per remaining gap become smallest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hedonic.llm.tokens import byte_letters, default_vocabulary
from hedonic.session import reliable_checkpoint

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces that one task packs: larger groups fill sequences better, and each piece takes about 50 bytes.
PIECES_PER_GROUP = 500_000
# Rounds in which sequences with a gap are opened again and their pieces placed anew.
REPACK_ROUNDS = 4


def read_encoding(vocabulary_json: str) -> tiktoken.Encoding:
    """A byte-level BPE file as an encoder; its token ids must follow the merge order, as is usual."""
    model = json.loads(vocabulary_json)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in model.get("added_tokens") or []}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts.

    The fast encoder's time grows with the square of a run's length, and blank runs
    exhaust its stack, so texts with very long runs, blank or not, go to the slower one.
    Both give the same ids.
    """

    WINDOW = 2048

    def __init__(self, vocabulary_json: str):
        self.vocabulary_json = vocabulary_json
        self.fast = read_encoding(vocabulary_json)

    @cached_property
    def steady(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary_json)

    def ids(self, text: str) -> np.ndarray:
        windows = range(0, len(text) - self.WINDOW + 1, self.WINDOW)
        # A run of two windows' length fills one of them, which then has no second word.
        if any(len(text[at : at + self.WINDOW].split(None, 1)) < 2 for at in windows):
            return np.array(self.steady.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """One pass of the sum-of-squares rule: the sequence number of each piece, and how many there are.

    Moving a sequence from gap g to g - s changes the sum of squares by
    2 * (open[g - s] - open[g]) + 2; filling one up, or starting one, changes a
    single count. Ties go to the smallest gap.
    """
    open_count = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, used, never = np.empty(len(lengths), np.int64), 0, np.int64(1) << 60
    for i, size in enumerate(lengths.tolist()):
        now = open_count[size:]
        change = np.where(now > 0, 2 * (open_count[: capacity + 1 - size] - now) + 2, never)
        if now[0]:
            change[0] = 1 - 2 * now[0]
        best = int(change.argmin())
        if change[best] <= (2 * open_count[capacity - size] + 1 if size < capacity else 0):
            gap = size + best
            chosen = members[gap].pop()
            open_count[gap] -= 1
        else:
            gap, chosen, used = capacity, used, used + 1
        sequence[i] = chosen
        if gap > size:
            members[gap - size].append(chosen)
            open_count[gap - size] += 1
    return sequence, used


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each piece: longest pieces first, then gappy sequences are packed anew."""
    result, done = np.empty(len(lengths), np.int64), 0
    left = np.argsort(-lengths, kind="stable")
    for slack in range(REPACK_ROUNDS):
        sequence, used = place(lengths[left], capacity)
        result[left] = done + sequence
        filled = np.bincount(sequence, lengths[left], minlength=used) >= capacity - slack
        number = np.cumsum(filled) - 1 + done
        kept = filled[sequence]
        if slack == REPACK_ROUNDS - 1 or kept.all():
            break
        result[left[kept]] = number[sequence[kept]]
        done, left = done + int(filled.sum()), left[~kept]
    return result


def pieces_of(docs: DataFrame, vocabulary_json: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece; the first piece takes what is left over."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, text in enumerate(batch["text"]):
                ids = np.append(encoder.ids(text.as_py()), end_id).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((at, piece, start, end - start, crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    out = T.StructType([rows.schema["doc_id"], T.StructField("piece", T.IntegerType())])
    for name in ("start", "length", "ids_crc32"):
        out.add(name, T.LongType())
    return rows.mapInArrow(cut, out)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, one row per piece.

    A document is its token ids and ``end_id``; only longer ones are cut. Columns:
    doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset
    (the place in the sequence, without gaps). A null text counts as empty and
    gives a piece that holds ``end_id`` alone. Repeated rows are packed each;
    an empty table gives none; other columns are not read.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        found = reliable_checkpoint(pieces_of(docs, file.read(), capacity, end_id))
    groups = max(1, -(-found.count() // PIECES_PER_GROUP))

    def packed(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row", ignore_index=True)
        pieces["sequence_id"] = pack(pieces["length"].to_numpy(), capacity) * groups + pieces["row"].iloc[0] % groups
        pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces.drop(columns="row")

    out = T.StructType([*found.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    # The checkpoint fixes the rows' numbers, which deal them evenly, repeated ones too.
    numbered = found.withColumn("row", F.monotonically_increasing_id())
    return numbered.groupBy((F.col("row") % groups).alias("pack_group")).applyInPandas(packed, out)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 1024-token training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
