"""Token counts of whole texts by byte-pair merging with a heap and a linked list.

The count of a text equals its initial byte symbols minus the merges that apply,
so no token identifiers are produced.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split of the byte-level scheme; white space is the Unicode property.
SPACE = r"\p{White_Space}"
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"
)

# Words whose counts one Python worker remembers; twice as many are held at most.
REMEMBERED_WORDS = 300_000


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, with its byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeCounter:
    """Counts tokens by one vocabulary file's merge list. Small (one vocabulary), so it is broadcast."""

    def __init__(self, vocabulary_json: str):
        model = json.loads(vocabulary_json)
        vocab = model["model"]["vocab"]
        self.start = [0] * 256
        for letter, byte in byte_letters().items():
            self.start[byte] = vocab[letter]
        self.width = max(vocab.values()) + 1
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left] * self.width + vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.added = [t["content"] for t in model.get("added_tokens") or []]
        self.recent: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "specials")} | {"recent": {}, "older": {}}

    @cached_property
    def words(self) -> regex.Pattern:
        return regex.compile(SPLIT)

    @cached_property
    def specials(self) -> regex.Pattern | None:
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None

    def symbols_left(self, piece: bytes) -> int:
        """Symbols of one piece after all merges: the lowest-rank adjacent pair merges first, leftmost on ties."""
        n = left = len(piece)
        if n == 1:
            return 1
        rank, width = self.rank.get, self.width
        symbol = [self.start[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i in range(n - 1) if (r := rank(symbol[i] * width + symbol[i + 1])) is not None]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), n)
            j = after[i]
            if symbol[i] < 0 or j >= n or rank(symbol[i] * width + symbol[j]) != r:
                continue  # an earlier merge took one of the two
            symbol[i], symbol[j] = self.merged[r], -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(symbol[i] * width + symbol[k])) is not None:
                    heappush(heap, r * n + i)
            if (h := before[i]) >= 0 and (r := rank(symbol[h] * width + symbol[i])) is not None:
                heappush(heap, r * n + h)
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text; an added token's string inside it counts as one."""
        parts = self.specials.split(text) if self.specials else [text]
        total, recent, older = len(parts) - 1, self.recent, self.older
        for part in parts:
            for match in self.words.finditer(part):
                word = match[0]
                n = recent.get(word)
                if n is None:
                    n = older.get(word) or self.symbols_left(word.encode())
                    if len(word) <= 64:
                        recent[word] = n
                        if len(recent) >= REMEMBERED_WORDS:
                            self.older = older = recent
                            self.recent = recent = {}
                total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``vocabulary`` is the path of a byte-level BPE file, read once where the job is started.
    A null text counts as empty: no bytes, no tokens. Repeated rows each give a
    row; an empty table gives none; other columns are not read.
    """
    spark = docs.sparkSession
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(MergeCounter(file.read()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            tokens = pa.array([counter.count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], tokens], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    out = T.StructType([rows.schema["doc_id"], rows.schema["n_bytes"], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(counted, out).withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, marking those beyond a 512-token context."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
