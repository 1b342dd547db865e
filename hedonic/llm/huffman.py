"""Token ids of documents in compact files, by canonical length-limited Huffman codes.

The code is made from the counts of all ids. Documents are written in order, each a block
that decodes on its own. Every ``SEGMENT`` ids a block notes its bit offset, so that all
segments are decoded side by side, one table look-up per id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hedonic.llm.packing import Encoder
from hedonic.llm.tokens import default_vocabulary
from hedonic.session import broadcast_if_small, fresh_work_path

# Ids between two noted bit offsets.
SEGMENT = 128
# Ids that are coded or decoded at once; more only if a single document has more.
IDS_AT_ONCE = 1 << 19
# Ids that one task sorts.
IDS_PER_TASK = 1 << 24


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits per symbol of the best prefix code without codes over ``longest`` bits, by package-merge.

    All ``counts`` are positive. Going down the levels, packages taken at one level are
    pairs of the cheapest items of the next; each time a symbol is taken its code grows by a bit.
    """
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    if len(weights) == 1:
        return np.ones(1, np.int64)
    is_symbol, items = [], weights
    for level in range(longest):
        is_symbol.append(np.ones(len(weights), bool) if level == 0 else merged_symbol)
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        ranked = np.argsort(both, kind="stable")
        items, merged_symbol = both[ranked], ranked < len(weights)
    lengths, taken = np.zeros(len(weights), np.int64), 2 * len(weights) - 2
    for symbols in reversed(is_symbol):
        own = int(symbols[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    result = np.empty_like(lengths)
    result[order] = lengths
    return result


class Codebook:
    """The canonical code: shorter codes first, then smaller ids. Model-sized, so it goes to every task."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        ends = np.cumsum(1 << (self.longest - self.lengths))
        self.codes = (ends - (1 << (self.longest - self.lengths))) >> (self.longest - self.lengths)

    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length at the place of each id."""
        size = int(self.ids.max(initial=0)) + 1
        codes, lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.ids], lengths[self.ids] = self.codes, self.lengths
        return codes, lengths

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length for every value of the next ``longest`` bits."""
        spans = 1 << (self.longest - self.lengths)
        spare = (1 << self.longest) - int(spans.sum())
        fill = lambda values: np.concatenate([np.repeat(values, spans), np.zeros(spare, values.dtype)])
        return fill(self.ids), fill(self.lengths)


def write_bits(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of documents with ``sizes`` ids each, every document from a new 32-bit word on.

    Returns the words, each document's number of them, and the noted offsets: the bits
    of a document before each of its segments but the first.
    """
    bits = lengths[ids]
    before = np.append(0, np.cumsum(bits, dtype=np.int64))
    firsts = np.cumsum(sizes) - sizes
    taken = before[firsts + sizes] - before[firsts]
    n_words = -(-taken // 32)
    opening = 32 * (np.cumsum(n_words) - n_words)
    starts = before[:-1] + np.repeat(opening - before[firsts], sizes)
    # A code begins in one word and may run on into the next.
    placed = codes[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
    word = starts >> 5
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(n_words.sum()) + 1, np.uint32)
    if len(heads):
        joined = np.bitwise_or.reduceat(placed, heads)
        words[word[heads]] = joined >> np.uint64(32)
        words[word[heads] + 1] |= (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    document, nth = segments_of(sizes)
    later = nth > 0
    offsets = starts[(firsts[document] + SEGMENT * nth)[later]] - opening[document[later]]
    return words[:-1].astype("<u4"), n_words, offsets.astype("<u4")


def segments_of(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document of each segment, and the segment's number there."""
    count = -(-sizes // SEGMENT)
    document = np.repeat(np.arange(len(sizes)), count)
    return document, np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)


def read_bits(words: np.ndarray, n_words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, book: "Codebook") -> np.ndarray:
    """All ids of documents written by ``write_bits``: step by step the next id of every segment."""
    words = np.append(words, np.zeros(2, np.uint32)).astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    document, nth = segments_of(sizes)
    at = 32 * (np.cumsum(n_words) - n_words)[document]
    at[nth > 0] += offsets
    left = np.minimum(SEGMENT, sizes[document] - SEGMENT * nth)
    longest_first = np.argsort(-left, kind="stable")
    at, place = at[longest_first], ((np.cumsum(sizes) - sizes)[document] + SEGMENT * nth)[longest_first]
    running = len(left) - np.cumsum(np.bincount(left, minlength=SEGMENT + 1))  # segments with more than so many ids
    out = np.empty(int(sizes.sum()), np.uint32)
    ids, lengths = book.table
    for step in range(SEGMENT):
        n = running[step]
        if not n:
            break
        at, place = at[:n], place[:n]
        ahead = (pairs[at >> 5] >> (64 - book.longest - (at & 31)).astype(np.uint64)) & np.uint64((1 << book.longest) - 1)
        out[place + step] = ids[ahead]
        at = at + lengths[ahead]
    return out


def numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes as one array of numbers, and how many of them each row has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    width = np.dtype(kind).itemsize
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.empty(0, kind), np.diff(ends)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind), np.diff(ends) // width


def binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows hold ``sizes`` of the ``values`` each."""
    ends = np.append(0, np.cumsum(sizes)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def ranges(sizes: np.ndarray) -> Iterator[slice]:
    """Rows in a row that hold ``IDS_AT_ONCE`` ids together, or one row with more."""
    ends, at = np.append(0, np.cumsum(sizes)), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + IDS_AT_ONCE, "right")) - 1)
        yield slice(at, to)
        at = to


def tokenize(docs: DataFrame, vocabulary_json: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and ids of every row: its whole text's token ids, then ``end_id``, as numbers of ``kind``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids = pa.array([np.append(encoder.ids(t.as_py()), end_id).astype(kind).tobytes() for t in batch["text"]], pa.binary())
            yield pa.record_batch([batch["doc_id"], ids], names=["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def count_ids(rows: DataFrame, kind: str) -> DataFrame:
    """id and n, how often it occurs; summed up in each task first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids, sizes = numbers(batch["ids"], kind)
            ends = np.append(0, np.cumsum(sizes))
            for some in ranges(sizes):
                found = np.bincount(ids[ends[some.start] : ends[some.stop]])
                if len(found) > len(total):
                    found, total = total, found
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    return rows.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_ids(rows: DataFrame, path: str, kind: str = "<u4") -> None:
    """Write doc_id and ids (numbers of ``kind``) of ``rows`` to the new folder ``path``, in ascending order of doc_id.

    The folder holds two tables: ``codebook`` (id, length of its code) and ``documents``
    (part of the order, ids of that part before the document, its number of ids, codes,
    noted offsets). A row without doc_id comes first; rows with one doc_id stand
    together. No rows give an empty table.
    """
    counts = count_ids(rows, kind).toPandas()  # one row per vocabulary entry
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    longest = max(12, int(max(len(ids), 2) - 1).bit_length() + 2)
    book = Codebook(ids, code_lengths(n, longest) if len(ids) else np.empty(0, np.int64))
    spark = rows.sparkSession
    table = spark.createDataFrame(list(zip(book.ids.tolist(), book.lengths.tolist())), "id long, length long")
    table.coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast(book)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths = shared.value.by_id()
        seen = 0
        for batch in batches:
            values, sizes = numbers(batch["ids"], kind)
            ends = np.append(0, np.cumsum(sizes))
            for some in ranges(sizes):
                words, n_words, offsets = write_bits(values[ends[some.start] : ends[some.stop]], sizes[some], codes, lengths)
                noted = np.maximum(-(-sizes[some] // SEGMENT) - 1, 0)
                yield pa.record_batch(
                    [batch["doc_id"].slice(some.start, some.stop - some.start), pa.array(seen + ends[some]), pa.array(sizes[some])]
                    + [binaries(words, n_words), binaries(offsets, noted)],
                    names=["doc_id", "part_start", "n_ids", "codes", "offsets"],
                )
            seen += int(ends[-1])

    tasks = max(1, -(-int(n.sum()) // IDS_PER_TASK))
    numbered = rows.select("doc_id", "ids", F.monotonically_increasing_id().alias("row"))  # splits rows that share a doc_id
    ordered = numbered.repartitionByRange(tasks, "doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
    places = [rows.schema["doc_id"], T.StructField("part_start", T.LongType()), T.StructField("n_ids", T.LongType())]
    out = T.StructType([*places, T.StructField("codes", T.BinaryType()), T.StructField("offsets", T.BinaryType())])
    ordered.mapInArrow(encoded, out).withColumn("part", F.spark_partition_id()).write.option("compression", "none").parquet(f"{path}/documents")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_ids``: doc_id, start and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers. Documents are decoded independently of each other.
    """
    table = spark.read.parquet(f"{path}/codebook").toPandas()
    shared = spark.sparkContext.broadcast(Codebook(table["id"].to_numpy(np.int64), table["length"].to_numpy(np.int64)))
    documents = spark.read.parquet(f"{path}/documents")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = documents.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("earlier"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = shared.value
        for batch in batches:
            sizes = batch["n_ids"].to_numpy()
            for some in ranges(sizes):
                part = batch.slice(some.start, some.stop - some.start)
                words, n_words = numbers(part["codes"], "<u4")
                found = read_bits(words, n_words, numbers(part["offsets"], "<u4")[0], sizes[some], book)
                yield pa.record_batch([part["doc_id"], part["start"], binaries(found.astype("<u4"), sizes[some])], names=["doc_id", "start", "ids"])

    placed = documents.join(broadcast_if_small(parts), "part")
    rows = placed.select("doc_id", (F.col("earlier") + F.col("part_start")).alias("start"), "n_ids", "codes", "offsets")
    return rows.mapInArrow(decoded, T.StructType([rows.schema["doc_id"], rows.schema["start"], T.StructField("ids", T.BinaryType())]))


def store_document_ids(docs: DataFrame, path: str, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Tokenise all documents, write their ids below ``path`` and read them back: doc_id, start, ids.

    Each document is followed by ``end_id``. A null text counts as empty. Repeated rows
    are all written; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        vocabulary_json = file.read()
    largest = max(end_id, Tokenizer.from_str(vocabulary_json).get_vocab_size() - 1)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    tokenize(docs, vocabulary_json, end_id, kind).write.option("compression", "zstd").parquet(f"{path}/tokenized")
    write_ids(spark.read.parquet(f"{path}/tokenized"), f"{path}/coded", kind)
    return read_ids(spark, f"{path}/coded")


def stored_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = store_document_ids(docs, fresh_work_path(spark, "token_ids"))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
