"""Token-id files: the code against a plain construction, and exact round trips."""

from heapq import heapify, heappop, heappush

import numpy as np
import pytest
from corpus import documents, odd_documents
from tokenizers import Tokenizer

from hedonic.llm import huffman
from hedonic.llm.tokens import default_vocabulary


def plain_cost(counts):
    """Total bits of an unlimited Huffman code."""
    heap, total = list(counts), 0
    heapify(heap)
    while len(heap) > 1:
        pair = heappop(heap) + heappop(heap)
        total += pair
        heappush(heap, pair)
    return total


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 128], list(range(1, 300)), [10**9] + [1] * 700])
def test_code_lengths_are_best_and_limited(counts):
    counts = np.array(counts)
    free = huffman.code_lengths(counts, 40)
    assert (free * counts).sum() == (plain_cost(counts.tolist()) if len(counts) > 1 else counts[0])
    limit = max(1, int(len(counts) - 1).bit_length())
    tight = huffman.code_lengths(counts, limit)
    assert tight.max() <= limit and (0.5**tight).sum() <= 1
    assert (tight * counts).sum() >= (free * counts).sum()


@pytest.mark.parametrize("sizes", [[1], [127], [128, 0, 129], [0], [5, 1, 300, 50_000, 2, 2]])
def test_bits_round_trip(sizes):
    sizes = np.array(sizes)
    ids = (np.random.default_rng(len(sizes)).pareto(0.5, sizes.sum()) * 3).clip(0, 49_999).astype(np.int64)
    used, counts = np.unique(np.append(ids, 7), return_counts=True)
    book = huffman.Codebook(used, huffman.code_lengths(counts, 18))
    words, n_words, offsets = huffman.write_bits(ids, sizes, *book.by_id())
    assert huffman.read_bits(words, n_words, offsets, sizes, book).tolist() == ids.tolist()


def test_stored_documents_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(huffman, "IDS_AT_ONCE", 500)
    monkeypatch.setattr(huffman, "IDS_PER_TASK", 20_000)
    docs = odd_documents(spark).unionByName(documents(spark, [(1000 - i, f"text number {i} " * (i % 50), "s") for i in range(400)]))
    rows = huffman.store_document_ids(docs.repartition(3), str(tmp_path / "ids")).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    expected = sorted(
        (-1 if r.doc_id is None else r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
        for r in docs.select("doc_id", "text").collect()
    )
    found = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in rows)
    assert found == expected
    start = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == start
        start += len(r.ids) // 4
    ids = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert huffman.store_document_ids(docs.limit(0), str(tmp_path / "none")).count() == 0
