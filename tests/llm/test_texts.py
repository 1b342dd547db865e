"""Token counts, packing, licenses and near duplicates against plain versions."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from corpus import documents, odd_documents
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from hedonic.llm.components import connect
from hedonic.llm.licenses import align, license_notices, scan_licenses
from hedonic.llm.packing import pack, pack_documents
from hedonic.llm.simhash import link_codes, near_duplicates, one_per_group
from hedonic.llm.tokens import MergeCounter, count_tokens, default_vocabulary


def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


def random_texts(n):
    rng = random.Random(4)
    kinds = [lambda: chr(rng.randrange(1, 0x3000)), lambda: rng.choice(" \n\t'sre!9A"), lambda: chr(rng.randrange(0x1F000, 0x1FFFF))]
    return ["".join(rng.choice(kinds)() for _ in range(rng.randrange(40))) for _ in range(n)]


def test_merge_counts_equal_the_tokenizer():
    with open(default_vocabulary(), encoding="utf-8") as file:
        counter = MergeCounter(file.read())
    texts = [*random_texts(800), "a<|endoftext|>b", "ab" * 3000, " \n" * 500, "it's  I'LL we'll \n x"]
    expected = [len(e.ids) for e in tokenizer().encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(t) for t in texts] == expected


def test_token_counts_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = count_tokens(docs, limit=1).collect()
    expected = Counter()
    for r in docs.select("doc_id", "text").collect():
        text = r.text or ""
        n = len(tokenizer().encode(text, add_special_tokens=False).ids)
        expected[r.doc_id, len(text.encode()), n, n > 1] += 1
    assert Counter(tuple(r) for r in rows) == expected
    assert count_tokens(docs.limit(0)).count() == 0


def test_packed_pieces_rebuild_every_document(spark):
    docs, capacity = odd_documents(spark), 64
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, capacity).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer().encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected[r.doc_id].append((piece, start, end - start, crc32(ids[start:end].tobytes())))
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in expected.items()}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    assert pack_documents(docs.limit(0)).count() == 0


def test_very_long_runs_are_packed(spark):
    """Made-up texts with two million blanks, and a million letters, in a row."""
    texts = ["a" + " " * 2_000_000 + "b", "x" * 1_000_000, "word " * 3000 + "\n" * 6000]
    found = defaultdict(int)
    for r in pack_documents(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), 1 << 22).collect():
        found[r.doc_id] = r.length, r.ids_crc32
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer().encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert found[i] == (len(ids), crc32(ids.tobytes()))


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 1024, 20_000)
    sequence = pack(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert len(np.unique(sequence)) <= 1.02 * lengths.sum() / 1024
    assert len(pack(np.array([1024, 1024, 1]), 1024)) == 3


def test_patience_alignment():
    template = "a b c d e f".split()
    assert align("a b c d e f".split(), template) == [(i, i) for i in range(6)]
    assert align("x a b y c e d f z".split(), template) in (
        [(1, 0), (2, 1), (4, 2), (5, 4), (7, 5)],
        [(1, 0), (2, 1), (4, 2), (6, 3), (7, 5)],
    )
    assert align([], template) == align("x y".split(), template) == []


def test_licenses_are_found_in_long_and_changed_texts(spark):
    notices, filler = license_notices(), " ".join(f"w{i}" for i in range(3000))
    changed = notices["MIT"].replace("free of charge, ", "").replace("Software", "Program", 1).upper()
    rows = [(1, f"{filler}\n{changed}\n{filler}"), (2, filler), (3, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0."), (4, None), (5, "")]
    found = scan_licenses(documents(spark, [(i, t, "s") for i, t in rows])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (3, "CC-BY-4.0 notice"), (3, "CC-BY-NC-4.0 notice")]
    mit = next(r for r in found if r.doc_id == 1)
    assert mit.first_word == 3000 and 0.9 < mit.coverage < 1
    assert scan_licenses(odd_documents(spark)).count() == 0


def test_whole_licenses_and_headers_are_told_apart(spark):
    notices = license_notices()
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "BSL-1.0", "Unlicense", "CC0-1.0", "Apache-2.0", "MPL-2.0", "EPL-1.0", "EPL-2.0"]
    names += [f"{name}-or-later" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")]
    rows = [(i, f"before it {notices[name]} after it", "s") for i, name in enumerate(names)]
    found = scan_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [(i, name, 1.0) for i, name in enumerate(names)]
    assert "WITHOUT WARRANTY OF ANY KIND" in notices["MIT"]


def test_short_notices_name_their_license_exactly(spark):
    gnu = "This work is licensed under the GNU General Public License, version"
    expected = {
        "Released under the MIT License.": ["MIT notice"],
        "Released under MIT License": ["MIT notice"],
        "Released under the BSD License": [],
        "Released under the MIT-0 License": [],
        f"{gnu} 3.": ["GPL-3.0 notice"],
        f"{gnu} 2.": [],
        "Licensed under the Apache License 2.0": ["Apache-2.0 notice"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under CC BY 4.0. Licensed under CC BY 4.0.": ["CC-BY-4.0 notice"] * 2,
        "Licensed under CC BY-ND 4.0": [],
        "Licensed under CC BY 3.0": [],
    }
    known = {name: license_notices()[name] for name in ("MIT notice", "GPL-3.0 notice", "Apache-2.0 notice", "CC-BY-4.0 notice")}
    docs = documents(spark, [(i, f"some words {text} and more", "s") for i, text in enumerate(expected)])
    found = Counter((r.doc_id, r.license) for r in scan_licenses(docs, known).collect())
    assert found == Counter((i, name) for i, names in enumerate(expected.values()) for name in names)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(items, linked):
    """The smallest number of each item's component, by walking all links."""
    group = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_linked_codes_equal_all_pairs():
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for code in list(codes):
        for _ in range(6):
            code ^= 1 << rng.randrange(64)
            codes.add(code ^ (1 << rng.randrange(64)))
    codes = sorted(codes)
    expected = plain_components(codes, lambda a, b: (a ^ b).bit_count() <= 2)
    root = link_codes(np.array(codes, np.uint64), 2, 0)
    assert len(set(zip(root.tolist(), expected))) == len(set(expected)) == len(set(root.tolist()))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(50)}" for _ in range(400)) for _ in range(8)]
    texts = [t + f" end{i}" for t in base for i in range(5)] + base
    docs = documents(spark, [(100 - i, t, "s") for i, t in enumerate(texts)]).unionByName(odd_documents(spark))
    source = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    prints = [plain_fingerprint(t) for _, t in source]
    group = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {g: min((d for (d, _), h in zip(source, group) if h == g and d is not None), default=None) for g in set(group)}
    expected = Counter((d, f"{p:016x}", least[g]) for (d, _), p, g in zip(source, prints, group))
    assert Counter(tuple(r) for r in near_duplicates(docs).collect()) == expected
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(least.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_each_group_keeps_a_row_whatever_its_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcd")
    rows = [(5, a), (9, a), (2, b), (5, b), (None, b), (None, c), (None, c), (None, d), (7, d), (None, "alone")]
    docs = documents(spark, [(i, t, "s") for i, t in rows])
    expected = Counter([(5, a), (2, b), (None, c), (7, d), (None, "alone")])
    assert Counter((r.doc_id, r.text) for r in one_per_group(docs).collect()) == expected
    assert one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (102, 101)]
    found = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert {n: r for n, r in found.items() if n != r} == {n: r for n, r in expected.items() if n != r}


def test_vocabulary_folder_is_set():
    assert os.path.exists(default_vocabulary())
