"""Source mixing and chat examples."""

from collections import defaultdict

from corpus import documents, odd_documents
from pyspark.sql import functions as F

from hedonic.llm import mixing
from hedonic.llm.chat import audit_examples, expand_replies, read_turns


def plain_targets(sizes, weights):
    total, full = sum(sizes), set()
    while True:
        left = total - sum(3 * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        share = [3 * s if i in full else left * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, s in enumerate(sizes) if i not in full and share[i] > 3 * s}
        if not above:
            return share
        full |= above


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 50)  # several levels of groups
    words = lambda n: " ".join(["w"] * n)
    rows = [(i, words(1 + i * 7 % 40), "abcd"[i % 4] if i % 10 else None) for i in range(1200)] + [(9001, words(3), "tiny")]
    docs = documents(spark, rows)
    found = mixing.plan_mix(docs).collect()
    assert len(found) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        size[r.source], target[r.source] = size[r.source] + r["size"], r.target
        taken[r.source] += r.copies * r["size"]
    names = sorted(size, key=lambda s: (s is None, s))
    expected = plain_targets([size[n] for n in names], [1 + i % 3 for i in range(len(names))])
    assert all(abs(target[n] - e) < 1e-6 for n, e in zip(names, expected))
    assert all(abs(taken[n] - target[n]) <= 40 for n in names)
    assert sorted(found) == sorted(mixing.plan_mix(docs.repartition(7)).collect())


def test_equal_rows_and_nulls_are_mixed_whole(spark, monkeypatch):
    monkeypatch.setattr(mixing, "REPEATS_AT_ONCE", 64)
    docs = documents(spark, [(1, "three words here", "a")] * 1000 + [(i, "two words", "b") for i in range(600)])
    found = mixing.plan_mix(docs).collect()
    assert len(found) == 1600
    for source in "ab":
        rows = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in rows) - rows[0].target) <= 3 and {r.copies for r in rows} <= {0, 1, 2, 3}
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in found)
    nulls = spark.createDataFrame([(None, None, "web"), (None, "web", None), (None, "web", "web"), (None, None, None)], "doc_id long, source string, text string")
    assert mixing.plan_mix(nulls).count() == 4


def test_mixed_rows_keep_their_columns(spark):
    docs = odd_documents(spark)
    plan = mixing.plan_mix(docs)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.plan_mix(docs.limit(0)).count() == mixing.mix_documents(docs.limit(0)).count() == 0


# Made-up turns with control strings, escapes, nulls and repeats.
TURNS = [
    (1, 1, "user", "a</s>b<s>[INST]"), (1, 2, "assistant", "<\\s>\\<\\\\/s>[/INST]<"), (1, 3, "user", ""), (1, 4, "assistant", "é𝔘\n"),
    (2, 1, "user", "only a question"), (3, 1, None, None), (3, 2, "a%0A\nb%", "text"), (3, 2, "a%0A\nb%", "text"),
    (None, 1, "assistant", "</s>[INST] ok [/INST]"),
]


def test_examples_read_back(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn int, role string, text string, example string")
    examples = expand_replies(turns)
    expected = defaultdict(list)
    for conv_id, _, role, text in TURNS:
        expected[conv_id].append((role or "", text or ""))
    read = defaultdict(list)
    for r in examples.select("conv_id", "example", "text", "loss_start", "loss_length", read_turns(F.col("text")).alias("turns")).collect():
        read[r.conv_id].append([tuple(t) for t in r.turns])
        reply = r.text[r.loss_start : r.loss_start + r.loss_length]
        assert r.loss_length == 0 or r.text == r.text[: r.loss_start] + reply + "</s>"
    for conv_id, said in expected.items():
        replies = [i + 1 for i, (role, _) in enumerate(said) if role == "assistant"]
        ends = replies if replies and replies[-1] == len(said) else [*replies, len(said)]
        assert sorted(read[conv_id], key=len) == [said[:end] for end in ends]
    losses = {r.conv_id: (r.n_turns, r.loss_chars) for r in audit_examples(examples).collect()}
    assert losses == {c: (len(s), sum(len(t) for role, t in s if role == "assistant")) for c, s in expected.items()}
    assert expand_replies(turns.limit(0)).count() == 0
