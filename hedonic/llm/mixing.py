"""Mixing of sources to target weights by dependent rounding.

Each source gets a share of all words. Its documents start with equal fractional
copies; pairs of them pass words back and forth at random until one has a whole
number. The words of a source stay constant, and every document keeps its expected
number of copies. Each group of documents leaves one undecided; those meet again in
larger groups, level by level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.session import broadcast_if_small, reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Documents that one task pairs at the first level, and undecided ones at the levels above.
GROUP_ROWS = 4_096
# Repeats of one row that a task writes in a row.
REPEATS_AT_ONCE = 100_000
UNIT_SCHEMA = "row_key long, source string, bucket long, size long, share double, copies int"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(docs: DataFrame) -> Column:
    """A key that only equal rows share; a null and a missing value differ from any text."""
    return F.xxhash64(*[part for c in docs.columns for part in (docs[c].isNull(), docs[c])])


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Every row as often as column ``times`` says, without that column.

    Large numbers are unrolled in two steps with a shuffle between, so that no task
    writes all repeats of a row.
    """
    chunk = F.lit(REPEATS_AT_ONCE)
    few = rows.where(F.col(times).between(1, REPEATS_AT_ONCE))
    parts = rows.where(F.col(times) > REPEATS_AT_ONCE).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / chunk))))
    many = parts.repartition("chunk").withColumn(times, F.least(chunk, F.col(times) - F.col("chunk") * chunk)).drop("chunk")
    each = few.unionByName(many).withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col(times).cast("long"))))
    return each.drop("repeat", times)


def set_targets(sources: DataFrame, most_copies: int) -> DataFrame:
    """Add ``target``: words by weight, at most ``most_copies`` times the source's size.

    ``sources`` has source_size and weight. What a source cannot take goes to the
    others by weight, in rounds, until none is above its limit.
    """
    limit = F.col("source_size") * most_copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(per_weight) > limit
        found = sources.agg(
            F.count(F.when(above, 1)).alias("full"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0)).alias("taken"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"),
        ).first()
        if found["full"] == full or not found["weight"]:
            break
        full, per_weight = found["full"], (total - found["taken"]) / found["weight"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(per_weight), limit).cast("double"))


def pair_off(units: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Decide all units of a group but one, which keeps a fractional ``share``; with ``last`` that one, too."""
    units = units.sort_values(["size", "row_key"], ascending=[False, True], ignore_index=True)
    sizes, shares, copies = units["size"].tolist(), units["share"].tolist(), units["copies"].tolist()
    draws = np.random.default_rng([seed, len(units), int(units["row_key"].iloc[0]) & (2**63 - 1)]).random(len(units)).tolist()
    held = None
    for i, draw in enumerate(draws):
        if shares[i] == 0:
            continue
        if sizes[i] == 0:  # no words to pass on
            copies[i] += draw < shares[i]
            shares[i] = 0.0
            continue
        if held is None:
            held = i
            continue
        a, b = held, i
        room_a, room_b = (1 - shares[a]) * sizes[a], (1 - shares[b]) * sizes[b]
        words_a, words_b = shares[a] * sizes[a], shares[b] * sizes[b]
        up, down = min(room_a, words_b), min(words_a, room_b)  # words that a can gain from b, or lose to it
        if draw * (up + down) < down:
            a_whole, b_whole = up == room_a, up == words_b
            shares[a], shares[b] = (words_a + up) / sizes[a], (words_b - up) / sizes[b]
            a_copies, b_copies = 1, 0
        else:
            a_whole, b_whole = down == words_a, down == room_b
            shares[a], shares[b] = (words_a - down) / sizes[a], (words_b + down) / sizes[b]
            a_copies, b_copies = 0, 1
        if a_whole:
            copies[a], shares[a] = copies[a] + a_copies, 0.0
        if b_whole:
            copies[b], shares[b] = copies[b] + b_copies, 0.0
        held = None if a_whole and b_whole else b if a_whole else a
    if last and held is not None:
        copies[held], shares[held] = copies[held] + (shares[held] >= 0.5), 0.0
    units["share"], units["copies"] = shares, copies
    return units


def plan_groups(docs: DataFrame, weight: Column | None = None, most_copies: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each group of equal rows.

    Returns row_key, doc_id, source, size, source_size, target, ``repeats`` (rows of the
    group), ``copies`` (of every row) and ``extra`` (rows taken once more).
    """
    grouped = docs.select(row_key(docs).alias("row_key"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = reliable_checkpoint(grouped.groupBy("row_key", "doc_id", "source", "size").agg(F.count("*").alias("repeats")))
    words = F.sum(F.col("size") * F.col("repeats"))
    sizes = rows.groupBy("source").agg(words.alias("source_size"), F.count("*").alias("source_rows"))
    numbered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighed = numbered.withColumn("weight", (F.col("source_no") % 3 + 1 if weight is None else weight).cast("double"))
    sources = set_targets(reliable_checkpoint(weighed), most_copies)

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = sources.withColumnRenamed("source", "named").withColumn("each", each)
    shared = rows.join(broadcast_if_small(named), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    # Equal rows that pass words to each other all get whole copies but one, so a group meets the others as one unit.
    wanted = (F.col("each") - F.floor("each")) * F.col("repeats")
    shared = shared.withColumns({"copies": F.floor("each").cast("int"), "extra": F.floor(wanted), "share": wanted - F.floor(wanted)})
    groups = F.ceil(F.col("source_rows") / GROUP_ROWS)
    level = shared.select("row_key", "source", F.pmod("row_key", groups).alias("bucket"), "size", "share", F.lit(0).alias("copies"))
    buckets = sources.agg(F.max(groups)).first()[0] or 1
    decided = None
    while True:
        last = buckets == 1

        def pair(group: pd.DataFrame) -> pd.DataFrame:
            return pair_off(group, seed, last)

        paired = reliable_checkpoint(level.groupBy("source", "bucket").applyInPandas(pair, UNIT_SCHEMA))
        whole = paired.where("share = 0").select("row_key", F.col("copies").alias("one_more"))
        decided = whole if decided is None else decided.unionByName(whole)
        if last:
            break
        buckets = -(-buckets // GROUP_ROWS)
        level = paired.where("share > 0").withColumn("bucket", F.col("bucket") % buckets)
    return shared.join(decided, "row_key").select(
        "row_key", "doc_id", "source", "size", "source_size", "target", "repeats", "copies", (F.col("extra") + F.col("one_more")).alias("extra")
    )


def plan_mix(docs: DataFrame, weight: Column | None = None, most_copies: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each row: row_key, doc_id, source, size, source_size, target, copies.

    ``weight`` may use source_no, the source's place by code point (from 0, a null
    source last); by default weights are 1, 2, 3, repeating. Sizes are words; all
    targets together equal all sizes. A source's words end within one document's
    size of its target. Null and empty texts have no words; rows may repeat, also
    a source's only row. An empty table gives no rows. The same rows and seed give
    the same plan.
    """
    groups = plan_groups(docs, weight, most_copies, seed)
    taken = F.array(
        F.struct((F.col("copies") + 1).alias("copies"), F.col("extra").cast("long").alias("times")),
        F.struct("copies", (F.col("repeats") - F.col("extra")).cast("long").alias("times")),
    )
    kept = ["row_key", "doc_id", "source", "size", "source_size", "target"]
    return repeat_rows(groups.select(*kept, F.inline(taken)), "times")


def mix_documents(docs: DataFrame, weight: Column | None = None, most_copies: int = 3) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as ``plan_mix`` takes it."""
    total = (F.col("copies") * F.col("repeats") + F.col("extra")).alias("times")
    times = plan_groups(docs, weight, most_copies).select("row_key", "repeats", total).where("times > 0")
    keyed = docs.select(F.struct("*").alias("document"), row_key(docs).alias("row_key"))
    found = keyed.join(times, "row_key")
    # Equal rows are the same whichever is repeated, so one of them stands for all.
    single = found.where("repeats = 1").unionByName(found.where("repeats > 1").dropDuplicates(["row_key"]))
    return repeat_rows(single.select("document", "times"), "times").select("document.*")


def mix_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with the source's size and target."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
