"""Conversations as training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trainable. A turn is written as
``<s>role``, a line break, its text, and ``</s>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"

# Between the opening bracket of a control string and the rest of it. Texts may hold
# control strings of this template and of instruction-tagged ones: <s> </s> [INST] [/INST].
# Escaping adds one backslash there, and so also to strings that already have some.
INSIDE_CONTROL = r"(?<=<)(?=\\*/?s>)|(?<=\[)(?=\\*/?INST\])"
ESCAPED_CONTROL = r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])"


def escape(text: Column) -> Column:
    """The text with every control string broken up, reversibly."""
    return F.regexp_replace(text, INSIDE_CONTROL, r"\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED_CONTROL, "")


def escape_role(role: Column) -> Column:
    """A role on one line: line breaks and percent signs are written as %0A and %25."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def expand_replies(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One example per turn of ``target_role``: conv_id, example (from 0), text, loss_start and loss_length.

    Turns go by ``turn``, then role and text; repeated rows are repeated turns, and
    turns without a number come first. The loss mask covers ``loss_length``
    characters (code points) from ``loss_start``, the reply's escaped text. Turns
    after the last reply, and conversations without any, are kept in a last example
    with an empty mask. Null roles and texts count as empty; rows without a conv_id
    form one conversation. An empty table gives no rows; other columns are not read.
    A conversation must fit in one row, as its last example does anyway.
    """
    turns = conversations.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("one"),
    )
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))
    written = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == target_role).alias("is_reply"),
                F.concat(F.lit(OPEN), escape_role(t["role"]), F.lit("\n")).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("written"),
    )
    each = written.select("conv_id", "written", F.posexplode("written").alias("at", "own")).where(
        F.col("own.is_reply") | (F.col("at") == F.size("written") - 1)
    )
    before = F.array_join(
        F.transform(F.slice("written", F.lit(1), F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), ""
    )
    prompt = each.select("conv_id", "at", "own", F.concat(before, F.col("own.head")).alias("prompt"))
    return prompt.select(
        "conv_id",
        F.col("at").alias("example"),
        F.concat("prompt", "own.body", F.lit(CLOSE)).alias("text"),
        F.length("prompt").cast("long").alias("loss_start"),
        F.when(F.col("own.is_reply"), F.length("own.body")).otherwise(0).cast("long").alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) that an example's text holds."""
    parts = F.split(text, CLOSE, -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape_role(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescape(F.substring(p, F.locate("\n", p) + 1, F.lit(2**31 - 1))).alias("text"),
        ),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """What a trainer reads from the examples, per conversation, to compare with the source.

    n_turns and turns_sha256 (role, line break, text, line break of each turn) come
    from the longest example; loss_chars and loss_sha256 from all text under the
    loss masks, unescaped, in order; formatted_chars adds up all examples.
    """
    masked = F.substring(F.col("text"), (F.col("loss_start") + 1).cast("int"), F.col("loss_length").cast("int"))
    read = examples.select("conv_id", "example", "text", F.length("text").alias("chars"), unescape(masked).alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum("chars").alias("formatted_chars"),
    )
    found = whole.select(
        "conv_id",
        read_turns(F.col("longest")).alias("turns"),
        F.array_join(F.col("losses.loss"), "").alias("loss"),
        "formatted_chars",
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
