"""Turns conversations into training examples: one per assistant turn, with all turns before it as context.

A turn is written `### role: text</turn>`. Inside roles and texts a backslash breaks up these control
strings, so they never occur unescaped and every turn can be read back from an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TAIL, REPLY = "### ", "</turn>", "assistant"


def escaped(text: Column) -> Column:
    """`text` without a readable control string; null becomes the empty text."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.regexp_replace(doubled, "<(?=/turn>)", r"<\\"), "#(?=##)", r"#\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn: `conv_id, target, text, loss_start, loss_end`.

    `text` holds the turns up to number `target` (from 0); only its characters from `loss_start` to
    `loss_end` (exclusive), the reply, are trained on. A conversation that does not end with a reply gives
    one more example with all its turns and nothing to train on, so no turn is lost.
    Turns are ordered by `turn`, equal ones by role and text; repeated rows stay. A null role or text is
    empty. Other columns are not read. The examples of a long conversation repeat its beginning.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(HEAD), F.replace(escaped(t["role"]), F.lit(":"), F.lit("\\:")), F.lit(": "))
    parts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), head(t).alias("head"), escaped(t["text"]).alias("body")))
    written = talks.select("conv_id", parts.alias("parts")).select(
        "conv_id", F.posexplode("parts").alias("target", "last"), "parts"
    )
    replies = F.col("last.role") == REPLY
    context = F.array_join(
        F.transform(F.slice("parts", 1, F.col("target")), lambda p: F.concat(p["head"], p["body"], F.lit(TAIL))), ""
    )
    examples = written.where(replies | (F.col("target") == F.size("parts") - 1)).select(
        "conv_id", "target", F.concat(context, "last.head").alias("before"), F.col("last.body").alias("body"), replies.alias("trained")
    )
    start = F.length("before") + F.when(F.col("trained"), 0).otherwise(F.length("body"))
    return examples.select(
        "conv_id",
        "target",
        F.concat("before", "body", F.lit(TAIL)).alias("text"),
        start.alias("loss_start"),
        (F.length("before") + F.length("body")).alias("loss_end"),
    )


def turns_of(text: Column) -> Column:
    """The (role, text) turns that an example's text was written from."""
    written = F.split(text, TAIL)
    part = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    field = lambda p, group: unescaped(F.regexp_extract(p, part, group))
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda p: F.struct(field(p, 1).alias("role"), field(p, 2).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples: all turns and all text trained on."""
    loss = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("text"),
        F.sort_array(F.collect_list(F.struct("target", unescaped(loss).alias("loss")))).alias("losses"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    read = whole.select("conv_id", turns_of(F.col("text")).alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
