"""Training examples from conversations: each reply of the assistant with all turns before it.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Every turn
of the assistant gives an example of its own: the prompt holds all earlier
turns, and only the reply's text is trained on.  Where a text or a role holds
a control string, of this template or of another common one, a backslash after
its first character makes it plain text; backslashes that stand there already
are kept apart from it by their number, so ``plain`` restores every text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers of chat models may read as control tokens.  Each begins with < or [ and holds no other of these.
CONTROLS = [START, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>"]

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def plain(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def examples(conversations: DataFrame) -> DataFrame:
    """One row per turn of the assistant in ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, ``example`` (from 0), ``prompt``, ``reply`` (the trained
    part) and ``ends`` (nothing follows).  Turns after the last reply come in a
    last row without a reply, so that none is lost.  Null roles and texts count
    as empty; rows of the same turn stand by role and text.  An example is one
    row, so a conversation has to fit into one.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    turn = F.struct("turn", text("role").alias("role"), text("text").alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(SAYS))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("reply"))).alias("turns"),
    )
    told = F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END)))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: F.get("turns", k - 1)["reply"] | (k == F.size("turns")))
    at = written.select("conv_id", "turns", told.alias("told"), F.posexplode(places).alias("example", "k")).withColumn("own", F.get("turns", F.col("k") - 1))
    before = F.array_join(F.slice("told", F.lit(1), F.col("k") - 1), "")
    return at.select(
        "conv_id", "example",
        F.when(F.col("own.reply"), F.concat(before, "own.head")).otherwise(F.array_join("told", "")).alias("prompt"),
        F.when(F.col("own.reply"), F.col("own.text")).alias("reply"),
        (F.col("k") == F.size("turns")).alias("ends"),
    )


def formatted(prompt: Column, reply: Column) -> Column:
    """The whole text of an example."""
    return F.concat(prompt, F.coalesce(F.concat(reply, F.lit(END)), F.lit("")))


def conversations_of(examples: DataFrame) -> DataFrame:
    """What the ``examples`` say, read back from their texts.

    One row per conversation: conv_id, ``turns`` (role, text), ``replies``
    (all trained texts in order) and ``chars`` (characters of all examples).
    """
    whole = formatted(F.col("prompt"), F.col("reply"))
    short = examples.select("conv_id", "example", "reply", F.length(whole).cast("long").alias("chars"), F.when(F.col("ends"), whole).alias("whole"))
    held = short.groupBy("conv_id").agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"), F.sum("chars").alias("chars"))
    parts = F.transform(F.slice(F.split("whole", re.escape(END)), F.lit(1), F.size(F.split("whole", re.escape(END))) - 1), lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), re.escape(SAYS)))
    return held.select(
        "conv_id",
        F.transform(parts, lambda p: F.struct(plain(p[0]).alias("role"), plain(p[1]).alias("text"))).alias("turns"),
        F.transform("replies", lambda r: plain(r["reply"])).alias("replies"),
        "chars",
    )
