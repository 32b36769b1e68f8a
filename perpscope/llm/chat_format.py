"""Formatting conversations for training, and reading them back.

A run of turns with one role becomes one block::

    <|role|>text<|&|>next text of the same role<|/|>

Roles are URL-encoded, so no role can look like a mark.  Control strings
inside texts (these marks, and the ones common chat models use) get a
backslash after their first character; one that has backslashes there gets
one more, so removing one restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_MARK, END_MARK = "<|&|>", "<|/|>"
CONTROL = r"(?=\\*(?:\||/?s>|/?SYS>|/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + CONTROL, "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with a loss mask.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    counts as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (null first), ties by role and text, and
    repeated rows are all kept.  Returns ``conv_id``, ``formatted`` and
    ``segments``, whose ``text`` parts make up ``formatted`` and whose
    ``trained`` flags are the loss mask: true on the texts of
    ``trained_role`` only, never on a mark.  An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    role = lambda i: F.get("turns", i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    merged = F.transform("starts", lambda s, n: F.struct(
        role(s).alias("role"),
        F.slice("turns", s + 1, F.coalesce(F.get("starts", n + 1), F.size("turns")) - s).alias("turns")))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block(run: Column) -> Column:
        header = segment(F.concat(F.lit("<|"), F.url_encode(run["role"]), F.lit("|>")), F.lit(False))
        texts = F.transform(run["turns"], lambda t, n: F.array(
            segment(F.when(n > 0, TURN_MARK).otherwise(""), F.lit(False)),
            segment(escape(t["text"]), run["role"] == trained_role)))
        return F.concat(F.array(header), F.flatten(texts), F.array(segment(F.lit(END_MARK), F.lit(False))))

    return (collected.withColumn("starts", starts).withColumn("runs", merged)
                     .withColumn("segments", F.flatten(F.transform("runs", block)))
                     .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                             "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|/\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        header = F.regexp_extract(block, r"^<\|([^|]*)\|>", 1)
        body = F.substring(block, F.length(header) + 5, F.length(block))
        return F.transform(F.split(body, r"<\|&\|>"),
                           lambda t: F.struct(F.url_decode(header).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
