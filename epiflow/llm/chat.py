"""Chat formatting as relational expressions.

Turns are collected as structs, sorted, and written as one text.  Adjacent
turns of the same role share one block: the header stands before the first,
and a separator between them, so the original turns can be read back.

    ### assistant:
    first text
    <and>
    second text
    </turn>

Inside texts and roles, ``<``, ``#``, ``:`` and the backslash are written with a backslash
before them, so no text can look like a mark.  The loss mask is a list of
(start, length) spans, in code points, over the texts of the trained role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, AFTER_ROLE, NEXT, END = "### ", ":\n", "\n<and>\n", "\n</turn>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<#:])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<#:])", "$1")


def _running_total(lengths: Column) -> Column:
    """[0, a, a+b, ...] for [a, b, ...]."""
    return F.aggregate(lengths, F.array(F.lit(0).cast("long")),
                       lambda total, x: F.concat(total, F.array(F.element_at(total, -1) + x)))


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_mask``.

    ``turns`` has conv_id, turn, role and text; null texts and roles count as
    empty.  Rows with the same turn number are ordered by role and text;
    repeated rows stay repeated turns.  A null conv_id is a conversation of
    its own.  Other columns are ignored."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(x: Column, i: Column) -> Column:
        """What stands before a text, the text, and what stands after it."""
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != x["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != x["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(HEADER), escaped(x["role"]), F.lit(AFTER_ROLE))).otherwise(F.lit(NEXT)).alias("before"),
            escaped(x["text"]).alias("body"), F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (x["role"] == trained_role).alias("trained"))

    written = sorted_turns.select("conv_id", F.transform("turns", pieces).alias("pieces")).withColumn(
        "starts", _running_total(F.transform("pieces", lambda p: (
            F.length(p["before"]) + F.length(p["body"]) + F.length(p["after"])).cast("long"))))
    spans = F.transform("pieces", lambda p, i: F.struct(
        (F.get("starts", i) + F.length(p["before"])).alias("start"),
        F.length(p["body"]).cast("long").alias("length"), p["trained"].alias("trained")))
    return written.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["body"], p["after"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of role and text."""
    blocks = F.filter(F.split(formatted, r"\n</turn>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        head = r"(?s)^### ((?:[^\\:]++|\\.)*+):\n"
        role = unescaped(F.regexp_extract(block, head, 1))
        body = F.regexp_replace(block, head, "")
        return F.transform(F.split(body, r"\n<and>\n"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from them."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
