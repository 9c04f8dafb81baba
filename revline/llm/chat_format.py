"""Chat training examples in a marked-up template, by prefix-target expansion.

A conversation is written once as a transcript in which control strings inside texts are escaped.
Every assistant turn then becomes an example: all turns before it are context, and only its own text
is to be learnt. An example names its context by length, as it is the start of the transcript, so a
long conversation takes no more room than its turns until contexts are written out. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Mark every backslash and every "<|" with a backslash, so that no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def write_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: conv_id, place (from 0), role, segment (the turn as written) and start.

    start is the length of all segments before. Turns stand in the order of turn, then role and text,
    nulls first. A null role or text is empty, a null conv_id is a conversation of its own, repeated
    rows are repeated turns. A role's line feeds are escaped, as the first bare one ends it.
    """
    filled = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                          F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    written = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"), escape(F.col("text")), F.lit(END))
    end = F.sum(F.length("segment")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.withColumn("segment", written).select(
        "conv_id", (F.row_number().over(order) - 1).alias("place"), "role", "segment", (end - F.length("segment")).alias("start"))


def join_turns(written: DataFrame) -> DataFrame:
    """conv_id and transcript of every conversation, which is one row and so must fit a string."""
    segments = F.sort_array(F.collect_list(F.struct("place", "segment")))
    return written.groupBy("conv_id").agg(F.array_join(F.transform(segments, lambda s: s["segment"]), "").alias("transcript"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript as an array of role and text, as they were before formatting."""
    segments = F.slice(F.split(transcript, r"<\|im_start\|>"), F.lit(2), F.greatest(F.length(transcript), F.lit(1)))
    head = r"(?s)^((?:[^\\\n]|\\.)*+)\n(.*)<\|im_end\|>\n$"
    return F.transform(segments, lambda s: F.struct(
        unescape(F.regexp_extract(s, head, 1)).alias("role"), unescape(F.regexp_extract(s, head, 2)).alias("text")))


def expand_examples(written: DataFrame, learn: str = "assistant") -> DataFrame:
    """One example per turn of the role learn: conv_id, example (its place), context_chars, target, closing.

    The first context_chars of the transcript, target and closing joined are the transcript up to that
    turn's end; only target is under the loss mask. Conversations without such a turn give no example.
    """
    opening = len(f"{START}{learn}\n")
    return written.where(F.col("role") == learn).select(
        "conv_id", F.col("place").alias("example"), (F.col("start") + opening).alias("context_chars"),
        F.expr(f"substring(segment, {opening + 1}, length(segment) - {opening + len(END)})").alias("target"), F.lit(END).alias("closing"))


def context(transcript: str = "transcript", context_chars: str = "context_chars") -> Column:
    """The context of an example beside its conversation's transcript."""
    return F.substring(transcript, F.lit(1), F.col(context_chars).cast("int"))


def write_examples(written: DataFrame, learn: str = "assistant") -> DataFrame:
    """conv_id, example, context, target and closing, contexts written out: they grow with the square of the turns."""
    transcripts = join_turns(written).withColumnRenamed("conv_id", "of")
    return expand_examples(written, learn).join(transcripts, F.expr("conv_id <=> of")).select(
        "conv_id", "example", context().alias("context"), "target", "closing")
