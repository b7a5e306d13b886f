"""Training examples from conversations: one per assistant turn, with everything before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"
#: Strings that chat models read as control tokens: an opening bracket and the rest.
CONTROL = r"(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Put one more backslash behind the opening bracket of everything that looks like a control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: the conversation up to and with that turn, as formatted text.

    Returns conv_id, example (from 1), text, loss_start and loss_end (character offsets of
    the reply, the only text to train on) and complete (the text has every turn).  Each turn
    is ``<|turn|>role<|says|>text<|done|>``.  Turns after the last assistant turn give a last
    example with null offsets, so each conversation has exactly one complete example.

    Turns are ordered by turn, then role and text; repeated rows are repeated turns.  Null
    roles and texts are empty; rows with a null conv_id form one conversation.  A formatted
    conversation is a single string and must fit in one row (2 GB).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
        .withColumn("body", escape(F.col("text")))
        .withColumn("n", F.row_number().over(order))
        .withColumn("stop", F.sum(F.length("head") + F.length("body") + len(DONE)).over(until))
    )
    whole = pieces.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(F.struct("n", "head", "body"))).alias("parts"),
        F.array_sort(F.collect_list(F.struct(
            "n", "stop", F.when(F.col("role") == "assistant", F.length("body")).alias("reply")))).alias("marks"))
    text = F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(DONE))), "")
    targets = F.filter("marks", lambda x: x["reply"].isNotNull() | (x["n"] == F.col("size")))
    mark = F.col("mark")
    return (
        whole.select("conv_id", "size", text.alias("whole"), F.posexplode(targets).alias("example", "mark"))
        .select(
            "conv_id", (F.col("example") + 1).alias("example"),
            F.substring("whole", F.lit(1), mark["stop"].cast("int")).alias("text"),
            (mark["stop"] - len(DONE) - mark["reply"]).alias("loss_start"),
            F.when(mark["reply"].isNotNull(), mark["stop"] - len(DONE)).alias("loss_end"),
            (mark["n"] == F.col("size")).alias("complete"))
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    said = lambda x: F.split(F.substring(x, F.lit(len(TURN) + 1), F.length(x)), r"<\|says\|>", 2)
    turns = F.filter(F.split(text, r"<\|done\|>"), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        unescape(F.element_at(said(x), 1)).alias("role"), unescape(F.element_at(said(x), 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold, read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text and newline of every
    turn), loss_chars and loss_sha256 (all trainable text, unescaped, in order), and
    formatted_chars (characters of all examples).
    """
    start, length = F.col("loss_start").cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int")
    examples = chat_examples(turns).select(
        "conv_id", "example", F.length("text").alias("chars"),
        F.coalesce(unescape(F.substring("text", start + 1, length)), F.lit("")).alias("reply"),
        F.when(F.col("complete"), read_turns(F.col("text"))).alias("turns"))
    read = examples.groupBy("conv_id").agg(
        F.max("turns").alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"]), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
