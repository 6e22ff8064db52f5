"""Conversations as training texts, with the parts that a model learns to write marked.

A conversation becomes one text. Each run of turns of the same role is one block::

    <|turn|>user<|text|>first question<|next|>second question<|end|>

Control strings inside roles and texts, those of other common templates included, get a
backslash after their opening bracket (``[INST]`` becomes ``[\\INST]``, and ``[\\INST]``
becomes ``[\\\\INST]``), so no text can end its own turn and :func:`read_turns` gives back
exactly what went in. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# What may follow the opening bracket of a control string, of this template or of others.
CONTROL = r"(?:\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with one backslash more in every control string."""
    return F.regexp_replace(text, rf"([<\[]\\*)(?={CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROL})", "$1")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conv_id: conv_id, ``formatted``, and ``loss``, the spans to learn from.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The spans are
    the texts of role ``learn``, as start and length in bytes of UTF-8, without any markup.
    Turns are ordered by number, null first, then by role and text; repeated rows
    are turns of their own. Null roles and texts count as empty, and rows without a
    conv_id are one conversation. An empty table gives an empty result. A conversation has
    to fit in one row, since its text is one value.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    said = said.select(
        "conv_id", "role", escape(F.col("text")).alias("body"), F.lag("role").over(order).alias("before"),
        opening.alias("opening"), F.row_number().over(order).alias("place"))
    # A turn of the same role as the last one joins its block.
    head = (F.when(F.col("before").isNull(), F.col("opening")).when(F.col("before") == F.col("role"), F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), "opening")))
    said = said.select("conv_id", "place", "role", "body", head.alias("head"))
    # Running sums in a window take time in proportion to a conversation's length; in an array they would take its square.
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    said = said.withColumn("end", F.sum(F.octet_length("head") + F.octet_length("body")).over(upto))
    span = F.when(F.col("role") == learn, F.struct((F.col("end") - F.octet_length("body")).alias("start"),
                                                   F.octet_length("body").cast("long").alias("bytes")))
    parts = said.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body").alias("part")))).alias("parts"),
        F.sort_array(F.collect_list(span)).alias("loss"))
    return parts.select("conv_id", F.concat(F.array_join("parts.part", ""), F.lit(END)).alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation in order, as an array of role and text."""
    inner = F.substring(formatted, len(TURN) + 1, F.length(formatted) - len(TURN) - len(END))
    blocks = F.split(inner, rf"\Q{END}{TURN}\E")

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        texts = F.split(F.substring_index(block, TEXT, -1), rf"\Q{NEXT}\E")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss spans in order, as they were before formatting."""
    def texts(data: Column) -> Column:
        return F.transform(loss, lambda s: unescape(F.substring(data, (s["start"] + 1).cast("int"), s["bytes"].cast("int")).cast("string")))

    # As a lambda's argument, the text is turned into bytes once, not once a span.
    return F.flatten(F.transform(F.array(formatted.cast("binary")), texts))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read.

    Returns conv_id, n_turns and turns_sha256 (of role and text, a line end after each),
    loss_chars and loss_sha256 (of the texts to learn from, joined), and formatted_chars.
    """
    chats = format_conversations(turns)
    formatted, loss = F.col("formatted"), F.col("loss")
    read = chats.select("conv_id", "formatted", read_turns(formatted).alias("turns"),
                        F.array_join(read_loss_texts(formatted, loss), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
