"""Convert conversations to training examples, one per assistant turn (prefix-target expansion).

A turn is serialized as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting one
backslash between any ``<`` and ``|`` separated by zero or more backslashes. This keeps control
tokens out of the text, leaves all other text unchanged, and is reversible. Roles are URL-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Escape control tokens so that the text can be embedded in a turn."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_replies(
    conversations: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Build one training example per assistant turn, with all preceding turns as context.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    the example's ``n_turns``, its ``text``, and the loss mask ``[loss_start, loss_end)``, in code
    points, which covers only the final reply. With ``keep_unanswered``, a conversation that does
    not end in a reply also produces an example of all its turns with an empty loss mask.

    Each example is one row, so a conversation must fit in a row. Total output size is quadratic in
    conversation length, so the examples of a long conversation are distributed across tasks.

    A null text or role is treated as empty. Turns are ordered by number (nulls last), then by role
    and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped,
    extra columns are ignored, and empty input returns an empty result.
    """
    role, text = (
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("role", "text")
    )
    turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    )
    escaped = F.transform(
        turns, lambda t: F.struct(t["role"], escape(t["text"]).alias("text"))
    )
    chats = (
        conversations.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(escaped.alias("turns"))
    )

    def get_last_turn(n_turns: Column) -> Column:
        return F.element_at("turns", n_turns)

    def is_example_end(n: Column) -> Column:
        include_final_turn = F.lit(keep_unanswered) & (n == F.size("turns"))
        return (get_last_turn(n)["role"] == ASSISTANT) | include_final_turn

    chats = chats.withColumn(
        "ends", F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    )
    is_long = F.size("ends") > examples_per_task
    chunk_start = F.explode(
        F.sequence(F.lit(1), F.size("ends"), F.lit(examples_per_task))
    )
    chunked_chats = (
        chats.where(is_long)
        .withColumn("first", chunk_start)
        .repartition("conv_id", "first")
        .select("conv_id", "turns", F.slice("ends", "first", examples_per_task))
    )
    examples = (
        chats.where(~is_long)
        .union(chunked_chats)
        .withColumn("n_turns", F.explode("ends"))
    )

    reply = get_last_turn(F.col("n_turns"))
    examples = examples.select(
        "conv_id",
        "n_turns",
        F.array_join(
            F.transform(F.slice("turns", 1, "n_turns"), _render_turn), ""
        ).alias("text"),
        F.when(reply["role"] == ASSISTANT, F.length(reply["text"]))
        .otherwise(0)
        .alias("trained"),
    )
    loss_end = F.length("text") - len(TURN_END)
    loss_mask = {"loss_start": loss_end - F.col("trained"), "loss_end": loss_end}
    return examples.withColumns(loss_mask).drop("trained")


def _render_turn(turn: Column) -> Column:
    header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
    return F.concat(header, turn["text"], F.lit(TURN_END))


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = F.filter(
        F.split(example, re.escape(TURN_START)), lambda _, position: position > 0
    )
    return F.transform(turns, parse_turn)


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the examples to verify that formatting is lossless.

    Returns ``conv_id``, ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each
    turn of the longest example), ``loss_chars`` and ``loss_sha256`` (over all trainable text in
    order), ``formatted_chars`` (the total length of the examples) and ``n_examples``.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    reply = unescape(F.col("text").substr(start + 1, end - start)).alias("reply")
    replies = F.sort_array(F.collect_list(F.struct("n_turns", reply)))["reply"]
    aggregated = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(replies, "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return aggregated.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
