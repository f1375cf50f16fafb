"""Convert conversations into training examples, one per assistant reply.

Each turn is serialized as ``<turn>role<text>text</turn>`` followed by a newline. Any of these three
markers inside a role or text is escaped by inserting a backslash after its ``<``, even if there are
backslashes there already. Nothing else changes, so removing one backslash restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import union_all
from stayledger.session import get_shuffle_partitions

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
# A conversation whose examples may exceed this many bytes is expanded across multiple tasks.
BYTES_PER_TASK = 2**24

_MARKER_LOOKAHEAD = r"(?=\\*(?:/?turn|text)>)"


def expand_replies(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Build one training example per ``reply_role`` turn, with all preceding turns as context.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. Each example has ``conv_id``,
    ``n_turns`` and the formatted ``text``. Its loss mask covers only the final reply, from code
    point ``loss_start`` up to ``loss_end``. With ``keep_unanswered``, a conversation that does not
    end in a reply yields an extra example with all its turns and an empty loss span, so no turn is
    dropped. ``is_last`` flags the longest example of each conversation.

    The last example contains the whole conversation, which must therefore fit in one row. Total
    output size is quadratic in conversation length, so long conversations are split across tasks.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no examples.
    """
    return union_all(
        expand_by_length(turns, reply_role, keep_unanswered, bytes_per_task)
    )


def expand_by_length(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    bytes_per_task: int = BYTES_PER_TASK,
) -> list[DataFrame]:
    """Return the ``expand_replies`` examples as two DataFrames, for regular and long conversations.

    The first is still partitioned by ``conv_id``, so grouping on that key needs no extra shuffle.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    sortable_turn = F.struct(
        F.col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn)).alias("turns")
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn.role == reply_role
        is_target = is_reply | (F.lit(keep_unanswered) & (index + 1 == F.size("turns")))
        loss_chars = F.when(is_reply, F.length(escape_markers(turn.text))).otherwise(0)
        return F.when(
            is_target, F.struct((index + 1).alias("n_turns"), loss_chars.alias("loss"))
        )

    conversations = grouped.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("formatted"),
        F.array_compact(F.transform("turns", build_target)).alias("targets"),
    )
    conversations = conversations.withColumn(
        "most_turns", F.array_max("targets.n_turns")
    )
    return [
        _build_prefix_examples(df)
        for df in _split_long_conversations(conversations, bytes_per_task)
    ]


def restore_conversations(examples: DataFrame) -> DataFrame:
    """Reconstruct ``turns``, ``trained_text`` and ``formatted_chars`` per ``conv_id`` from examples.

    ``turns`` is parsed from the longest example. ``trained_text`` concatenates the unescaped loss
    spans of all examples in turn order. ``formatted_chars`` is the total length of the examples.
    """
    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    # Project before aggregating to avoid sorting and spilling the repeated context of every reply.
    projected = examples.select(
        "conv_id",
        F.when(F.col("is_last"), F.col("text")).alias("longest"),
        F.struct("n_turns", unescape_markers(loss_text).alias("reply")).alias("reply"),
        F.length("text").alias("chars"),
    )
    grouped = projected.groupBy("conv_id").agg(
        F.max("longest").alias("longest"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["reply"]).alias(
            "trained_text"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    return grouped.withColumn("turns", parse_turns(F.col("longest"))).drop("longest")


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(turn, f"{TURN_START}|{TEXT_START}")
        return F.struct(
            unescape_markers(fields[1]).alias("role"),
            unescape_markers(fields[2]).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def _format_turn(turn: Column) -> Column:
    role = escape_markers(turn.role)
    text = escape_markers(turn.text)
    return F.concat(F.lit(TURN_START), role, F.lit(TEXT_START), text, F.lit(TURN_END))


def _build_prefix_examples(conversations: DataFrame) -> DataFrame:
    prefixes = conversations.select(
        "conv_id", "formatted", "most_turns", F.inline("targets")
    )
    prefixes = prefixes.withColumn(
        "text", F.concat_ws("", F.slice("formatted", 1, "n_turns"))
    )
    loss_end = F.length("text").cast("long") - len(TURN_END)
    return prefixes.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        "text",
        (loss_end - F.col("loss")).alias("loss_start"),
        loss_end.alias("loss_end"),
        (F.col("n_turns") == F.col("most_turns")).alias("is_last"),
    )


def _split_long_conversations(
    conversations: DataFrame, bytes_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return regular conversations unshuffled, and long ones split round-robin by target and repartitioned."""
    total_bytes = F.aggregate(
        "formatted", F.lit(0).cast("long"), lambda acc, turn: acc + F.octet_length(turn)
    )
    n_targets = F.size("targets")
    with_parts = conversations.withColumn(
        "parts", F.least(F.ceil(total_bytes * n_targets / bytes_per_task), n_targets)
    )
    part_targets = F.filter(
        "targets", lambda _, index: index % F.col("parts") == F.col("part")
    )
    long_conversations = (
        with_parts.where("parts > 1")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("targets", part_targets)
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "part"
        )
    )
    return with_parts.where("parts <= 1"), long_conversations
