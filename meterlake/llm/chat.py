"""Format conversations as training text using only built-in Spark expressions.

A turn is rendered as ``### role: text</turn>`` plus a newline. Consecutive messages from the same role share
a turn, separated by ``</part>`` and a newline. Delimiters inside roles and texts are escaped as entities,
so a message cannot inject a turn and every message round-trips unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, PART_END, TURN_END = "### ", ": ", "</part>\n", "</turn>\n"

# The ampersand is escaped first and unescaped last.
_TEXT_ENTITIES = {
    "&": "&amp;",
    "###": "&start;",
    "</part>": "&part;",
    "</turn>": "&end;",
}
_ROLE_ENTITIES = _TEXT_ENTITIES | {":": "&colon;"}


def format_conversations(
    messages: DataFrame,
    trained_role: str = "assistant",
    turns_per_sample: int | None = None,
) -> DataFrame:
    """Format messages (``turn``, ``role``, ``text``) into one row per ``conv_id``; other columns are ignored.

    ``formatted`` is the training text. ``segments`` splits the same text into structs of ``text`` and a
    ``loss`` mask, which is true only for message content from ``trained_role``, never for template text.

    Messages are sorted by turn (nulls first), role and text. Duplicate rows are kept. A null role or text
    is treated as empty, and null ids form a single conversation. Empty input returns no rows.

    Each conversation must fit in one row. If some might not, set ``turns_per_sample`` to split all conversations
    by turn number before aggregation. An additional ``sample`` column identifies the resulting rows.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    keys = {"conv_id": F.col("conv_id")}
    if turns_per_sample:
        keys["sample"] = F.floor(F.col("turn") / turns_per_sample)
    conversations = messages.groupBy(
        *(key.alias(name) for name, key in keys.items())
    ).agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("messages"))

    ordered = F.col("messages")
    starts = F.col("starts")
    indices = F.sequence(F.lit(0), F.size(ordered))
    boundaries = F.filter(
        indices,
        lambda i: ~F.get(ordered, i)["role"].eqNullSafe(F.get(ordered, i - 1)["role"]),
    )
    turns = F.transform(
        F.slice(starts, 1, F.size(starts) - 1),
        lambda start, i: F.slice(ordered, start + 1, starts[i + 1] - start),
    )
    segments = F.flatten(
        F.transform(turns, lambda turn: _build_turn_segments(turn, trained_role))
    )
    return (
        conversations.withColumn("starts", boundaries)
        .select(*keys, segments.alias("segments"))
        .select(*keys, F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def parse_messages(formatted: Column) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each message."""

    def parse_turn(header_and_body: Column) -> Column:
        role = _unescape(
            F.substr(header_and_body[0], F.lit(len(TURN_START) + 1)), _ROLE_ENTITIES
        )
        return F.transform(
            F.split(header_and_body[1], PART_END),
            lambda text: F.struct(
                role.alias("role"), _unescape(text, _TEXT_ENTITIES).alias("text")
            ),
        )

    turns = F.array_remove(F.split(formatted, TURN_END), "")
    return F.flatten(
        F.transform(
            F.transform(turns, lambda turn: F.split(turn, ROLE_END, 2)), parse_turn
        )
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the segments whose loss mask is true, in order and without a separator, and unescape the result."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return _unescape(F.array_join(loss_segments["text"], ""), _TEXT_ENTITIES)


def _build_turn_segments(turn: Column, trained_role: str) -> Column:
    """Build the segments for one turn, given as an array of consecutive messages from the same role."""
    role = turn[0]["role"]

    def build_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def format_message(message: Column, index: Column) -> Column:
        delimiter = F.when(index == F.size(turn) - 1, TURN_END).otherwise(PART_END)
        text = _escape(message["text"], _TEXT_ENTITIES)
        return F.array(
            build_segment(text, role == trained_role),
            build_segment(delimiter, F.lit(False)),
        )

    header = F.concat(F.lit(TURN_START), _escape(role, _ROLE_ENTITIES), F.lit(ROLE_END))
    return F.concat(
        F.array(build_segment(header, F.lit(False))),
        F.flatten(F.transform(turn, format_message)),
    )


def _escape(text: Column, entities: Mapping[str, str]) -> Column:
    for literal, entity in entities.items():
        text = F.replace(text, F.lit(literal), F.lit(entity))
    return text


def _unescape(text: Column, entities: Mapping[str, str]) -> Column:
    for literal, entity in reversed(entities.items()):
        text = F.replace(text, F.lit(entity), F.lit(literal))
    return text
