"""Render each conversation once per participant, with that participant as the assistant. Uses no UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.frames import with_columns_once, lookup_side
from ratehouse.llm.corpus import text_or_empty

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message renders as ``start``, role and name, a newline, text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def disarmed(self, text: Column) -> Column:
        """Escape each marker with a backslash after its first character, so the text cannot inject a message."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text


def _chunk_conversations(
    messages: DataFrame, long_conversations: DataFrame, part_turns: int
) -> DataFrame:
    """Deduplicate each conversation's messages and group them into sorted chunks of bounded size.

    ``long_conversations`` are split into spans of ``part_turns`` turn numbers. Spans skewed by tied turn numbers are
    split further by turn and then by hash bucket.
    """
    turn, span_size = F.col("turn"), F.col("count")
    messages = messages.withColumn("span", F.struct(F.floor(turn / part_turns)))
    span_counts = lookup_side(
        messages.join(long_conversations, "conversation", "left_semi")
        .groupBy("conversation", "span")
        .count()
    )

    is_skewed = span_size > 2 * part_turns
    chunk_key = F.when(span_size.isNotNull(), F.struct("span", F.when(is_skewed, turn)))
    tie_group = F.when(
        is_skewed, F.pmod(F.xxhash64("speaker", "text"), F.ceil(span_size / part_turns))
    ).otherwise(0)
    return (
        messages.join(span_counts, ["conversation", "span"], "left")
        .groupBy("conversation", chunk_key.alias("part"), tie_group.alias("tie_group"))
        .agg(
            F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias(
                "messages"
            )
        )
    )


def _expand_perspectives(messages: DataFrame, part_turns: int) -> DataFrame:
    """Explode chunks by ``perspective``. Only long conversations need a speaker lookup, so text is shuffled once."""
    long_conversations = lookup_side(
        messages.groupBy("conversation").count().filter(F.col("count") > part_turns)
    )
    speakers = (
        messages.join(long_conversations, "conversation", "left_semi")
        .select("conversation", "speaker")
        .distinct()
    )
    speaker = F.col("speaker")
    chunks = _chunk_conversations(messages, long_conversations, part_turns)
    chunks = chunks.join(
        lookup_side(speakers.filter(speaker != SYSTEM)), "conversation", "left"
    )
    chunk_speakers = F.array_except("messages.speaker", F.lit([SYSTEM]))
    perspectives = F.when(speaker.isNull(), chunk_speakers).otherwise(F.array(speaker))
    return chunks.withColumn("perspective", F.explode_outer(perspectives))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker.eqNullSafe(F.col("perspective"))
    named_user = F.concat(
        F.lit("user name="), template.disarmed(F.regexp_replace(speaker, r"\s", "_"))
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat(template.disarmed(message["text"]), F.lit(template.end)).alias("body"),
        is_assistant.alias("trained"),
    )


def _loss_mask(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["head"])
        end = start + F.length(message["body"])
        extended = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(message["trained"], extended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("offset"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(rendered, initial, accumulate_spans, lambda acc: acc["spans"])


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render every conversation in ``turns`` (``conv_id``, ``turn``, ``speaker_col``, ``text``) for each participant.

    The ``perspective`` speaker gets the assistant role, other participants become named users, and ``system`` keeps
    its role. ``loss_mask`` lists the spans of ``text`` to train on, as end-exclusive code point offsets. They cover
    the assistant's message text and end markers.

    A conversation with more than ``part_turns`` rows is split into several rows per perspective; sort them by
    ``first_turn`` and ``tie_group`` to reconstruct it. Messages are deduplicated and ordered by turn (nulls first),
    speaker and text. A null speaker becomes ``unknown``, null text becomes empty, and null ids are grouped into one
    conversation. A conversation with only system messages has a null perspective and an empty mask.
    """
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
    )
    chunks = _expand_perspectives(messages, part_turns)
    chunks = with_columns_once(
        chunks,
        rendered=F.transform(
            "messages", lambda message: _render_message(message, template)
        ),
    )
    lines = F.transform(
        "rendered",
        lambda message: F.concat(message["head"], message["body"], F.lit("\n")),
    )
    return chunks.select(
        "conversation.conv_id",
        "perspective",
        F.col("messages")[0]["turn"].alias("first_turn"),
        "tie_group",
        F.size("messages").alias("n_messages"),
        F.array_join(lines, "").alias("text"),
        _loss_mask(F.col("rendered")).alias("loss_mask"),
    )
