"""Render dialogues as training text from each participant's perspective, using only DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.lookups import salted_join
from wellsift.distributed.running import with_exclusive_prefix_sums
from wellsift.distributed.sizes import max_group_rows


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as `opening`, a role label, a newline, the text, `closing` and another newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_role: str = "system"
    unnamed: str = "unknown"

    def head(self, role: Column, speaker: Column | None = None) -> Column:
        """Build the message header for `role` from the perspective of `speaker`, or of a non-participant if None."""
        name = F.regexp_replace(F.coalesce(role, F.lit(self.unnamed)), r"\s", "_")
        role_label = F.when(role == self.system_role, "system").otherwise(
            F.concat(F.lit("user name="), name)
        )
        if speaker is not None:
            role_label = F.when(role == speaker, "assistant").otherwise(role_label)
        return F.concat(F.lit(self.opening), role_label, F.lit("\n"))

    def render(self, message: Column, speaker: Column) -> Column:
        """Render one message (role, text) from the perspective of `speaker`."""
        return F.concat(
            self.head(message["role"], speaker),
            message["text"],
            F.lit(self.closing + "\n"),
        )


def _loss_mask_spans(
    messages: Column, speaker: Column, template: ChatTemplate
) -> Column:
    """Return the spans of the speaker's own texts in the rendered messages.

    Spans are computed from lengths, so message content cannot spoof one. A message's `before` is its offset in a
    non-participant's view. The speaker's view differs only in the headers of their own messages, each by the same
    number of characters.
    """
    own_header_len, user_header_len = (
        F.length(template.head(speaker, viewer)).cast("bigint")
        for viewer in (speaker, None)
    )

    def build_span(message: Column, index: Column) -> Column:
        start = (
            message["before"]
            - messages[0]["before"]
            + index * (own_header_len - user_header_len)
            + own_header_len
        )
        return F.struct(
            start.alias("start"),
            (start + F.length(message["text"]) + len(template.closing)).alias("end"),
        )

    return F.transform(
        F.filter(messages, lambda message: message["role"] == speaker), build_span
    )


def _parts(
    turns: DataFrame, max_turns: int, part_chars: int, template: ChatTemplate
) -> DataFrame:
    """Group each dialogue's ordered messages (before, role, text) into parts starting every `part_chars` characters."""
    with_header_len = turns.withColumn(
        "head_chars", F.length(template.head(F.col("role")))
    )
    length_expr = f"bigint(length(text)) + head_chars + {len(template.closing) + 1}"
    with_offsets = with_exclusive_prefix_sums(
        with_header_len,
        ["dialogue"],
        ["unnumbered", "turn", "role", "text"],
        {"before": length_expr},
        max_turns,
    )
    parts = with_offsets.groupBy("dialogue", F.expr(f"before DIV {part_chars} AS part"))
    return parts.agg(
        F.sort_array(F.collect_list(F.struct("before", "role", "text"))).alias(
            "messages"
        )
    )


def render_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render the turns (conv_id, turn, role, text) of each dialogue once per participant.

    Every role except the system role is a participant. The participant, `speaker`, appears as the assistant and the
    others as named users. The output has conv_id, speaker, part, n_turns, text, and `mask`: the spans (start, end) of
    the speaker's own messages including the closing token, as zero-based, end-exclusive code point offsets.

    A dialogue longer than `part_chars` is split at turn boundaries into several rows; concatenating them in `part`
    order gives the full text. Turns are ordered by number, nulls last, with ties broken by role and text; duplicate
    rows are all rendered. Null text is treated as empty, a null role is an unnamed user with no perspective of their
    own, and null ids form one dialogue. A dialogue without participants is rendered once, with a null speaker and an
    empty mask.
    """
    turns = conversations.select(
        F.struct("conv_id").alias("dialogue"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    speakers = turns.filter(F.col("role") != template.system_role).select(
        "dialogue", F.col("role").alias("speaker")
    )
    max_turns = turns.groupBy("dialogue").count().agg(F.max("count")).first()[0] or 0
    parts = _parts(turns, max_turns, part_chars, template)
    if max_turns > max_group_rows(turns.sparkSession):
        perspectives = salted_join(
            parts, speakers.distinct(), ["dialogue"], key_source=turns
        )
    else:
        # `parts` is already partitioned by dialogue, so this join does not shuffle the text.
        perspectives = parts.join(speakers.distinct(), "dialogue", "left")
    messages = F.col("messages")
    speaker = F.col("speaker")
    return perspectives.select(
        "dialogue.conv_id",
        "speaker",
        "part",
        F.size(messages).alias("n_turns"),
        F.array_join(
            F.transform(messages, lambda message: template.render(message, speaker)), ""
        ).alias("text"),
        _loss_mask_spans(messages, speaker, template).alias("mask"),
    )
