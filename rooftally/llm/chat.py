"""Chat formatting by perspective rotation: render a conversation once with each participant as the assistant.

In a participant's rendering, their own messages get the assistant role and are the only ones included in the loss.
Every other speaker becomes a named user, and system messages keep their role::

    <|im_start|>user name=ada
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.llm.arrays import (
    to_list_array,
    byte_lengths,
    list_lengths,
    slice_by_weight,
    sums,
)
from rooftally.llm.bpe import encode_words, load_tokenizer
from rooftally.llm.tables import with_struct_fields
from rooftally.operators.joins import join_in_blocks, null_safe_join
from rooftally.operators.numbering import with_row_number, with_exclusive_running_total
from rooftally.sources.scratch import stage

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
MESSAGES_PER_PART = 1_024

_PARTS_PER_BLOCK = 1_024
_RENDERING_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "assistant": pa.string(),
        "n_messages": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "start": pa.int64(),
        "n_parts": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Headers and delimiters that wrap each message. ``reserved`` markers must not appear inside a message."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={name}\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def header(self, speaker: str | None, assistant: str) -> str:
        """Return the header for a speaker's message in the rendering for ``assistant``."""
        if speaker == assistant:
            return self.assistant
        return (
            self.system
            if speaker == SYSTEM_SPEAKER
            else self.user.format(name=speaker or UNKNOWN_SPEAKER)
        )

    def onlooker_header_length(self, speaker: Column) -> Column:
        """Return the length of the speaker's ``header`` when they are not the assistant."""
        base_length, one_char_length = (
            len(self.user.format(name=name)) for name in ("", "x")
        )
        user_length = base_length + (one_char_length - base_length) * F.length(
            F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER))
        )
        return F.when(speaker == SYSTEM_SPEAKER, len(self.system)).otherwise(
            user_length
        )


def rotate_perspectives(
    messages: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``speaker_col`` and ``text`` once for each participant.

    Returns ``conv_id``, ``part``, ``assistant`` (the participant), ``n_messages``, ``text`` and ``loss_spans``: the
    zero-based, end-exclusive character ranges of the assistant's messages, including end markers. A conversation
    with more than ``messages_per_part`` messages is split into ``n_parts`` consecutive parts, never collected whole.
    Every part is rendered for every participant, even if they have no messages in it. Spans are relative to the
    part's text, and ``start`` is the offset of that text in the participant's full rendering.

    Messages are ordered by turn (nulls last), then speaker and text, and deduplicated on all four columns. Null
    text is treated as empty, and long text is never truncated. A null or blank speaker is rendered as a user named
    ``unknown`` and is not a participant, so a conversation with only these and system messages produces no rows.
    Rows with a null ``conv_id`` form one conversation. Reserved markers in a text or name get a space after their
    first character to prevent turn injection. Other columns are ignored. Empty input gives empty output.
    """
    speaker_name = F.nullif(
        F.trim(F.regexp_replace(F.col(speaker_col).cast("string"), r"(?U)\s+", " ")),
        F.lit(""),
    )
    cleaned = messages.select(
        F.col("conv_id").cast("long"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            _sanitize_reserved_markers(speaker_name, template).alias("speaker"),
            _sanitize_reserved_markers(F.coalesce("text", F.lit("")), template).alias(
                "text"
            ),
        ).alias("message"),
    )
    long_convs = stage(
        cleaned.groupBy("conv_id")
        .count()
        .filter(F.col("count") > messages_per_part)
        .select("conv_id")
    )
    short_convs = _group_messages(
        null_safe_join(cleaned, long_convs, ["conv_id"], "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    participants = F.array_remove(
        F.array_distinct(F.array_compact("messages.speaker")), SYSTEM_SPEAKER
    )
    single_part_cols = {
        "start": F.lit(0).cast("long"),
        "n_parts": F.lit(1).cast("long"),
    }
    parts = short_convs.withColumns({"assistants": participants} | single_part_cols)
    if not long_convs.isEmpty():
        numbered = with_row_number(
            null_safe_join(cleaned, long_convs, ["conv_id"]).distinct(),
            ["conv_id"],
            ["message"],
            "place",
        )
        chunked = numbered.selectExpr(
            "conv_id", "message", f"place div {messages_per_part} AS part"
        )
        parts = parts.unionByName(
            null_safe_join(
                _build_perspectives(chunked, template),
                _group_messages(chunked),
                ["conv_id", "part"],
            )
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rendered, n_characters = [], 0
        for part in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for assistant in part["assistants"]:
                rendered.append(part | _render(part["messages"], assistant, template))
                n_characters += len(rendered[-1]["text"])
                if n_characters > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rendered, _RENDERING_SCHEMA)
                    rendered, n_characters = [], 0
        yield pa.RecordBatch.from_pylist(rendered, _RENDERING_SCHEMA)

    return parts.mapInArrow(render_batches, from_arrow_schema(_RENDERING_SCHEMA))


def with_token_masks(renderings: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of the same length to rows with ``text`` and ``loss_spans``.

    Segments inside and outside the spans are encoded separately, so no token crosses a span boundary. Null or empty
    text produces no ids, and long text is never truncated. Spans may be unordered, overlap or extend past the text;
    null lists, spans and bounds are ignored. Rows are encoded independently, including duplicates, so empty input
    gives empty output. Other columns pass through, including nulls, unless they share a name with an output column.
    """
    tokenizer = renderings.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>")
    def tokenize(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_weight(byte_lengths(texts) + 1_000, 1 << 20):
            segments, n_segments, in_loss_span = [], [], []
            for text, row_spans in zip(
                texts[row_slice].to_pylist(), spans[row_slice].to_pylist()
            ):
                bounds = [
                    0,
                    *(
                        offset
                        for span in row_spans or ()
                        for offset in (span["start"], span["end"])
                    ),
                    len(text),
                ]
                segments += [
                    text[start:end] for start, end in pairwise(accumulate(bounds, max))
                ]
                in_loss_span += [i % 2 == 1 for i in range(len(bounds) - 1)]
                n_segments.append(len(bounds) - 1)
            ids = encode_words(tokenizer.value, pa.array(segments))
            n_ids = sums(list_lengths(ids), n_segments)
            mask = to_list_array(np.repeat(in_loss_span, list_lengths(ids)), n_ids)
            chunks.append(
                pa.StructArray.from_arrays(
                    [to_list_array(ids.flatten(), n_ids), mask],
                    ["input_ids", "loss_mask"],
                )
            )
        return pa.concat_arrays(chunks)

    sorted_spans = F.sort_array(
        F.filter("loss_spans", lambda span: span.start < span.end)
    )
    return with_struct_fields(
        renderings, tokenize(F.coalesce("text", F.lit("")), sorted_spans)
    )


def _group_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set("message")).alias("messages")
    )


def _build_perspectives(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per conversation part and participant, with its ``start`` offset and ``n_parts``.

    Offsets are computed from lengths alone, since two renderings of a part differ only in their assistants' headers.
    """
    header_length = template.onlooker_header_length(F.col("message.speaker"))
    message_length = (
        header_length
        + F.length("message.text").cast("long")
        + len(template.end + template.separator)
    )
    agg_exprs = F.sum(message_length).alias("length"), F.sum(
        len(template.assistant) - header_length
    ).alias("own_change")
    # Wrap the id in a struct to make the join key null-safe.
    keyed = messages.withColumns(
        {"conversation": F.struct("conv_id"), "speaker": F.col("message.speaker")}
    )
    speaker_totals = stage(
        keyed.groupBy("conversation", "part", "speaker").agg(*agg_exprs)
    )

    parts = speaker_totals.groupBy("conversation", "part").agg(
        F.sum("length").alias("length")
    )
    part_counts = parts.groupBy("conversation").agg(F.count("*").alias("n_parts"))
    participants = (
        speaker_totals.filter(F.col("speaker") != SYSTEM_SPEAKER)
        .select("conversation", "speaker")
        .distinct()
    )
    pairs = join_in_blocks(
        parts,
        null_safe_join(participants, part_counts, ["conversation"]),
        "conversation",
        _PARTS_PER_BLOCK,
    )
    pairs = pairs.join(
        speaker_totals.drop("length"), ["conversation", "part", "speaker"], "left"
    )
    with_lengths = pairs.withColumn(
        "length", F.col("length") + F.coalesce("own_change", F.lit(0))
    )
    with_offsets = with_exclusive_running_total(
        with_lengths, ["conversation", "speaker"], "part", "length", "start"
    )
    return with_offsets.select(
        "conversation.conv_id",
        "part",
        F.array("speaker").alias("assistants"),
        "start",
        "n_parts",
    )


def _sanitize_reserved_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in template.reserved:
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render(messages: list[dict], assistant: str, template: ChatTemplate) -> dict:
    rendered, spans, offset = [], [], 0
    for message in messages:
        speaker = message["speaker"]
        body = message["text"] + template.end
        header = template.header(speaker, assistant)
        if speaker == assistant:
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        rendered.append(header + body + template.separator)
        offset += len(rendered[-1])
    return {
        "assistant": assistant,
        "n_messages": len(messages),
        "text": "".join(rendered),
        "loss_spans": spans,
    }
