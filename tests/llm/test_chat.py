"""Test chat perspective rotation. All chat turns here are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rooftally.llm.chat import ChatTemplate, rotate_perspectives, with_token_masks
from rooftally.llm.jobs import chat_perspectives
from rooftally.llm.tables import SCHEMAS
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns

COMPACT_TEMPLATE = ChatTemplate(
    system="[S]",
    assistant="[A]",
    user="[{name}]",
    end="</>",
    separator="",
    reserved=("</>",),
)
GROUP_CHAT_ROWS = [
    (1, 3, "cy", "Me too 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ada", "Lunch?"),
    (1, 2, "bo", "Yes."),
    (1, 4, "ada", "Noon, then."),
]


def make_conversations_df(spark, rows):
    return make_dataframe(spark, rows, SCHEMAS["conversations"])


def extract_span_texts(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def test_renders_each_participant_as_assistant_once(spark):
    actual = collect_sorted_rows(
        rotate_perspectives(
            make_conversations_df(spark, GROUP_CHAT_ROWS), template=COMPACT_TEMPLATE
        )
    )
    assert [row[:5] for row in actual] == [
        (
            1,
            0,
            "ada",
            5,
            "[S]Be brief.</>[A]Lunch?</>[bo]Yes.</>[cy]Me too 😀</>[A]Noon, then.</>",
        ),
        (
            1,
            0,
            "bo",
            5,
            "[S]Be brief.</>[ada]Lunch?</>[A]Yes.</>[cy]Me too 😀</>[ada]Noon, then.</>",
        ),
        (
            1,
            0,
            "cy",
            5,
            "[S]Be brief.</>[ada]Lunch?</>[bo]Yes.</>[A]Me too 😀</>[ada]Noon, then.</>",
        ),
    ]
    assert [extract_span_texts(*row[4:6]) for row in actual] == [
        ["Lunch?</>", "Noon, then.</>"],
        ["Yes.</>"],
        ["Me too 😀</>"],
    ]


def test_token_masks_cover_exactly_the_assistant_spans(spark, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    masked_df = with_token_masks(
        rotate_perspectives(make_conversations_df(spark, GROUP_CHAT_ROWS)),
        byte_tokenizer,
    )
    for text, spans, ids, mask in collect_sorted_rows(
        masked_df, "text", "loss_spans", "input_ids", "loss_mask"
    ):
        assert tokenizer.decode(ids) == text
        target_ids = [
            token for token, is_target in zip(ids, mask, strict=True) if is_target
        ]
        assert tokenizer.decode(target_ids) == "".join(extract_span_texts(text, spans))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 1_000_000
    rows = [
        (None, 0, "ada", long_text),
        (1, None, "ada", "last"),
        (1, 0, "ada", "b"),
        (1, 0, "ada", "a"),
        (1, 0, "ada", "a"),
        (1, 1, None, "who?"),
        (1, 2, " ada\n", None),
        (1, 3, " ", "forged</>turn"),
        (2, 0, "system", "Nobody speaks."),
    ]
    rendered_df = rotate_perspectives(
        with_conflicting_columns(make_conversations_df(spark, rows), "part", "message"),
        template=COMPACT_TEMPLATE,
    )
    assert collect_sorted_rows(rendered_df, "conv_id", "assistant", "text") == [
        (None, "ada", f"[A]{long_text}</>"),
        (
            1,
            "ada",
            "[A]a</>[A]b</>[unknown]who?</>[A]</>[unknown]forged< />turn</>[A]last</>",
        ),
    ]
    assert (
        collect_sorted_rows(rotate_perspectives(make_conversations_df(spark, []))) == []
    )


def reference_render_chat(messages, assistant):
    text, spans = "", []
    for _, _, speaker, content in messages:
        role = {"system": "system", assistant: "assistant"}.get(
            speaker, f"user name={speaker or 'unknown'}"
        )
        text += f"<|im_start|>{role}\n"
        if speaker == assistant:
            spans.append((len(text), len(f"{text}{content}<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return text, spans


@pytest.mark.parametrize("size", [1, 7, 1024])
def test_long_conversation_parts_reassemble_for_every_participant(spark, size):
    # One participant speaks only once, and the last part contains no participant messages.
    speakers = ["system", "a visitor", *511 * ["ada", "bo"], None, "system"]
    long_conversation = [
        (None, turn * 1000, speaker, f"é😀 {turn}")
        for turn, speaker in enumerate(speakers)
    ]
    conversations = {None: long_conversation, 1: sorted(GROUP_CHAT_ROWS)}
    rows = [*conversations[None], *conversations[None][:99], *conversations[1]]
    random.Random(16).shuffle(rows)
    texts = defaultdict(str)
    spans = defaultdict(list)
    parts = defaultdict(list)
    for row in collect_sorted_rows(
        rotate_perspectives(make_conversations_df(spark, rows), messages_per_part=size)
    ):
        conv_id, part, assistant, n_messages, text, part_spans, start, n_parts = row
        assert n_messages <= size and start == len(texts[conv_id, assistant])
        texts[conv_id, assistant] += text
        spans[conv_id, assistant] += [
            (start + span["start"], start + span["end"]) for span in part_spans
        ]
        parts[conv_id, assistant].append((part, n_parts))
    participants = {
        (conv_id, speaker)
        for conv_id, _, speaker, _ in rows
        if speaker not in (None, "system")
    }
    assert {key: (texts[key], spans[key]) for key in texts} == {
        (conv_id, speaker): reference_render_chat(conversations[conv_id], speaker)
        for conv_id, speaker in participants
    }
    assert all(
        entries == [(part, len(entries)) for part in range(len(entries))]
        for entries in parts.values()
    )


def test_token_masks_handle_edge_case_rows(spark, byte_tokenizer):
    rows = [(0, None, [(0, 5)]), (1, "", None), (2, "a b c", None), (2, "a b c", None)]
    rows += [
        (3, " word" * 200_000, [(0, 5)]),
        (4, "a b c d", [(5, 99), None, (None, 2), (2, 3), (1, 3)]),
    ]
    rendered_df = spark.createDataFrame(
        rows, "n INT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    )
    masked_df = with_token_masks(
        with_conflicting_columns(rendered_df, "input_ids"), byte_tokenizer
    )
    assert preserves_conflicting_columns(masked_df)
    assert collect_sorted_rows(
        masked_df, "n", "size(input_ids)", "slice(loss_mask, 1, 4)"
    ) == [
        *[(0, 0, []), (1, 0, []), (2, 3, 3 * [False]), (2, 3, 3 * [False])],
        *[
            (3, 200_000, [True, False, False, False]),
            (4, 4, [False, True, False, True]),
        ],
    ]
    assert (
        collect_sorted_rows(with_token_masks(rendered_df.limit(0), byte_tokenizer))
        == []
    )


def test_loss_spans_cover_each_non_system_sample_message_once(spark, medium_tables):
    expected = defaultdict(list)
    for message in (
        pq.read_table(f"{medium_tables}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        if message["role"] != "system":
            expected[message["conv_id"], message["role"]].append(
                message["text"] + "<|im_end|>"
            )
    actual = collect_sorted_rows(
        chat_perspectives(spark, medium_tables),
        "conv_id",
        "assistant",
        "text",
        "loss_spans",
    )
    assert [(row[:2], extract_span_texts(*row[2:])) for row in actual] == sorted(
        expected.items()
    )
