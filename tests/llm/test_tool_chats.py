"""Tests for tool-call linking and formatting. All conversations in this file are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import parse_json

from doorstep.llm.json_schema import find_violations
from doorstep.llm.tool_chats import format_tool_chats, link_tool_calls
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = f"{TURNS_SCHEMA}, call_id string, tool string, arguments string, depends_on array<string>"
BOOKING_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "nights": {"type": ["integer", "null"], "minimum": 1, "maximum": 30},
        "room": {"enum": ["single", 2]},
        "guests": {"type": "array", "maxItems": 2, "items": {"required": ["name"]}},
    },
}
TOOLS = {"book": BOOKING_SCHEMA, "any": {}}


def call(conv_id, turn, call_id, *depends_on, tool="any", arguments=None):
    return conv_id, turn, "assistant", None, call_id, tool, arguments, list(depends_on)


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, call_id


def summarize_conversations(spark, rows):
    """Return ordered message summaries per conversation: `?call`, `!result` or text, plus errors."""
    conversations = {}
    for row in (
        link_tool_calls(create_df(spark, rows, MESSAGES_SCHEMA), TOOLS)
        .orderBy("position")
        .collect()
    ):
        message = json.loads(row.json)
        summaries = conversations.setdefault(row.conv_id, [])
        label = message["content"]
        if row.is_call:
            label = f"?{message['tool_call'].get('id')}"
        elif message.get("role") == "tool":
            label = f"!{message.get('tool_call_id')}"
        assert row.position == len(summaries)
        summaries.append(" ".join([label, *row.problems]))
    return conversations


def test_serialises_conversation_as_canonical_json(spark):
    raw_arguments = (
        '{ "nights": 2.0, "guests": [{"name": "\\u00c9", "age": 3}], "city": "Oslo" }'
    )
    rows = [
        result(1, 9, "a", 'Room "12"\n'),
        (1, 2, "assistant", "Booked."),
        call(1, 1, "a", tool="book", arguments=raw_arguments),
        (1, 0, "user", "Two nights 😀"),
    ]
    messages_df = with_conflicting_columns(
        create_df(spark, rows * 2, MESSAGES_SCHEMA), "json level call position a.b"
    )
    arguments = {"city": "Oslo", "nights": 2, "guests": [{"name": "É", "age": 3}]}
    tool_call = {"id": "a", "name": "book", "arguments": arguments}
    expected = [
        {"role": "user", "content": "Two nights 😀"},
        {"role": "assistant", "content": "", "tool_call": tool_call},
        {"role": "tool", "content": 'Room "12"\n', "name": "book", "tool_call_id": "a"},
        {"role": "assistant", "content": "Booked."},
    ]
    expected_json = json.dumps(
        {"messages": expected}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    assert format_tool_chats(messages_df, TOOLS).collect() == [
        (1, 0, 4, 1, [], expected_json)
    ]


def test_calls_and_results_are_topologically_sorted(spark, either_slicing):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id in range(10):
        call_ids = rng.sample("abcdefgh", 8)
        for i, call_id in enumerate(call_ids):
            dependencies[conv_id, call_id] = [
                dep_id for dep_id in call_ids[:i] if rng.random() < 0.25
            ]
            rows += [
                call(conv_id, i // 6, call_id, *dependencies[conv_id, call_id]),
                result(conv_id, 0, call_id),
            ]
    conversations = summarize_conversations(spark, rng.sample(rows, len(rows)))
    for (conv_id, call_id), dep_ids in dependencies.items():
        get_position = conversations[conv_id].index
        assert all(
            get_position(f"!{dep_id}") < get_position(f"?{call_id}")
            for dep_id in dep_ids
        )
        assert get_position(f"?{call_id}") < get_position(f"!{call_id}")


def test_reports_validation_errors_without_dropping_messages(spark):
    rows = [
        call(1, 0, "a", "b"),
        call(1, 0, "b", "a"),
        call(1, 0, "c", "b"),
        call(1, 0, "d"),
    ]
    rows += [call(2, 0, "a", "b"), call(2, 1, "b", "nowhere", None)]
    rows += [result(conv_id, 5, call_id) for conv_id, _, _, _, call_id, *_ in rows]
    rows += [
        call(3, 0, "a", tool="other"),
        call(3, 1, "b", arguments="{} junk"),
        result(3, 2, "c"),
    ]
    rows += [call(4, 0, "a"), call(4, 1, "a"), result(4, 2, "a"), result(4, 3, "a")]
    rows += [call(5, 0, None, tool="book"), result(5, 0, None)]
    rows += [(5, 0, None, "tie"), (5, None, "user", "first")]
    rows += [call(None, None, "a"), result(None, None, "a")]
    cyclic_calls = [f"?{call_id} cyclic_dependency" for call_id in "abc"]
    assert summarize_conversations(spark, rows) == {
        1: ["?d", "!d", *cyclic_calls, "!a", "!b", "!c"],
        2: ["?a later_dependency", "!a", "?b unknown_dependency", "!b"],
        3: [
            "?a unknown_tool missing_result",
            "?b missing_result malformed_arguments",
            "!c orphan_result",
        ],
        4: [
            "?a duplicate_call_id",
            *["!a duplicate_result"] * 2,
            "?a duplicate_call_id",
        ],
        5: [
            "first",
            "tie",
            "?None missing_result $.city: required",
            "!None orphan_result",
        ],
        None: ["?a", "!a"],
    }


def test_validates_arguments_against_json_schema(spark):
    expected = {
        '{"city":"Oslo","nights":30.0,"room":2,"guests":[{"name":null},7]}': [],
        '{"city":"Oslo","nights":null}': [],
        '{"City":"Oslo"}': ["$.city: required", "$: additionalProperties"],
        '{"city":null,"nights":"0","guests":"[1,2,3]"}': [
            "$.city: type",
            "$.nights: type",
            "$.guests: type",
        ],
        '{"city":"o","room":"2"}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.room: enum",
        ],
        '{"city":"Oslo","nights":0.5}': ["$.nights: type", "$.nights: minimum"],
        '{"city":"Oslo","guests":[{},{},{}]}': [
            "$.guests: maxItems",
            "$.guests[].name: required",
        ],
        "[]": ["$: type"],
    }
    texts_df = create_df(spark, zip(expected), "text string")
    violations_df = texts_df.select(
        "text", find_violations(parse_json("text"), BOOKING_SCHEMA)
    )
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("text"), {"properties": {"a": {"oneOf": []}}})


def test_splits_long_conversation_without_tools_into_parts(spark, either_slicing):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, *map(str, range(238))]
    turns_df = create_df(
        spark,
        [(7, turn, "user", text) for turn, text in enumerate(texts)],
        TURNS_SCHEMA,
    )
    parts = format_tool_chats(turns_df, {}, part_messages=100).orderBy("part").collect()
    assert [(row.part, row.n_messages) for row in parts] == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    contents = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert contents == [text or "" for text in texts]


def test_empty_input_returns_no_conversations(spark):
    assert format_tool_chats(create_df(spark, [], MESSAGES_SCHEMA), TOOLS).isEmpty()
