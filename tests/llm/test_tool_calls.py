"""Test tool call linking, ordering, validation and canonicalization on synthetic conversations."""

import json

import pytest

from tests.support.rows import values
from tests.support.shuffles import rows_shuffled
from tillhouse.llm.json_values import (
    canonical_json,
    check_schema,
    parse_json,
    violations,
)
from tillhouse.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls, build_transcripts

SCHEMA = {
    "type": "object",
    "properties": {
        "n": {"type": "integer", "minimum": 1},
        "tags": {
            "maxItems": 2,
            "items": {"anyOf": [{"enum": [1]}, {"type": "string", "pattern": "^a"}]},
        },
    },
    "required": ["n"],
    "additionalProperties": False,
}
TOOLS = {"count": SCHEMA}


def user_message(turn: int | None, text: str | None, conv_id: int | None = 1) -> tuple:
    return conv_id, turn, "user", text, None, None


def tool_call_message(turn: int, *calls: tuple) -> tuple:
    return 1, turn, "assistant", None, list(calls), None


def tool_result_message(turn: int, call_id: str | None, text: str = "ok") -> tuple:
    return 1, turn, "tool", text, None, call_id


def call(call_id: str | None, needs: str | None = None) -> tuple:
    return call_id, "count", json.dumps({"n": {"$result": needs} if needs else 1})


def test_calls_are_in_dependency_order_and_followed_by_their_results(spread_spark):
    rows = [
        tool_result_message(0, "a", "early"),
        user_message(0, "Hi"),
        tool_call_message(
            1,
            call("c", needs="b"),
            call("b", needs="a"),
            ("a", "count", ' {"n" : 2.0} '),
        ),
        tool_result_message(2, "c"),
        tool_result_message(5, "b"),
        tool_result_message(6, "b"),
        tool_result_message(3, "nobody"),
        tool_call_message(
            4,
            call("x", "y"),
            call("y", "x"),
            call("a"),
            call("d", "c"),
            call("e", "later"),
        ),
        tool_call_message(7, ("later", "guess", "{"), (None, "count", None)),
        (2, 0, "tool", "of another chat", None, "d"),
    ]
    events = link_tool_calls(
        spread_spark.createDataFrame(rows, MESSAGES_SCHEMA), TOOLS, max_events=3
    )
    ordered_events = values(events.drop("part"))
    assert [row[:2] for row in ordered_events] == [
        *((1, position) for position in range(16)),
        (2, 0),
    ]
    assert [
        (kind, call_id, *problems)
        for _, _, kind, call_id, problems, _ in ordered_events
    ] == [
        ("message", None),
        ("call", "a"),
        ("result", "a"),
        ("call", "b"),
        ("result", "b"),
        ("result", "b", "repeated_id"),
        ("call", "c"),
        ("result", "c"),
        ("result", "nobody", "orphan_result"),
        ("call", "a", "repeated_id"),
        ("call", "d", "missing_result"),
        ("call", "e", "unresolved_reference", "missing_result"),
        ("call", "x", "circular_reference", "missing_result"),
        ("call", "y", "circular_reference", "missing_result"),
        ("call", "later", "unknown_tool", "malformed_arguments", "missing_result"),
        ("call", None, "invalid_arguments: $ required", "missing_result"),
        ("result", "d", "orphan_result"),
    ]
    assert values(build_transcripts(events))[0][-1] == (
        '[{"content":"Hi","role":"user"},'
        '{"role":"assistant","tool_call":{"arguments":{"n":2},"id":"a","name":"count"}},'
        '{"content":"early","role":"tool","tool_call_id":"a"}]'
    )


def test_long_conversation_with_edge_case_rows_is_split_without_data_loss(spread_spark):
    texts = [None, "", "é\n" * 200_000, *map(str, range(300))]
    rows = [user_message(turn or None, text) for turn, text in enumerate(texts)]
    messages = spread_spark.createDataFrame(
        [*rows, rows[-1], user_message(1, "lost", None)], MESSAGES_SCHEMA
    )
    messages = messages.drop("tool_calls").selectExpr("*", "1 AS kind", "2 AS position")
    parts = values(
        build_transcripts(link_tool_calls(messages, TOOLS, max_events=100)),
        "part",
        "json",
    )
    assert len(parts) == 4
    assert [event["content"] for _, text in parts for event in json.loads(text)] == [
        *texts,
        "299",
    ]
    assert build_transcripts(link_tool_calls(messages.limit(0), TOOLS)).count() == 0


def test_conversation_is_split_only_when_it_exceeds_max_events(spread_spark):
    rows = [
        user_message(turn, "Hi", conv_id=length)
        for length in (2, 3, 4, 6)
        for turn in range(length)
    ]
    events = link_tool_calls(
        spread_spark.createDataFrame(rows, MESSAGES_SCHEMA), TOOLS, max_events=3
    )
    parts = values(build_transcripts(events), "conv_id", "part", "n_events")
    assert parts == [(2, 0, 2), (3, 0, 3), (4, 0, 3), (4, 1, 1), (6, 0, 3), (6, 1, 3)]


def test_short_conversation_texts_are_shuffled_once(spread_spark, tmp_path):
    rows = [
        user_message(turn, "Hi", conv_id) for conv_id in range(50) for turn in range(4)
    ]
    transcripts = build_transcripts(
        link_tool_calls(spread_spark.createDataFrame(rows, MESSAGES_SCHEMA), TOOLS)
    )
    n_text_and_position_rows = 2 * len(rows)
    assert (
        rows_shuffled(spread_spark, transcripts.collect, tmp_path / "log")
        == n_text_and_position_rows
    )


def test_canonical_json_normalises_equivalent_values():
    value = parse_json('{"b": [1e2, -0.0, 0.50], "a": "\\u00e9"}')
    assert canonical_json(value) == '{"a":"é","b":[100,0,0.5]}'


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 200 + "]" * 200]
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ({"n": 1, "tags": [1, "ab"]}, []),
        ({"n": True, "other": 1}, ["$.n type", "$.other forbidden"]),
        (
            {"n": 0, "tags": [True, "a", "a"]},
            ["$.n minimum", "$.tags maxItems", "$.tags[0] anyOf"],
        ),
        ([], ["$ type"]),
    ],
)
def test_violations_report_json_path_and_keyword(value, expected):
    assert list(violations(value, SCHEMA)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
