"""Tests for tool-call linking, using synthetic conversations."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from viewtrail.llm.canonical_json import canonical_json, parse_json
from viewtrail.llm.json_schema import prepare_schema, iter_violations
from viewtrail.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls

TOOLS = {
    "any": True,
    "find": {
        "type": "object",
        "required": ["q"],
        "additionalProperties": False,
        "properties": {
            "q": {"type": "string", "minLength": 1, "pattern": "^[a-zé]*$"},
            "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
            "tags": {
                "type": ["array", "null"],
                "maxItems": 2,
                "items": {"enum": [1, "x"]},
            },
            "mode": {"anyOf": [{"const": "fast"}, {"type": "number"}]},
        },
    },
}
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=10,
)


def make_tool_call(call_id, *depends_on, tool="any", arguments=None) -> tuple:
    return call_id, tool, arguments, list(depends_on)


def make_assistant_message(turn, *calls, chat=1) -> tuple:
    return chat, turn, "assistant", None, None, list(calls)


def make_tool_message(turn, call_id, text="done", chat=1) -> tuple:
    return chat, turn, "tool", text, call_id, None


def collect_linked_calls(spark, messages: list[tuple]) -> list:
    conflicting_columns = (
        f"1 AS {name}"
        for name in ("kind", "place", "chat", "position", "json", "call_id")
    )
    messages_df = spark.createDataFrame(messages, MESSAGE_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    return link_tool_calls(messages_df, TOOLS).orderBy("conv_id", "position").collect()


@settings(deadline=None, database=None)
@given(JSON_VALUES)
def test_canonical_json_round_trips_and_ignores_formatting(value):
    text = canonical_json(parse_json(json.dumps(value)))
    assert parse_json(text) == parse_json(json.dumps(value))
    assert text == canonical_json(
        parse_json(json.dumps(value, indent=1, sort_keys=True))
    )


def test_canonicalises_numbers_without_precision_loss():
    text = "[1.0, 1e2, -0.0, 0.0000010, 1E-7, 12e20, 12345678901234567891, -2.50]"
    assert (
        canonical_json(parse_json(text))
        == "[1,100,0,0.000001,1e-7,1.2e+21,12345678901234567891,-2.5]"
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"a":1,"a":2}',
        "NaN",
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
        "1e" + "9" * 30,
        "{} x",
    ],
    ids=len,
)
def test_rejects_malformed_or_unsafe_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    ("arguments", "broken"),
    [
        ('{"q": "é", "n": 9.0, "tags": [1.0, "x"], "mode": 2}', []),
        ("[]", ["$ breaks type"]),
        (
            '{"n": true, "z": 1}',
            ["$ breaks required", "$.n breaks type", "$.z is not allowed"],
        ),
        ('{"q": "", "n": 10}', ["$.n breaks exclusiveMaximum", "$.q breaks minLength"]),
        ('{"q": "A", "mode": "slow"}', ["$.mode breaks anyOf", "$.q breaks pattern"]),
        (
            '{"q": "a", "tags": [1, 1, true]}',
            ["$.tags breaks maxItems", "$.tags[2] breaks enum"],
        ),
    ],
)
def test_reports_schema_violations(arguments, broken):
    assert (
        list(iter_violations(parse_json(arguments), prepare_schema(TOOLS["find"])))
        == broken
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        prepare_schema({"properties": {"a": {"oneOf": []}}})


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    assistant_message = make_assistant_message(
        1,
        make_tool_call("b", "a"),
        make_tool_call("a", tool="find", arguments='{ "q": "\\u00e9", "n": 2.0 }'),
    )
    messages = [
        make_tool_message(3, "a", "A"),
        make_tool_message(2, "b", "B"),
        assistant_message,
        (1, 0, "user", 'say "hi"', None, None),
    ]
    items = collect_linked_calls(spark, messages)
    assert [(item.position, item.problems) for item in items] == [
        (n, []) for n in range(6)
    ]
    assert [item.json for item in items] == [
        '{"kind":"message","role":"user","text":"say \\"hi\\""}',
        '{"kind":"message","role":"assistant","text":null}',
        '{"arguments":{"n":2,"q":"é"},"call_id":"a","depends_on":[],"kind":"call","name":"find"}',
        '{"call_id":"a","kind":"result","name":"find","text":"A"}',
        '{"arguments":{},"call_id":"b","depends_on":["a"],"kind":"call","name":"any"}',
        '{"call_id":"b","kind":"result","name":"any","text":"B"}',
    ]


def test_reports_all_problems_without_dropping_items(spark):
    messages = [
        make_tool_message(0, "early"),
        *[
            make_assistant_message(
                1,
                make_tool_call("loop", "loop"),
                None,
                make_tool_call("early", "future", None),
                make_tool_call(None, tool=None),
            )
        ]
        * 2,
        make_assistant_message(
            2,
            make_tool_call("future", "loop", arguments="{cut"),
            make_tool_call("early", tool="find"),
        ),
        make_tool_message(3, "future"),
        make_tool_message(4, "future", "x" * 10**6),
        make_tool_message(5, "stranger"),
        make_tool_message(None, None),
        make_tool_message(6, "loop", chat=2),
        (None,) * 6,
    ]
    items = collect_linked_calls(spark, messages)
    assert [
        (item.conv_id, item.kind, item.call_id, *item.problems) for item in items
    ] == [
        (None, "message", None),
        (1, "message", None),
        (1, "call", "early", "unmet_dependency"),
        (1, "result", "early", "result_before_call"),
        (1, "call", None, "missing_id", "unknown_tool"),
        (1, "call", "loop", "dependency_cycle", "missing_result"),
        (1, "message", None),
        (1, "call", "future", "malformed_arguments"),
        (1, "result", "future"),
        (1, "call", "early", "duplicate_id", "invalid_arguments: $ breaks required"),
        (1, "result", "future", "duplicate_result"),
        (1, "result", "stranger", "orphan_result"),
        (1, "result", None, "missing_id"),
        (2, "result", "loop", "orphan_result"),
    ]


def test_links_conversation_and_call_id_spanning_many_partitions(awkward_spark):
    turns = random.Random(8).sample(range(100, 200), 100)
    messages = [
        make_assistant_message(n, make_tool_call(f"c{n}", *[f"c{n - 1}"][:n]))
        for n in range(100)
    ]
    messages += [make_tool_message(turn, f"c{n}") for n, turn in enumerate(turns)]
    messages += [make_tool_message(500, "c0", str(n)) for n in range(150)]
    items = collect_linked_calls(awkward_spark, messages)
    assert [item.position for item in items] == list(range(450))
    expected_valid = [
        (call_id, []) for n in range(100) for call_id in (None, f"c{n}", f"c{n}")
    ]
    assert [(item.call_id, item.problems) for item in items] == expected_valid + [
        ("c0", ["duplicate_result"])
    ] * 150


def test_empty_input_returns_no_rows(spark):
    assert collect_linked_calls(spark, []) == []
