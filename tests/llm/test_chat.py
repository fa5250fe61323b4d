"""Tests for tool call linking and chat transcripts. All conversations are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, assert_no_python_udf_or_cartesian
from tests.support import collect_sorted
from tripmill.llm.chat import link_tool_calls, transcripts
from tripmill.llm.chat.schemas import find_schema_violations
from tripmill.runtime import create_small_dataframe

MESSAGE_SCHEMA = (
    "conv_id long, turn int, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOL_ARGUMENTS_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": ["string", "null"], "minLength": 1, "maxLength": 5},
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "in": {"type": "array", "items": {"properties": {"unit": {"enum": ["km", 1]}}}},
    },
}


def make_tool_call_message(conv_id, turn, *calls):
    return (
        conv_id,
        turn,
        "assistant",
        "wait",
        [(call_id, "find", args) for call_id, args in calls],
        None,
    )


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


CONVERSATIONS = [
    (1, 0, "user", 'Say "é"\n', None, None),
    make_tool_call_message(
        1,
        1,
        ("c", '{"q":"${b.x}","n":"${a}"}'),
        ("b", '{"q":"${a}"}'),
        ("a", '{ "q":"x", "n":2.0}'),
    ),
    *(
        result(1, turn, call_id, call_id)
        for turn, call_id in ((2, "c"), (3, "a"), (9, "b"))
    ),
    (1, 5, "assistant", "so", None, None),
    *[
        make_tool_call_message(2, 0, ("a", '{"q":"${b}"}'), ("b", '{"q":"${a}"}')),
        result(2, 1, "a"),
    ]
    * 2,
    *(
        make_tool_call_message(3, 0, ("a", "{oops")),
        result(3, 1, "a"),
        result(3, 2, "a"),
        result(3, 3, "z"),
    ),
    *(
        make_tool_call_message(4, 0, ("a", '{"q":"${b}"}')),
        make_tool_call_message(4, 2, ("b", '{"q":"${a}"}'), ("a", '{"q":7}')),
    ),
    *(result(4, 1, "a"), result(4, 3, "b")),
    (5, 0, "assistant", None, [(None, "other", None)], None),
    result(5, 1, None),
    *((6, turn, "user", text, [], None) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def tools(spark):
    return create_small_dataframe(
        spark,
        [("find", json.dumps(TOOL_ARGUMENTS_SCHEMA))] * 2,
        "name string, parameters string",
    )


@pytest.fixture(scope="module")
def records(spark, tools) -> dict:
    messages = create_small_dataframe(spark, CONVERSATIONS[::-1], MESSAGE_SCHEMA)
    events = link_tool_calls(
        messages.withColumns({"tie": F.lit(1), "id": F.lit(1)}), tools
    )
    assert_no_python_udf_or_cartesian(events)
    return {row.conv_id: row for row in transcripts(events).collect()}


def test_orders_calls_by_dependency_with_each_result_after_its_call(records):
    def make_call_and_result(content, call_id, **arguments):
        calls = [{"arguments": arguments, "id": call_id, "name": "find"}]
        tool_result = {"content": call_id, "role": "tool", "tool_call_id": call_id}
        return {
            "content": content,
            "role": "assistant",
            "tool_calls": calls,
        }, tool_result

    assert json.loads(records[1].json)["messages"] == [
        {"content": 'Say "é"\n', "role": "user"},
        *make_call_and_result("wait", "a", q="x", n=2),
        *make_call_and_result(None, "b", q="${a}"),
        *make_call_and_result(None, "c", q="${b.x}", n="${a}"),
        {"content": "so", "role": "assistant"},
    ]


def test_json_is_canonical_and_preserves_full_text(records):
    for record in records.values():
        parsed = json.loads(record.json)
        compact = json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert record.json == compact.replace(r"\u000b", r"\u000B")
        assert record.n_messages == len(parsed["messages"])
    assert [
        message["content"] for message in json.loads(records[6].json)["messages"]
    ] == EDGE_CASE_TEXTS


def test_reports_validation_errors_without_dropping_messages(records):
    assert {
        conv_id: (row.n_messages, row.problems) for conv_id, row in records.items()
    } == {
        1: (8, []),
        2: (2, ["a cycle", "b no_result", "b cycle"]),
        3: (4, ["a malformed_arguments", "a repeated_id", "a no_call", "z no_call"]),
        4: (5, ["a dangling_reference", "a repeated_id", "a no_result", "a $.q: type"]),
        5: (
            2,
            "missing_id no_result unknown_tool malformed_arguments missing_id no_call".split(),
        ),
        6: (len(EDGE_CASE_TEXTS), []),
        None: (1, ["missing_turn", "missing_role"]),
    }


def test_arguments_are_validated_at_every_depth(spark):
    cases = {
        '{"q":null,"n":9.0,"in":[{"unit":1},{"free":2},3]}': [],
        '{"q":"?","n":"?"}': [],
        "[]": ["$: type"],
        '{"n":0,"x":1}': ["$: required", "$.n: minimum", "$.x: unexpected"],
        '{"q":"","n":9.5}': ["$.n: type", "$.n: maximum", "$.q: minLength"],
        '{"q":"toolong","n":"5"}': ["$.n: type", "$.q: maxLength"],
        '{"q":true,"in":[{"unit":"km"},{"unit":"1"}]}': [
            "$.q: type",
            "$.in.1.unit: enum",
        ],
    }
    df = create_small_dataframe(spark, zip(cases), "text string")
    violations = find_schema_violations(
        F.parse_json("text"), F.lit(json.dumps(TOOL_ARGUMENTS_SCHEMA)), r"^\?$"
    )
    assert dict(df.select("text", violations).collect()) == cases


def test_splits_long_conversations_and_tied_turns_into_bounded_records(spark, tools):
    rows = [(1, i, "user", "hi") for i in range(25)] + [
        (2, 0, "user", str(i)) for i in range(200)
    ]
    messages = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    records = transcripts(link_tool_calls(messages, tools.limit(0)), turns_per_part=10)
    sizes = collect_sorted(records, "conv_id", "part", "n_messages")
    assert sizes[:3] == [(1, 0, 10), (1, 1, 10), (1, 2, 5)]
    assert sum(n for *_, n in sizes[3:]) == 200 and max(n for *_, n in sizes) < 70
    assert transcripts(link_tool_calls(messages.limit(0), tools)).isEmpty()
