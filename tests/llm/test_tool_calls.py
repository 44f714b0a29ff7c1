"""Tests for tool call linking. All chat turns, tools and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from spokework.llm import topological
from spokework.llm.json_values import parse, find_schema_violations
from spokework.llm.tool_calls import CALL, RESULT, format_conversations
from spokework.llm.topological import NEVER, order_by_dependencies
from tests.llm.corpora import with_conflicting_columns

LOG_SCHEMA = "conv_id long, turn long, role string, text string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "at": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["hour"]},
        },
    },
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "any": {}}
LONG_TEXT = "long " * 300_000


def make_tool_call(call_id, *dependencies, name="any", **extra_fields):
    return CALL, json.dumps(
        {"name": name, "id": call_id, "depends_on": dependencies, **extra_fields},
        indent=1,
    )


def result(call_id, content="ok"):
    return RESULT, json.dumps({"tool_call_id": call_id, "content": content})


CONVERSATIONS = {
    1: [
        ("user", 'Is it "warm"?'),
        make_tool_call("c", "b", "a", "a"),
        make_tool_call(
            "b", "a", name="weather", arguments='{"days": 2.0, "city": "K\\u00f6ln"}'
        ),
        result("a"),
        make_tool_call("a", arguments={"z": [{"y": 1.50, "x": None}], "a": True}),
        result("c", None),
        result("b", {"rain": False, "degrees": 21}),
        ("assistant", "Yes."),
    ],
    2: [
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
        make_tool_call("z", "y"),
        make_tool_call("self", "self"),
        make_tool_call("a", "gone", name="weather", arguments={"days": 9}),
        make_tool_call("a"),
        result("a", "first"),
        result("a", "second"),
        result("b"),
        make_tool_call("d", name="dance"),
        (CALL, '{"id": "e", "name": "any"} trailing'),
        (CALL, '{"id": 7, "name": "any"}'),
        (RESULT, None),
    ],
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in CONVERSATIONS.items()
        for turn, message in enumerate(messages)
    ]
    rows += rows[:3] + [
        (None, None, None, None),
        (None, 3, "user", LONG_TEXT),
        (None, 3, "user", ""),
    ]
    rows += [
        (None, 1, *make_tool_call("q", "r")),
        (None, 1, *make_tool_call("r")),
        (None, 1, *make_tool_call("p")),
    ]
    log_df = with_conflicting_columns(
        spark.createDataFrame(rows, LOG_SCHEMA), "call_id", "faults", "position", "node"
    )
    rows_by_conversation = defaultdict(list)
    for row in format_conversations(log_df, TOOLS).orderBy("position").collect():
        assert row.position == len(rows_by_conversation[row.conv_id])
        rows_by_conversation[row.conv_id].append(row)
    return rows_by_conversation


def test_calls_are_ordered_by_dependency_and_serialized_as_canonical_json(formatted):
    def make_call_message(call_id, name, arguments, dependencies):
        return {
            "role": CALL,
            "id": call_id,
            "name": name,
            "arguments": arguments,
            "depends_on": dependencies,
        }

    def make_result_message(call_id, name, content):
        return {
            "role": RESULT,
            "tool_call_id": call_id,
            "name": name,
            "content": content,
        }

    expected = [
        {"role": "user", "content": 'Is it "warm"?'},
        make_call_message("a", "any", {"z": [{"y": 1.5, "x": None}], "a": True}, []),
        make_result_message("a", "any", "ok"),
        make_call_message("b", "weather", {"days": 2, "city": "Köln"}, ["a"]),
        make_result_message("b", "weather", {"rain": False, "degrees": 21}),
        make_call_message("c", "any", {}, ["a", "b"]),
        make_result_message("c", "any", None),
        {"role": "assistant", "content": "Yes."},
    ]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert [row.message for row in formatted[1]] == [
        json.dumps(message, **canonical_options) for message in expected
    ]
    assert not any(row.faults for row in formatted[1])


def test_reports_all_validation_errors(formatted):
    assert [(row.role, row.call_id, row.faults) for row in formatted[2]] == [
        (
            CALL,
            "a",
            [
                "arguments.city:required",
                "arguments.days:maximum",
                "reused_id",
                "missing_dependency",
            ],
        ),
        (RESULT, "a", ["reused_id"]),
        (CALL, "a", ["reused_id"]),
        (RESULT, "a", ["reused_id"]),
        (RESULT, "b", ["orphan"]),
        (CALL, "d", ["unknown_tool", "unanswered"]),
        (CALL, None, ["malformed"]),
        (CALL, None, ["malformed"]),
        (RESULT, None, ["malformed"]),
        *[
            (CALL, call_id, ["unanswered", "circular"])
            for call_id in ("self", "x", "y", "z")
        ],
    ]
    tool_results = [json.loads(formatted[2][n].message) for n in (1, 3)]
    assert [(message["name"], message["content"]) for message in tool_results] == [
        ("weather", "first"),
        (None, "second"),
    ]


def test_nulls_ties_and_long_texts(formatted):
    rows = formatted[None]
    assert [row.call_id for row in rows] == ["p", "r", "q", None, None, None]
    assert {json.loads(row.message)["content"] for row in rows[3:5]} == {LONG_TEXT, ""}
    assert rows[5].message == '{"content":null,"role":null}'


def test_empty_table(spark):
    assert (
        format_conversations(spark.createDataFrame([], LOG_SCHEMA), TOOLS).collect()
        == []
    )


def test_json_schema_validation(spark):
    cases = {
        '{"city": "Oslo", "days": null, "unit": 0, "at": [{"hour": 1}]}': [],
        '{"city": "o", "unit": "0"}': [
            "$.city:pattern",
            "$.city:minLength",
            "$.unit:enum",
        ],
        '{"city": null, "days": 1.5}': ["$.city:type", "$.days:type"],
        '{"city": 12, "days": "3"}': ["$.city:type", "$.days:type"],
        '{"City": "Oslo", "days": 0}': [
            "$.city:required",
            "$:additionalProperties",
            "$.days:minimum",
        ],
        '{"city": "Oslo", "at": [{}, {}, 3]}': [
            "$.at:maxItems",
            "$.at[].hour:required",
            "$.at[]:type",
        ],
        "[]": ["$:type"],
        "null": ["$:type"],
    }
    df = spark.createDataFrame(zip(cases), "text string").withColumn(
        "value", parse(col("text"))
    )
    assert (
        dict(
            df.select(
                "text", find_schema_violations(col("value"), WEATHER_TOOL_SCHEMA, "$")
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("value"), {"oneOf": []}, "$")


def test_topological_order_matches_sequential_edge_relaxation(spark, monkeypatch):
    save_calls = []
    original_save = topological.save_and_measure
    monkeypatch.setattr(
        topological,
        "save_and_measure",
        lambda *args, **kwargs: save_calls.append(1) or original_save(*args, **kwargs),
    )
    rng = random.Random(5)
    turns = {n: rng.randrange(4) for n in range(40)} | {n: n for n in range(100, 400)}
    edges = {(n, rng.randrange(n)) for n in range(1, 40) for _ in range(2)} | {
        (30, 35),
        (35, 30),
    }
    edges |= {(n, n + 1) for n in range(100, 399)}

    expected = {node: (turn, 0) for node, turn in turns.items()}
    for _ in range(2 * len(turns)):
        for node, dependency in edges:
            expected[node] = max(
                expected[node], (expected[dependency][0], expected[dependency][1] + 1)
            )
    expected = {
        n: position if position[1] < len(turns) else (NEVER, 0)
        for n, position in expected.items()
    }

    ordered_df = order_by_dependencies(
        spark.createDataFrame(turns.items(), "node long, turn long"),
        spark.createDataFrame(edges, "node long, needs long"),
    )
    assert {row.node: (row.turn, row.depth) for row in ordered_df.collect()} == expected
    assert len(save_calls) < 50
