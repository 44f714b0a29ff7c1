"""Link, order, validate and serialise chat logs that contain tool calls.

A log has one row per message, with `conv_id`, `turn`, `role` and `text`. Two roles contain JSON:

    tool_call    {"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}
    tool_result  {"tool_call_id": "b", "content": ...}

Calls run concurrently, so calls and results may be logged in any order. Joins and aggregations use
a composite key of conversation and call ID, so very large conversations do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    parse_json,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from spokework.llm.frames import (
    eager_shuffle_cleanup,
    matching_labels,
    with_running_totals,
)
from spokework.llm.json_values import (
    Schema,
    canonical_object,
    parse,
    find_schema_violations,
)
from spokework.llm.topological import NEVER, order_by_dependencies
from spokework.operators.lookup import Lookup
from spokework.storage.scratch import materialize

CALL, RESULT = "tool_call", "tool_result"

_ID_SCHEMA = {"type": "string", "minLength": 1}
_CALL_SCHEMA = {
    "type": "object",
    "required": ["id", "name"],
    "properties": {
        "id": _ID_SCHEMA,
        "name": _ID_SCHEMA,
        "depends_on": {"type": ["array", "null"], "items": _ID_SCHEMA},
    },
}
_RESULT_SCHEMA = {
    "type": "object",
    "required": ["tool_call_id"],
    "properties": {"tool_call_id": _ID_SCHEMA},
}


def format_conversations(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Serialise messages as canonical JSON and order them for training.

    Returns `conv_id`, a contiguous zero-based `position`, `role`, `call_id`, the JSON `message`,
    and `faults`. Message order is preserved, except that a call comes after its dependencies and a
    result directly follows its call. `tools` maps each tool name to the JSON Schema of its
    arguments, which may be an object or a JSON-encoded string. `faults` lists validation errors:

    - `malformed`: the call or result does not match the format above; it is kept as plain content.
    - `unknown_tool`, or `arguments.<path>:<keyword>` for each schema violation.
    - `unanswered`, `orphan`: a call without a result, or a result without a call, respectively.
    - `reused_id`: multiple calls, or multiple results, share this ID. Only the earliest is linked.
    - `missing_dependency`: the call depends on an ID that is not in its conversation.
    - `circular`: the call is in or depends on a cycle. These calls sort last.

    Rows are deduplicated. Rows with a null `conv_id` form one conversation, null turns sort last,
    and null roles and texts are serialised as null. Ties on `turn` are broken by call ID, then by
    message hash. Texts are never truncated. Empty input returns no rows; extra columns are ignored.
    """
    deduplicated = messages.select(
        "conv_id", col("turn").cast("long"), "role", "text"
    ).distinct()
    sort_keys = ["turn", "depth", "call_id", "part", xxhash64("message")]
    with eager_shuffle_cleanup(messages.sparkSession):
        parsed = materialize(_parse_messages(deduplicated, tools), "messages")
        calls, results = (
            _get_earliest_messages(parsed, role) for role in (CALL, RESULT)
        )
        joined = calls.hint("shuffle_hash").join(results, "node", "full")
        exchanges = materialize(joined, "exchanges")

        unlinked = parsed.filter("call_id IS NULL").unionByName(
            _find_duplicate_id_messages(parsed, exchanges)
        )
        linked = _explode_exchanges(
            exchanges.join(_resolve_call_order(exchanges), "node", "left")
        )
        all_messages = linked.unionByName(
            unlinked.drop("name", "needs"), allowMissingColumns=True
        )
        numbered = with_running_totals(
            all_messages, col("conv_id"), sort_keys, so_far=lit(1)
        )
    position = (col("so_far") - 1).alias("position")
    return numbered.select("conv_id", position, "role", "call_id", "message", "faults")


def _parse_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    def get_field(name: str, sql_type: str = "string") -> Column:
        return try_variant_get("body", f"$.{name}", sql_type)

    def is_valid_message(role: str, schema: Schema) -> Column:
        return (col("role") == role) & (
            size(find_schema_violations(col("body"), schema, "")) == 0
        )

    role, call_id, name, arguments = map(col, ("role", "call_id", "name", "arguments"))
    raw_args = coalesce(get_field("arguments", "variant"), parse_json(lit("{}")))
    decoded_args = when(
        schema_of_variant(raw_args) == "STRING", parse(raw_args.cast("string"))
    )
    dependencies = coalesce(get_field("depends_on", "array<string>"), array())
    id_from_call = when(is_valid_message(CALL, _CALL_SCHEMA), get_field("id"))
    with_body = messages.withColumn(
        "body", when(role.isin(CALL, RESULT), parse(col("text")))
    )
    parsed = with_body.withColumns(
        {
            "call_id": id_from_call.when(
                is_valid_message(RESULT, _RESULT_SCHEMA), get_field("tool_call_id")
            ),
            "name": get_field("name"),
            "arguments": coalesce(decoded_args, raw_args),
            "needs": sort_array(array_distinct(dependencies)),
        }
    )
    violations_by_tool = [
        when(name == tool, find_schema_violations(arguments, schema, "arguments"))
        for tool, schema in tools.items()
    ]
    call_json = canonical_object(
        role=role, id=call_id, name=name, arguments=arguments, depends_on=col("needs")
    )
    return parsed.select(
        "conv_id",
        least("turn", lit(NEVER - 1)).alias("turn"),
        "role",
        "call_id",
        "name",
        "needs",
        # A result's JSON needs the tool name from its call, so store only content until the join.
        when(call_id.isNull(), canonical_object(role=role, content=col("text")))
        .when(role == CALL, call_json)
        .otherwise(to_json(get_field("content", "variant")))
        .alias("message"),
        when(call_id.isNull(), matching_labels({"malformed": role.isin(CALL, RESULT)}))
        .when(role == CALL, coalesce(*violations_by_tool, array(lit("unknown_tool"))))
        .alias("faults"),
    )


def _get_earliest_messages(parsed: DataFrame, role: str) -> DataFrame:
    """Return the earliest `role` message per conversation and call ID, flagging reused IDs."""
    earliest = F.min(struct("turn", "message", "name", "needs", "faults"))
    return (
        parsed.filter((col("role") == role) & col("call_id").isNotNull())
        .groupBy(struct("conv_id", "call_id").alias("node"))
        .agg(earliest.withField("reused", count("*") > 1).alias(role))
    )


def _format_tool_result(call_id: Column, tool_name: Column, content: Column) -> Column:
    value = try_parse_json(content)
    return canonical_object(
        role=lit(RESULT), tool_call_id=call_id, name=tool_name, content=value
    )


def _find_duplicate_id_messages(parsed: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return calls and results that reuse the ID of an earlier message with the same role."""
    join_key = struct("conv_id", "call_id", "role").alias("key")
    flattened = exchanges.select("node.*", CALL, RESULT)
    earliest = flattened.unpivot(
        ["conv_id", "call_id"], [CALL, RESULT], "role", "first"
    )
    reused_ids = Lookup.of(earliest.filter("first.reused").select(join_key, "first"))
    result_json = _format_tool_result(col("call_id"), lit(None), col("message"))
    return (
        reused_ids.attach_to(
            parsed.filter("call_id IS NOT NULL").select("*", join_key), ["key"], "inner"
        )
        .filter("NOT (turn = first.turn AND message <=> first.message)")
        .withColumn(
            "message", when(col("role") == CALL, col("message")).otherwise(result_json)
        )
        .withColumn("faults", array(lit("reused_id")))
        .select(parsed.columns)
    )


def _resolve_call_order(exchanges: DataFrame) -> DataFrame:
    """Compute sort positions for calls that may need reordering, and flag missing dependencies."""
    calls = exchanges.filter(col(CALL).isNotNull()).select(
        "node", f"{CALL}.turn", f"{CALL}.needs"
    )
    dependencies = calls.select(
        "node", "turn", explode("needs").alias("call_id")
    ).select("node", "turn", struct("node.conv_id", "call_id").alias("needs"))
    call_turns = calls.select("node", "turn").toDF("needs", "needed_turn")
    edges = materialize(dependencies.join(call_turns, "needs", "left"), "dependencies")

    # Skip sorting conversations in which every call already comes after its dependencies.
    conv_key = struct("node.conv_id").alias("conversation")
    out_of_order = edges.filter("needed_turn >= turn").select(conv_key).distinct()
    matched = edges.filter("needed_turn IS NOT NULL").select("*", conv_key)
    matched = materialize(matched.join(out_of_order, "conversation", "semi"), "tangled")
    nodes = matched.selectExpr(
        "stack(2, node, turn, needs, needed_turn) AS (node, turn)"
    ).distinct()
    unmatched = (
        edges.filter("needed_turn IS NULL")
        .selectExpr("node", "true AS lacking")
        .distinct()
    )
    return order_by_dependencies(nodes, matched.select("node", "needs")).join(
        unmatched, "node", "full"
    )


def _explode_exchanges(exchanges: DataFrame) -> DataFrame:
    """Explode each exchange into call and result rows with the same `turn` and `depth`."""
    call, result = col(CALL), col(RESULT)
    call_faults = {
        "unanswered": result.isNull(),
        "reused_id": call["reused"],
        "missing_dependency": col("lacking"),
        "circular": col("turn") == NEVER,
    }
    result_json = _format_tool_result(
        col("node.call_id"), call["name"], result["message"]
    )
    columns_by_role = {
        CALL: (call["message"], concat(call["faults"], matching_labels(call_faults))),
        RESULT: (
            result_json,
            matching_labels({"orphan": call.isNull(), "reused_id": result["reused"]}),
        ),
    }
    row_structs = [
        when(
            col(role).isNotNull(),
            struct(
                lit(role).alias("role"),
                message.alias("message"),
                faults.alias("faults"),
            ),
        )
        for role, (message, faults) in columns_by_role.items()
    ]
    return exchanges.select(
        "node.*",
        coalesce("turn", call["turn"], result["turn"]).alias("turn"),
        coalesce("depth", lit(0)).alias("depth"),
        posexplode(array_compact(array(*row_structs))).alias("part", "row"),
    ).select("conv_id", "call_id", "turn", "depth", "part", "row.*")
