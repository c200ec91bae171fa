"""Format tool-use chats as canonical JSON, with calls in order and each followed by its result.

Logs store results in completion order and calls in the order the model wrote them. This module
explodes each chat into items (messages, calls and results) and hash joins calls to results on the
call id. Calls are ordered by turn across messages and by topological sort within a message. Items
remain separate rows throughout, so a chat of any length is never collected into a single task.
They carry only ids until their positions are known, so texts and arguments are shuffled once.
"""

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from viewtrail.llm.call_plans import (
    STEP_TYPE,
    validate_arguments,
    dependencies,
    order_calls,
)
from viewtrail.llm.canonical_json import canonical_json
from viewtrail.llm.json_schema import Schema, prepare_schema
from viewtrail.llm.staging import stage
from viewtrail.llm.tasks import Batches, map_batches
from viewtrail.operators.ordering import OrderedRows
from viewtrail.operators.reports import union_by_name
from viewtrail.operators.skew import detect_hot_keys, lookup_join

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string, tool_calls "
    "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)

_CONTENT_COLUMNS = ("role", "text", "tool_call_id", "tool_calls")
_LINK_KEYS = ("chat", "call_id")
_OUTPUT_COLUMNS = ("conv_id", "position", "turn", "kind", "call_id")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Order, validate and serialise ``MESSAGE_SCHEMA`` messages, given each tool's JSON Schema.

    Messages with the role 'tool' are results. Returns one row per item with its ``conv_id``,
    zero-based ``position``, source ``turn``, ``kind``, ``call_id``, ``json`` and a sorted list of
    ``problems``, which is empty for a valid item:

    - calls: unknown_tool, malformed_arguments, invalid_arguments with the violated rule,
      dependency_cycle, unmet_dependency (the dependency is not a call in this or an earlier
      message), missing_id, duplicate_id and missing_result;
    - results: missing_id, orphan_result, duplicate_result and result_before_call.

    The first call and first result of each id are linked; other results stay at their own turn.
    Exact duplicate rows are deduplicated, and no other item is dropped. Null turns sort last, ties
    are broken deterministically by content, and rows with a null ``conv_id`` form one chat. Null
    roles and texts become JSON nulls, missing arguments become an empty object, and malformed
    arguments are kept as a string. Other columns are ignored.
    """
    tool_schemas = {name: prepare_schema(schema) for name, schema in tools.items()}
    keyed_df = _add_message_digest(messages)
    ordered_items = OrderedRows.of(
        stage(_link_results_to_calls(stage(_explode_items(keyed_df)))),
        ["chat"],
        ["place", "kind"],
    )
    item_struct = F.struct(
        "number", "kind", "call_id", "name", "written_at", "problems"
    )
    items_by_message = (
        ordered_items.running_totals(number=F.lit(1)).frame().groupBy("message")
    )
    enriched_df = (
        items_by_message.agg(F.collect_list(item_struct).alias("items"))
        .join(keyed_df.dropDuplicates(["message"]), "message")
        .select("*", F.inline("items"))
        .withColumns(
            {
                "position": F.expr("number - 1"),
                "call": F.get("tool_calls", "written_at"),
            }
        )
        .withColumn("text", F.when(F.col("kind") != "call", F.col("text")))
        .select(*_OUTPUT_COLUMNS, "problems", "role", "text", "name", "call")
    )
    output_schema = f"{enriched_df.select(*_OUTPUT_COLUMNS).schema.toDDL()}, problems array<string>, json string"
    return map_batches(
        enriched_df, _serialise_batches, output_schema, tools=tool_schemas
    )


def _add_message_digest(messages: DataFrame) -> DataFrame:
    """Add a ``message`` key: a 128-bit digest of all the message's columns."""
    projected_df = messages.select("conv_id", "turn", *_CONTENT_COLUMNS)
    digest = F.unhex(F.left(F.sha2(F.to_json(F.struct("*")), 256), F.lit(32)))
    return projected_df.withColumns(
        {"message": digest, "tool_calls": F.array_compact("tool_calls")}
    )


def _explode_items(keyed_df: DataFrame) -> DataFrame:
    """Return one row per distinct message and call, with a ``place`` sort key unique per ``chat``."""
    calls_without_args = F.transform(
        "tool_calls", lambda call: call.dropFields("arguments")
    )
    metadata_df = (
        keyed_df.drop("text")
        .withColumn("tool_calls", calls_without_args)
        .dropDuplicates(["message"])
    )
    schema = f"{metadata_df.schema.toDDL()}, steps array<{from_arrow_type(STEP_TYPE).simpleString()}>"
    is_call = F.col("step") > 0
    is_result = F.col("role") == "tool"
    call = F.get("tool_calls", "plan.written_at")
    return (
        map_batches(metadata_df, _plan_call_steps, schema)
        .select("*", F.posexplode("steps").alias("step", "plan"))
        .select(
            "message",
            F.struct("conv_id").alias("chat"),
            F.struct(
                F.isnull("turn").alias("is_last"), "turn", "message", "step"
            ).alias("place"),
            F.when(is_call, "call")
            .when(is_result, "result")
            .otherwise("message")
            .alias("kind"),
            F.when(is_call, call["id"])
            .when(is_result, F.col("tool_call_id"))
            .alias("call_id"),
            call["name"].alias("name"),
            "plan.*",
        )
    )


def _link_results_to_calls(items: DataFrame) -> DataFrame:
    """Give each linked result its call's sort key, and record linking errors in ``problems``."""
    kind = F.col("kind")
    sort_key = F.col("place")
    has_id = F.isnotnull("call_id")
    is_call = has_id & (kind == "call")
    is_result = has_id & (kind == "result")
    items_with_id = items.where(has_id)
    first_occurrences = stage(
        items_with_id.groupBy(*_LINK_KEYS).agg(
            F.min(F.when(is_call, F.struct("place", "name"))).alias("call"),
            F.min(F.when(is_result, sort_key)).alias("result_place"),
        )
    )
    call_sort_key = F.col("call.place")
    result_sort_key = F.col("result_place")
    is_linked = is_result & (sort_key == result_sort_key) & call_sort_key.isNotNull()
    problems = _collect_matching_names(
        dependency_cycle=F.col("is_blocked"),
        unmet_dependency=F.col("is_unmet"),
        duplicate_id=is_call & (sort_key != call_sort_key),
        missing_result=is_call & result_sort_key.isNull(),
        orphan_result=is_result & call_sort_key.isNull(),
        duplicate_result=is_result & (sort_key != result_sort_key),
        result_before_call=is_linked & (sort_key < call_sort_key),
        missing_id=~has_id & (kind != "message"),
    )
    return (
        union_by_name(
            [_hash_join(items_with_id, first_occurrences), items.where(~has_id)]
        )
        .join(_find_unmet_dependencies(items, first_occurrences), "place", "left")
        .select(
            *("message", "chat", "kind", "call_id", "written_at"),
            F.when(is_linked, call_sort_key).otherwise(sort_key).alias("place"),
            F.when(is_linked, F.col("call.name"))
            .otherwise(F.col("name"))
            .alias("name"),
            problems.alias("problems"),
        )
    )


def _find_unmet_dependencies(
    items: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    dependencies_df = items.select(
        "chat", "place", F.explode("needs_earlier").alias("call_id")
    )
    unmet_df = _hash_join(dependencies_df, first_occurrences).where(
        "call IS NULL OR call.place > place"
    )
    return unmet_df.select("place", F.lit(True).alias("is_unmet")).distinct()


def _hash_join(df: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Left join ``df`` to ``first_occurrences`` using a shuffle hash join.

    The build side has one small row per id, so a hot key cannot inflate the hash table.
    """
    return lookup_join(
        df,
        first_occurrences.hint("shuffle_hash"),
        _LINK_KEYS,
        detect_hot_keys(df, _LINK_KEYS),
        "left",
    )


def _collect_matching_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _plan_call_steps(batches: Batches) -> Batches:
    """Add ``steps``: a null placeholder for the message itself, followed by its ordered calls."""
    for batch in batches:
        steps = [
            [None, *order_calls(calls or [])]
            for calls in batch["tool_calls"].to_pylist()
        ]
        yield batch.append_column("steps", pa.array(steps, pa.list_(STEP_TYPE)))


def _serialise_batches(batches: Batches, tools: Mapping[str, Schema]) -> Batches:
    for batch in filter(len, batches):
        problems, json_strings = zip(
            *(_validate_and_serialise_item(item, tools) for item in batch.to_pylist())
        )
        problems = pa.array(problems, pa.list_(pa.string()))
        validated_batch = batch.select(_OUTPUT_COLUMNS).append_column(
            "problems", problems
        )
        yield validated_batch.append_column("json", pa.array(json_strings))


def _validate_and_serialise_item(
    item: dict[str, Any], tools: Mapping[str, Schema]
) -> tuple[list[str], str]:
    """Return an item's sorted problems and its canonical JSON."""
    problems, call = item["problems"], item["call"]
    fields = ("role",) if item["kind"] == "message" else ("call_id", "name")
    content = {field: item[field] for field in ("kind", *fields)}
    if call:
        arguments, argument_errors = validate_arguments(call, tools)
        content |= {"arguments": arguments, "depends_on": dependencies(call)}
        problems += argument_errors
    else:
        content["text"] = item["text"]
    return sorted(problems), canonical_json(content)
