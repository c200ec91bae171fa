"""Dependency ordering and validation of the tool calls in a single message."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa

from viewtrail.llm.canonical_json import parse_json
from viewtrail.llm.json_schema import Schema, iter_violations

Call = dict[str, Any]

STEP_TYPE = pa.struct(
    {
        "written_at": pa.int32(),
        "needs_earlier": pa.list_(pa.string()),
        "is_blocked": pa.bool_(),
    }
)


def dependencies(call: Call) -> list[str]:
    """Return the sorted, distinct ids that a call depends on."""
    return sorted(set(call["depends_on"] or ()) - {None})


def order_calls(calls: list[Call]) -> Iterator[tuple[int, list[str], bool]]:
    """Yield a ``STEP_TYPE`` tuple for each call, in topological order.

    The original order is preserved where possible. Calls in or downstream of a cycle come last.
    """
    index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    deps = list(map(dependencies, calls))
    ordered = topological_order(
        [{index_by_id[d] for d in ids if d in index_by_id} for ids in deps]
    )
    blocked = set(range(len(calls))).difference(ordered)
    for i in ordered + sorted(blocked):
        yield i, [
            dep_id for dep_id in deps[i] if dep_id not in index_by_id
        ], i in blocked


def topological_order(predecessors: list[set[int]]) -> list[int]:
    """Sort with Kahn's algorithm, lowest ready node first. Nodes blocked by a cycle are omitted."""
    successors = defaultdict(list)
    for node, parents in enumerate(predecessors):
        for parent in parents:
            successors[parent].append(node)
    in_degree = [len(parents) for parents in predecessors]
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for node in successors[ordered[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return ordered


def validate_arguments(
    call: Call, tool_schemas: Mapping[str, Schema]
) -> tuple[Any, list[str]]:
    """Return a call's parsed arguments (the raw text if malformed) and any validation errors."""
    errors = [] if call["name"] in tool_schemas else ["unknown_tool"]
    try:
        arguments = parse_json(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*errors, "malformed_arguments"]
    violations = iter_violations(arguments, tool_schemas.get(call["name"], True))
    return arguments, [
        *errors,
        *(f"invalid_arguments: {violation}" for violation in violations),
    ]
