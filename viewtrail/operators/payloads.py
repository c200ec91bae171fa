"""Extract typed fields from event payloads and audit payload keys against their contract."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from viewtrail.functions.evaluation import evaluate_once
from viewtrail.functions.json_values import (
    parse_json_map,
    parse_json_fields,
    cast_json_value,
)
from viewtrail.functions.numbers import percent
from viewtrail.runtime import materialize


def _extract_field_strings(
    events: DataFrame, names: Sequence[str], payload_col: str
) -> Column:
    """Extract the named fields from a JSON, map or struct payload as a struct of strings."""
    column = F.col(payload_col)
    data_type = events.schema[payload_col].dataType
    match data_type:
        case StringType():
            return parse_json_fields(column, names)
        case MapType():
            values = [F.try_element_at(column, F.lit(name)) for name in names]
        case StructType():
            values = [
                column[name] if name in data_type.names else F.lit(None)
                for name in names
            ]
        case _:
            raise TypeError(
                f"{payload_col} must be JSON text, a struct or a map, not {data_type}"
            )
    return F.struct(
        *(value.cast("string").alias(name) for name, value in zip(names, values))
    )


def extract_properties(
    events: DataFrame, fields: Mapping[str, str], payload_col: str = "properties"
) -> DataFrame:
    """Replace the payload with its top-level ``fields``, given as a mapping of name to SQL type.

    A field is null if the payload is malformed, the key is missing, or the value cannot be cast.
    """
    raw_fields = F.col("_fields")
    parsed = evaluate_once(_extract_field_strings(events, list(fields), payload_col))
    return events.withColumn("_fields", parsed).select(
        *(name for name in events.columns if name != payload_col),
        *(
            cast_json_value(raw_fields[name], sql_type).alias(name)
            for name, sql_type in fields.items()
        ),
    )


def audit_payload_contract(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the events with a missing key, an unexpected key or an unparseable payload.

    ``rules`` lists the ``payload_key`` values of each ``event_type``. ``only_version`` restricts
    a key to one app version, or is null for all versions. Events are pre-aggregated by key set,
    so the rules are evaluated against a few distinct key sets instead of every event.
    """
    payload_keys = F.array_sort(
        F.array_distinct(F.map_keys(parse_json_map(F.col("properties"))))
    )
    key_set_counts = events.groupBy(
        "event_type", "app_version", payload_keys.alias("present")
    ).count()
    rules_by_type = rules.groupBy("event_type").agg(
        F.collect_set(F.struct("payload_key", "only_version")).alias("rules")
    )

    def matches_version(rule: Column) -> Column:
        return rule["only_version"].isNull() | (
            rule["only_version"] == F.col("app_version")
        )

    def build_violation(key: Column, problem: str) -> Column:
        return F.struct(key.alias("payload_key"), F.lit(problem).alias("problem"))

    actual_keys = F.col("present")
    expected_keys = F.coalesce(
        F.filter("rules", matches_version)["payload_key"], F.array()
    )
    missing = F.transform(
        F.array_except(expected_keys, actual_keys),
        lambda key: build_violation(key, "missing"),
    )
    unexpected = F.transform(
        F.array_except(actual_keys, expected_keys),
        lambda key: build_violation(key, "unexpected"),
    )
    unreadable = F.array(build_violation(F.lit(None).cast("string"), "unreadable"))
    violations = F.when(actual_keys.isNull(), unreadable).otherwise(
        F.concat(missing, unexpected)
    )
    return (
        key_set_counts.join(rules_by_type, "event_type", "left")
        .select("event_type", "app_version", "count", F.inline(violations))
        .groupBy("event_type", "app_version", "payload_key", "problem")
        .agg(F.sum("count").alias("event_count"))
    )


def compute_declared_field_coverage(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the non-null coverage of each declared payload key within its event type.

    A key with a null value passes :func:`audit_payload_contract` but lowers the coverage here.
    """
    # Prepend a null sentinel so each event is counted once in the total, regardless of its payload.
    non_null_keys = F.map_keys(
        F.map_filter(parse_json_map(F.col("properties")), lambda _, v: v.isNotNull())
    )
    keys_with_sentinel = F.array_union(
        F.array(F.lit(None).cast("string")), F.coalesce(non_null_keys, F.array())
    )
    key_counts = (
        events.select("event_type", F.explode(keys_with_sentinel).alias("payload_key"))
        .groupBy("event_type", "payload_key")
        .agg(F.count("*").alias("with_value"))
    )
    key_counts = materialize(key_counts)
    event_counts = key_counts.where("payload_key IS NULL").selectExpr(
        "event_type", "with_value AS events"
    )
    return (
        rules.select("event_type", "payload_key")
        .distinct()
        .join(event_counts, "event_type", "left")
        .join(key_counts, ["event_type", "payload_key"], "left")
        .fillna(0)
        .withColumn("coverage_pct", percent("with_value", "events"))
    )
