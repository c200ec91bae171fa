"""Validate and deduplicate raw rows to produce clean events."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.events import EVENT_TYPES
from viewtrail.functions.clock import TimestampLike, parse_iso_timestamp
from viewtrail.functions.evaluation import evaluate_once
from viewtrail.functions.numbers import null_to_zero, percent
from viewtrail.functions.text import is_null_or_empty
from viewtrail.operators.sieve import split_possible_duplicates
from viewtrail.runtime import materialize

PASS = "PASS"
STATUS_COLUMN = "validation_status"

# Sort order for deduplication; the first row for each event is kept.
DEDUP_ORDER = (
    "event_ts",
    "ingest_ts",
    "user_id",
    "session_id",
    "event_type",
    "event_timestamp",
    "device_type",
    "app_version",
    "properties",
)

# Expected percentage of duplicate rows in a healthy feed.
EXPECTED_DUPLICATE_PCT_RANGE = (Decimal("1.00"), Decimal("3.00"))

_MAX_BROADCAST_HASHES = 2_000_000


def _get_validation_status(
    is_invalid_ts: Column, types: Sequence[str] = EVENT_TYPES
) -> Column:
    # Maps each failure status to its condition, in order of precedence.
    rules = {
        "FAIL: null event_id": is_null_or_empty("event_id"),
        "FAIL: null user_id": is_null_or_empty("user_id"),
        "FAIL: null event_type": is_null_or_empty("event_type"),
        "FAIL: invalid timestamp": is_invalid_ts,
        "FAIL: unknown event_type": ~F.col("event_type").isin(*types),
    }
    return F.coalesce(
        *(F.when(condition, status) for status, condition in rules.items()), F.lit(PASS)
    )


def validate_events(
    bronze: DataFrame, types: Sequence[str] = EVENT_TYPES, strict: bool = True
) -> DataFrame:
    """Add ``validation_status`` with the first rule each row fails, or 'PASS'.

    If ``strict`` is false, a timestamp fails only if it is null, empty or the client placeholder.
    """
    if strict:
        is_invalid_ts = parse_iso_timestamp().isNull()
    else:
        is_invalid_ts = is_null_or_empty("event_timestamp") | (
            F.col("event_timestamp") == "not-a-timestamp"
        )
    return bronze.withColumn(
        STATUS_COLUMN, _get_validation_status(is_invalid_ts, types)
    )


def filter_valid_events(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the status column."""
    return validated.where(F.col(STATUS_COLUMN) == PASS).drop(STATUS_COLUMN)


def dead_letter_events(
    validated: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Return the rows that failed validation, with their status and quarantine timestamp."""
    quarantined_at = F.current_timestamp() if as_of is None else F.lit(as_of)
    return validated.where(F.col(STATUS_COLUMN) != PASS).withColumn(
        "quarantined_at", quarantined_at
    )


def with_event_time(valid: DataFrame) -> DataFrame:
    """Add ``event_ts`` to rows whose timestamp string has already been validated."""
    return valid.withColumn("event_ts", F.col("event_timestamp").try_cast("timestamp"))


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark also applies the rank limit before the shuffle, so even a hot key covering a third of
    the table shuffles only one row per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def dedup_events(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """Add ``event_ts`` and deduplicate valid events, keeping the earliest row for each key."""
    timestamped = with_event_time(valid)
    return get_first_per_key(
        timestamped,
        [key],
        [name for name in DEDUP_ORDER if name in timestamped.columns],
    )


def dedup_stored_events(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """Like :func:`dedup_events`, but shuffle only possible duplicates; input must be re-readable."""
    candidates, unique_rows = split_possible_duplicates(valid, [key])
    return with_event_time(unique_rows).unionByName(dedup_events(candidates, key))


def _select_dedup_candidates(bronze: DataFrame, types: Sequence[str]) -> DataFrame:
    """Select rows of ``types``, plus at least the rows of other types that share an ID with them.

    Duplicates rarely differ in event type, and shuffling only ID hashes finds those that do.
    """
    eligible = bronze.where(
        F.col("event_type").isin(*EVENT_TYPES) & ~is_null_or_empty("event_id")
    )
    hashed = eligible.withColumn("_id", F.xxhash64("event_id"))
    is_requested_type = F.col("event_type").isin(*types)
    hash_flags = hashed.groupBy("_id").agg(
        (F.min(is_requested_type) != F.max(is_requested_type)).alias("is_mixed")
    )
    mixed_type_hashes = materialize(hash_flags.where("is_mixed").select("_id"))
    hash_count = mixed_type_hashes.count()
    if hash_count > _MAX_BROADCAST_HASHES:
        return eligible
    if hash_count == 0:
        return eligible.where(is_requested_type)
    cross_type_candidates = (
        hashed.where(~is_requested_type)
        .join(F.broadcast(mixed_type_hashes), "_id", "left_semi")
        .drop("_id")
    )
    return eligible.where(is_requested_type).unionByName(cross_type_candidates)


def clean_events(
    bronze: DataFrame,
    columns: Sequence[str] = ("user_id", "event_type"),
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``event_id``, ``event_ts`` and ``columns`` of clean events, limited to any ``types``.

    Equivalent to selecting from :func:`dedup_events`, but with a much smaller shuffle: columns
    after the last requested one in ``DEDUP_ORDER`` can't affect the result and are pruned.
    """
    required_columns = [*columns, "event_type" if types else "event_ts"]
    order_by = DEDUP_ORDER[: max(map(DEDUP_ORDER.index, required_columns)) + 1]
    candidates = _select_dedup_candidates(bronze, types) if types else bronze
    timestamped = candidates.withColumn(
        "event_ts", evaluate_once(parse_iso_timestamp())
    )
    valid = timestamped.where(
        _get_validation_status(F.isnull("event_ts")) == PASS
    ).select("event_id", *order_by)
    deduped = get_first_per_key(valid, ["event_id"], order_by)
    if types:
        deduped = deduped.where(F.col("event_type").isin(*types))
    return deduped.select("event_id", *columns, "event_ts")


def count_by_validation_status(validated: DataFrame) -> DataFrame:
    """Count rows by validation status."""
    return validated.groupBy(STATUS_COLUMN).agg(F.count("*").alias("row_count"))


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Count rows by status, alongside the total input count and the overall failure rate."""
    global_window = Window.partitionBy()
    failed_count = F.when(F.col(STATUS_COLUMN) != PASS, F.col("row_count")).otherwise(0)
    return (
        count_by_validation_status(validated)
        .withColumn("input_rows", F.sum("row_count").over(global_window))
        .withColumn("dead_letter_rows", F.sum(failed_count).over(global_window))
        .withColumn("violation_pct", percent("dead_letter_rows", "input_rows"))
    )


def count_id_occurrences(events: DataFrame) -> DataFrame:
    """Count the rows for each event ID as ``occurrence``."""
    return events.groupBy("event_id").agg(F.count("*").alias("occurrence"))


def duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the event IDs that occur more than once, with their counts."""
    return count_id_occurrences(events).where("occurrence > 1")


def check_dedup_rate(
    counts: DataFrame,
    expected_range: tuple[Decimal, Decimal] = EXPECTED_DUPLICATE_PCT_RANGE,
) -> DataFrame:
    """Compute the duplicate rate from ``rows_in`` and ``rows_out`` and check that it is in range."""
    return (
        counts.withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
        .withColumn("dedup_rate_pct", percent("duplicates_removed", "rows_in"))
        .withColumn(
            "within_band",
            F.coalesce(F.col("dedup_rate_pct").between(*expected_range), F.lit(False)),
        )
    )


def summarize_dedup(
    valid: DataFrame,
    expected_range: tuple[Decimal, Decimal] = EXPECTED_DUPLICATE_PCT_RANGE,
) -> DataFrame:
    """Return a one-row summary of how many valid rows deduplication removes."""
    counts = count_id_occurrences(valid).agg(
        null_to_zero(F.sum("occurrence")).alias("rows_in"),
        F.count("*").alias("rows_out"),
    )
    return check_dedup_rate(counts, expected_range)
