"""Reconstruct full responses from a crawl's not-modified revisit records.

When a server answers a conditional request with 304, a WARC file stores only a ``revisit`` record.
Its content comes from the latest earlier full response for the URL. RFC 9111 specifies when the
304 validates that response (4.3.4) and which headers it updates (3.2).

The as-of join runs on metadata only, and range-partitions URLs with very many captures by time.
Payloads are joined afterwards, and those needed by many revisits are replicated across tasks to
avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.evaluation import evaluate_once
from viewtrail.llm.expressions import let
from viewtrail.llm.staging import stage
from viewtrail.llm.urls import canonicalise_url
from viewtrail.operators.ordering import OrderedRows
from viewtrail.operators.reports import union_by_name

RECORD_SCHEMA = (
    "record_id string, warc_type string, profile string, target_uri string, warc_date timestamp, "
    "truncated string, payload_digest string, status int, "
    "headers array<struct<name: string, value: string>>, payload binary"
)
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored body.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_METADATA_COLUMNS = (
    "record_id",
    "target_uri",
    "warc_date",
    "payload_digest",
    "status",
    "headers",
)


def resolve_revisits(records: DataFrame, revisits_per_task: int = 10_000) -> DataFrame:
    """Match each not-modified revisit in ``records`` (``RECORD_SCHEMA``) to its original response.

    Returns one row per revisit with its ``record_id``, canonical ``url`` and ``warc_date``, the
    ``original_id`` and ``original_date`` of the latest strictly earlier, untruncated 200 response,
    and an ``outcome``:

    - 'resolved': the validators match. ``status``, the merged ``headers`` and ``payload`` are
      populated only in this case.
    - 'validator_mismatch': the ETags or payload digests differ, or either side has no ETag and the
      Last-Modified dates differ. Older responses are not tried, as the content may have reverted.
    - 'unverified': the two records have no validator type in common.
    - 'no_original': there is no such response.
    - 'unplaced': the revisit has no date or no parseable URL. Responses missing either are ignored.

    Timestamp ties between responses are broken by the greatest id. Duplicate revisits are not
    deduplicated. Null headers are treated as empty, and a null payload stays null.
    """
    is_full = F.expr("warc_type = 'response' AND status = 200 AND truncated IS NULL")
    is_revisit = F.expr(
        "warc_type = 'revisit' AND endswith(profile, '/server-not-modified')"
    )
    capture_key = F.concat_ws(":", "record_id", F.xxhash64(*_METADATA_COLUMNS)).alias(
        "capture"
    )
    metadata = records.where(is_full | is_revisit).select(
        *_METADATA_COLUMNS,
        capture_key,
        (F.col("warc_type") == "response").alias("is_full"),
        evaluate_once(canonicalise_url(F.col("target_uri"))).alias("url"),
    )
    classified = stage(
        _classify_revisits(_join_originals(stage(metadata)), revisits_per_task)
    )
    payloads = records.where(is_full).select(capture_key, "payload")
    return _join_payloads(classified, payloads).drop("capture", "share")


def get_header(headers: Column, name: str) -> Column:
    """Return the trimmed value of the first header matching the lower-case ``name``.

    The result is null if the header is missing or empty.
    """
    first_match = F.get(
        F.filter(headers, lambda header: F.lower(header["name"]) == name), 0
    )
    return F.nullif(F.trim(first_match["value"]), F.lit(""))


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge in a 304's updatable headers, each replacing all stored headers of the same name."""
    stored_headers, new_headers = F.coalesce(stored_headers, F.array()), F.coalesce(
        new_headers, F.array()
    )
    connection_options = F.split(
        F.lower(F.coalesce(get_header(new_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~F.array_contains(excluded, _name(h))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            drop_headers(stored_headers, F.transform(updates, _name)), updates
        )

    return let(
        drop_headers(
            new_headers, F.concat(F.lit(list(FIXED_HEADERS)), connection_options)
        ),
        apply_updates,
    )


def _name(header: Column) -> Column:
    return F.lower(header["name"])


def _join_originals(metadata: DataFrame) -> DataFrame:
    """As-of join each revisit to its ``original``, and add its row ``number`` within its URL."""
    has_url_and_date = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    response = F.when(F.col("is_full"), F.struct("capture", *_METADATA_COLUMNS))
    sort_columns = ["warc_date", "is_full", "record_id", "capture"]
    matched = (
        OrderedRows.of(metadata.where(has_url_and_date), ["url"], sort_columns)
        .carry_forward(original=response)
        .running_totals(number=F.lit(1))
        .frame()
    )
    incomplete = metadata.where(~has_url_and_date)
    return matched.unionByName(incomplete, allowMissingColumns=True).where(
        "NOT is_full"
    )


def _validators_agree() -> Column:
    """Check whether the validators match, returning null if there is nothing to compare.

    A strong ETag on the revisit matches only an identical strong ETag.
    """
    etag, stored_etag, last_modified, stored_last_modified = (
        get_header(F.col(headers_column), name)
        for name in ("etag", "last-modified")
        for headers_column in ("headers", "original.headers")
    )
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    digest_matches = F.col("payload_digest") == F.col("original.payload_digest")
    return F.least(
        F.coalesce(etag_matches, last_modified == stored_last_modified), digest_matches
    )


def _classify_revisits(revisits: DataFrame, revisits_per_task: int) -> DataFrame:
    outcome = (
        F.when(F.col("number").isNull(), "unplaced")
        .when(F.col("original").isNull(), "no_original")
        .when(F.col("agree"), "resolved")
        .when(~F.col("agree"), "validator_mismatch")
        .otherwise("unverified")
    )
    resolved_columns = {
        "status": F.col("original.status"),
        "headers": merge_headers(F.col("original.headers"), F.col("headers")),
        "capture": F.col("original.capture"),
    }
    return revisits.withColumn("agree", _validators_agree()).select(
        "record_id",
        "url",
        "warc_date",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        outcome.alias("outcome"),
        *(
            F.when(F.col("agree"), value).alias(name)
            for name, value in resolved_columns.items()
        ),
        F.floor(F.col("number") / revisits_per_task).alias("share"),
    )


def _join_payloads(classified: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads to resolved revisits, using ``share`` as a salt to avoid skew.

    A URL's revisits with salt 0 join the payloads directly. Each later salt joins its own replica.
    """
    resolved = classified.where("outcome = 'resolved'")
    unsalted = resolved.where("share = 0")
    salted = resolved.where("share > 0")
    unique_payloads = payloads.repartition("capture").dropDuplicates(["capture"])
    # Use a struct join key: with two separate keys, Spark could keep partitioning by capture alone.
    salted_key = F.struct("capture", "share")
    replicas = (
        salted.select("capture", salted_key.alias("key"))
        .distinct()
        .join(unique_payloads, "capture")
    )
    return union_by_name(
        [
            classified.where("outcome != 'resolved'"),
            unsalted.join(unique_payloads, "capture"),
            salted.join(replicas.drop("capture"), salted_key == F.col("key")).drop(
                "key"
            ),
        ]
    )
