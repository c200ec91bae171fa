"""Tests for WARC revisit resolution, using synthetic crawl records."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from tests.llm.corpus import sort_by_repr, collect_sorted_tuples
from viewtrail.llm.revisits import NOT_MODIFIED_PROFILE, RECORD_SCHEMA, resolve_revisits
from viewtrail.llm.urls import canonicalise_url

START = datetime(2026, 1, 1, tzinfo=UTC)
TAG = [("ETag", '"1"')]
DATE = [("Last-Modified", "Monday")]


def make_warc_record(name, url, day, headers, **fields) -> dict:
    warc_date = None if day is None else START + timedelta(day)
    return {
        "record_id": name,
        "target_uri": url,
        "warc_date": warc_date,
        "headers": headers,
        **fields,
    }


def make_response(name, url, day, headers=TAG, **fields) -> dict:
    defaults = {
        "warc_type": "response",
        "status": 200,
        "payload": f"body of {name}".encode(),
    }
    return make_warc_record(name, url, day, headers, **defaults | fields)


def make_revisit(name, url, day, headers=TAG, **fields) -> dict:
    defaults = {"warc_type": "revisit", "status": 304, "profile": NOT_MODIFIED_PROFILE}
    return make_warc_record(name, url, day, headers, **defaults | fields)


def run_resolve_revisits(spark, records: list[dict], **options):
    conflicting_columns = (
        f"1 AS {name}"
        for name in ("url", "original", "capture", "outcome", "share", "key")
    )
    records_df = spark.createDataFrame(records, RECORD_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    return resolve_revisits(records_df, **options)


def test_canonicalises_urls(spark):
    cases = {
        " HTTP://User@Example.COM.:80 ": "http://example.com/",
        "https://a.org:443/B/./c/../d/?z=1&utm_source=x&a=2&#top": "https://a.org/B/d/?a=2&z=1",
        "https://a.org:80/%7euser/%2f%zz%/x/..?gclid=1": "https://a.org:80/~user/%2F%zz%/",
        "http://[::1]:8080/../a//b?": "http://[::1]:8080/a//b",
        "dns:example.com": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(urls_df.select("url", canonicalise_url(F.col("url"))).collect()) == cases
    )


def test_http_validators_determine_outcome(spark):
    weak_etag = [("etag", 'W/"1"')]
    other_etag = [("ETag", '"2"')]
    later_date = [("Last-Modified", "Friday")]
    cases = [
        (TAG, [("etag", ' "1" ')], "resolved"),
        (TAG, weak_etag, "resolved"),
        (TAG + DATE, TAG + later_date, "resolved"),
        (TAG + DATE, DATE, "resolved"),
        (weak_etag, TAG, "validator_mismatch"),
        (TAG + DATE, other_etag + DATE, "validator_mismatch"),
        (DATE, later_date, "validator_mismatch"),
        (TAG, DATE, "unverified"),
        (None, [None, (None, None)], "unverified"),
    ]
    records = [
        make_response("r", "http://d/", 0, payload_digest="x"),
        make_revisit("d", "http://d/", 1, payload_digest="y"),
    ]
    for n, (stored_headers, revisit_headers, _) in enumerate(cases):
        records += [
            make_response("r", f"http://{n}/", 0, stored_headers),
            make_revisit(str(n), f"http://{n}", 1, revisit_headers),
        ]
    result_df = run_resolve_revisits(spark, records).withColumn(
        "payload", F.isnotnull("payload")
    )
    expected = [
        (str(n), outcome, outcome == "resolved")
        for n, (*_, outcome) in enumerate(cases)
    ]
    assert collect_sorted_tuples(result_df, "record_id", "outcome", "payload") == [
        *expected,
        ("d", "validator_mismatch", False),
    ]


def test_only_earlier_full_responses_are_originals(spark):
    url = "http://a/"
    records = [
        *[
            make_response("old", url, 1),
            make_response("older tie", url, 0),
            make_response("winner", url, 1),
        ]
        * 2,
        make_response("cut", url, 2, truncated="length"),
        make_response("error", url, 2, status=500),
        make_response("undated", url, None),
        make_response(None, url, 3, payload=None),
        make_revisit("early", url, 0),
        *[make_revisit("twice", url, 3)] * 2,
        make_revisit(None, url, 4),
        make_revisit("no date", url, None),
        make_revisit("no url", None, 5),
        make_revisit("other profile", url, 5, profile="identical-payload-digest"),
        dict.fromkeys(["record_id"]),
    ]
    assert collect_sorted_tuples(
        run_resolve_revisits(spark, records),
        "record_id",
        "outcome",
        "original_id",
        "payload",
    ) == [
        ("early", "no_original", None, None),
        ("no date", "unplaced", None, None),
        ("no url", "unplaced", None, None),
        *[("twice", "resolved", "winner", b"body of winner")] * 2,
        (None, "resolved", None, None),
    ]


def test_304_updates_only_permitted_headers(spark):
    stored_headers = [
        *TAG,
        ("Content-Length", "9"),
        ("Set-Cookie", "a"),
        ("set-cookie", "b"),
        ("Vary", "x"),
    ]
    framing_headers = [
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "1"),
    ]
    revisit_headers = [*TAG, *framing_headers, ("SET-COOKIE", "c"), ("Age", "5")]
    records = [
        make_response("r", "http://a/", 0, stored_headers),
        make_revisit("v", "http://a/", 1, revisit_headers),
    ]
    (row,) = run_resolve_revisits(spark, records).collect()
    assert row.status == 200
    assert row.headers == [
        ("Content-Length", "9"),
        ("Vary", "x"),
        *TAG,
        ("SET-COOKIE", "c"),
        ("Age", "5"),
    ]


def test_skewed_url_matches_brute_force(awkward_spark):
    rng = random.Random(7)
    urls = rng.choices(["http://hot/", "http://b/", "http://c/"], [8, 1, 1], k=300)
    visits = [(f"{n:03}", url, rng.randrange(60)) for n, url in enumerate(urls)]
    records = [make_response(*visit) for visit in visits[:20]] + [
        make_revisit(*visit) for visit in visits[20:]
    ]
    expected = []
    for record_id, url, day in visits[20:]:
        earlier_responses = [
            (d, f"body of {n}".encode())
            for n, u, d in visits[:20]
            if u == url and d < day
        ]
        expected.append(
            (record_id, max(earlier_responses)[1] if earlier_responses else None)
        )
    result_df = run_resolve_revisits(awkward_spark, records, revisits_per_task=7)
    assert collect_sorted_tuples(result_df, "record_id", "payload") == sort_by_repr(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_resolve_revisits(spark, []).count() == 0
