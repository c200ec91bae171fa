"""Tests that a build shuffles each payload only once, to order each user's events."""

import random

from tests.comparison import assert_results_equal
from tests.samples import bronze, make_event
from tests.shuffles import traffic
from viewtrail.operators.cleaning import dedup_events
from viewtrail.plans import silver


def test_payloads_are_shuffled_only_for_sessionization(spark, store):
    # The payloads are synthetic random filler.
    rng = random.Random(5)
    rows = [
        make_event(n, user_id=f"u{n % 20}", filler=rng.randbytes(2000).hex())
        for n in range(500)
    ]
    valid_df = store.write("valid", bronze(spark, *rows, *rows[:5]))
    payload_bytes = 500 * 4000
    with traffic(spark) as dedup_metrics:
        clean_df = silver.write_clean_events(store, valid_df)
    with traffic(spark) as sessionization_metrics:
        silver.build_session_tables(store, clean_df)
    assert dedup_metrics.shuffled_bytes < 0.1 * payload_bytes
    assert sessionization_metrics.shuffled_bytes < 1.5 * payload_bytes
    assert_results_equal(clean_df, dedup_events(valid_df))
