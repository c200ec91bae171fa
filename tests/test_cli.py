"""The command line, run in the tests' session."""

import re

import pytest

from tests.comparison import assert_results_equal, defined, collect_sorted_rows
from tests.samples import timestamp_at, make_event, make_message, write_tables
from viewtrail.cli import main


def test_queries_are_listed_with_what_they_do(capsys):
    main(["list"])
    assert "Active users, sessions and bounces per day." in capsys.readouterr().out


def test_an_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input", "anywhere"])


def test_a_query_result_can_be_saved(store, odd_dir):
    main(
        [
            "query",
            "daily_event_volume",
            "--input",
            odd_dir,
            "--save",
            store.path("volume"),
        ]
    )
    assert_results_equal(store.read("volume"), defined("daily_event_volume", odd_dir))


def test_alerts_are_read_from_the_streamed_rollup(store, odd_dir, capsys):
    main(["stream", "violations", "--input", odd_dir, "--store", store.root])
    main(["alerts", "--store", store.root, "--as-of", "2026-07-02T00:00:00"])
    assert "violations: " in capsys.readouterr().out


def test_a_burst_on_the_bus_raises_one_alert_and_silence_the_other(
    store, tmp_path, capsys
):
    def alerts_at(seconds: int) -> list[str]:
        main(
            [
                "alerts",
                "--store",
                store.root,
                "--as-of",
                timestamp_at(seconds).isoformat(),
            ]
        )
        return capsys.readouterr().out.splitlines()

    burst = [
        make_message(make_event(n, user_id=None if n < 30 else "u1")) for n in range(50)
    ]
    folder = write_tables(tmp_path, {"event_messages": burst})
    main(["stream", "ingestion", "--input", folder, "--store", store.root])
    (during,), (afterwards,) = alerts_at(60), alerts_at(660)
    assert during.startswith("violations: 30 of 50 ")
    assert afterwards.startswith("silence: ")
    main(["tiles", "--store", store.root])
    assert ("violation_rate_pct", None, 60) in collect_sorted_rows(
        store.read("_reports/dashboard_tiles")
    )
