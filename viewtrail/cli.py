"""The command line: one subcommand for each job that a scheduler would start."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtrail.plans import (
    incremental,
    ingestion,
    publishing,
    refresh,
    upkeep,
    warehouse,
)
from viewtrail.plans.indexes import INDEXES
from viewtrail.queries.catalog import get_all_queries
from viewtrail.runtime import get_spark
from viewtrail.sources.clean_table import CleanEventTable
from viewtrail.sources.inputs import (
    read_bronze,
    read_input,
    stream_input,
    read_warehouse_inputs,
)
from viewtrail.sources.store import Store
from viewtrail.sources.tables import scan_table, write_table
from viewtrail.streaming import hot_path, rollups
from viewtrail.streaming.alerting import evaluate_current_alerts
from viewtrail.streaming.clean_events import maintain_clean_events
from viewtrail.streaming.ingestion import stream_ingest
from viewtrail.streaming.runner import await_stream


def _get_downstream_consumers(store: Store) -> list[incremental.Follower]:
    """Sessions and impression outcomes are always kept current, and a built star schema too."""
    always = [refresh.refresh_live_sessions, refresh.refresh_impression_outcomes]
    return list(dict.fromkeys([*always, *refresh.followers_of(store)]))


def _follow_events(
    events: DataFrame, store: Store, every: timedelta | None
) -> StreamingQuery:
    return maintain_clean_events(events, store, _get_downstream_consumers(store), every)


# For each streaming job, the feed that it reads and the function that starts it.
_STREAMS: dict[str, tuple[str, Callable[..., StreamingQuery]]] = {
    "ingestion": ("event_messages", stream_ingest),
    "clean-events": ("bronze_events", _follow_events),
    "volume": (
        "bronze_events",
        partial(rollups.maintain_rollup, rollup=rollups.VOLUME_ROLLUP),
    ),
    "violations": (
        "bronze_events",
        partial(rollups.maintain_rollup, rollup=rollups.VIOLATIONS_ROLLUP),
    ),
    "ad-funnel": (
        "bronze_events",
        partial(rollups.maintain_rollup, rollup=rollups.AD_FUNNEL_ROLLUP),
    ),
    "user-days": (
        "bronze_events",
        partial(rollups.accumulate_rollup, rollup=rollups.USER_DAILY_ROLLUP),
    ),
    "on-time-volume": ("bronze_events", rollups.maintain_on_time_volume),
}


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all silver and star tables from bronze and the catalogs."""
    store = Store(spark, args.store)
    inputs = read_warehouse_inputs(spark, args.input, args.bronze)
    warehouse.build_warehouse(store, inputs).orderBy("layer_order").show(truncate=False)
    if args.database:
        publishing.register_star_schema(store, args.database)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the bus messages to the store's bronze table."""
    messages = read_input(spark, args.input, "event_messages")
    ingestion.ingest_messages(Store(spark, args.store), messages)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the bus messages to the clean events and to the tables built on them."""
    store = Store(spark, args.store)
    messages = read_input(spark, args.input, "event_messages")
    changes = incremental.merge_messages(
        store, messages, _get_downstream_consumers(store)
    )
    print(
        f"{changes.added.count()} events stored, {changes.displaced.count()} copies displaced"
    )


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the bus messages to every layer, bronze included. The first run builds them all."""
    store = Store(spark, args.store)
    messages = read_input(spark, args.input, "event_messages")
    report = upkeep.refresh_warehouse(
        store, read_warehouse_inputs(spark, args.input), messages
    )
    report.orderBy("layer_order").show(truncate=False)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the tables as they are stored, and show every check with the failed ones first."""
    bronze = scan_table(spark, args.bronze) if args.bronze else None
    checks = upkeep.audit_store(Store(spark, args.store), bronze)
    checks.orderBy("status", "audit", "check_name").show(100, truncate=False)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove displaced copies from the clean events, and add up the parts of the daily rollup."""
    events = CleanEventTable(Store(spark, args.store))
    rollups.USER_DAILY_ROLLUP.compact(events.store)
    if events.is_loaded():
        events.compact()
        for index in INDEXES:
            index.update(events)


def tiers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the stored subscription changes into the user dimension as versions."""
    store = Store(spark, args.store)
    warehouse.apply_tier_changes(store, CleanEventTable(store).read())


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, from where it last stopped."""
    feed, start = _STREAMS[args.job]
    store = Store(spark, args.store)
    rows = stream_input(spark, args.input, feed, args.max_files)
    await_stream(start(rows, store, every=args.every), store, args.job)


def realtime(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill bronze and the four rollups once, follow the bus, and evaluate the alerts."""
    messages = stream_input(spark, args.input, "event_messages", args.max_files)
    history = read_bronze(spark, args.input)
    hot_path.run_hot_path(Store(spark, args.store), history, messages, args.every)


def tiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard tiles in _reports/dashboard_tiles from the stored tables."""
    store = Store(spark, args.store)
    store.report("dashboard_tiles", hot_path.read_dashboard_tiles(store))


def alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the alerts that the stored violation rollup raises now; nothing if all is well."""
    rollup = rollups.VIOLATIONS_ROLLUP.read(Store(spark, args.store))
    for alert in evaluate_current_alerts(
        rollup, args.as_of or datetime.now(UTC)
    ).collect():
        print(f"{alert.alert}: {alert.alert_message}")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or save all of them."""
    result = get_all_queries()[args.name](spark, args.input)
    if args.save:
        write_table(result, args.save)
    else:
        result.show(args.rows, truncate=False)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewtrail", description="Event analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")
    folders = {
        "input": "folder of the input tables",
        "store": "folder of the stored tables",
    }

    def command(job: Callable, *needs: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job_function=job)
        for name in needs:
            options.add_argument(f"--{name}", required=True, help=folders[name])
        return options

    building = command(build, "input", "store")
    building.add_argument(
        "--bronze", help="take the raw events from this table name or path"
    )
    building.add_argument(
        "--database", help="also declare the star tables in this database"
    )
    command(ingest, "input", "store")
    command(merge, "input", "store")
    command(update, "input", "store")
    command(audit, "store").add_argument(
        "--bronze", help="the raw events, if they lie elsewhere"
    )
    command(compact, "store")
    command(tiers, "store")
    streaming = command(stream, "input", "store")
    streaming.add_argument("job", choices=_STREAMS)
    for options in (streaming, command(realtime, "input", "store")):
        options.add_argument(
            "--every", type=_seconds, help="keep running, a batch every so many s"
        )
        options.add_argument(
            "--max-files", type=int, help="the most input files in one batch"
        )
    command(tiles, "store")
    command(alerts, "store").add_argument(
        "--as-of", type=_instant, help="ISO time; default now"
    )
    querying = command(query, "input")
    querying.add_argument("name", choices=get_all_queries(), metavar="name")
    querying.add_argument("--rows", type=int, default=20, help="rows to show")
    querying.add_argument(
        "--save", help="table name or path to replace with the result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_all_queries().items():
            print(f"{name:36}{function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("viewtrail").setLevel(logging.INFO)
    args.job_function(SparkSession.getActiveSession() or get_spark(), args)
