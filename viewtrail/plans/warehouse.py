"""Jobs that stage and load the star schema, and the full build from bronze."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail import layers, star
from viewtrail.operators import (
    attribution,
    audits,
    cleaning,
    dimensions,
    facts,
    sessions,
)
from viewtrail.operators.audits import RowCounts, Tables
from viewtrail.operators.reports import (
    union_with_labels,
    combine_single_rows,
    union_by_name,
)
from viewtrail.operators.session_rules import ACTIVITY_AWARE_RULE
from viewtrail.plans import silver
from viewtrail.plans.checks import require, collect_row_counts, write_conformed
from viewtrail.plans.indexes import INDEXES
from viewtrail.runtime import run_concurrently, materialize
from viewtrail.sources.clean_table import CleanEventTable
from viewtrail.sources.inputs import WarehouseInputs
from viewtrail.sources.store import Store
from viewtrail.sources.tables import create_empty_df
from viewtrail.sources.upserts import KeyedTable
from viewtrail.star import StarTable

# Records which loads of the store's own bronze table the layers cover, if they were built from it.
COVERAGE_METADATA_FILE = "_coverage.json"


def get_keyed_table(store: Store, table: StarTable) -> KeyedTable:
    """Return the ``KeyedTable`` used to write a star table."""
    return KeyedTable(store, table.name, (table.id_column,), table.partition_by)


def read_star_tables(store: Store) -> dict[str, DataFrame]:
    """Read the seven star tables with their on-disk schemas, keyed by table name."""
    return {table.name: store.read(table.name) for table in star.STAR_TABLES}


def create_star_schema(store: Store) -> None:
    """Create any missing star tables as empty tables with their declared schemas."""

    def create_if_missing(table: StarTable) -> None:
        if not store.exists(table.name):
            store.write(
                table.name,
                create_empty_df(store.spark, table.columns),
                table.partition_by,
            )

    run_concurrently(
        store.spark, *(partial(create_if_missing, table) for table in star.STAR_TABLES)
    )


def load_table(
    store: Store,
    table: StarTable,
    rows: DataFrame,
    check_staging: Callable[[DataFrame], None] | None = None,
    gather: bool = True,
) -> DataFrame:
    """Stage rows in the table's declared schema and validate them before overwriting the table."""
    target = get_keyed_table(store, table)
    staged, staged_count = write_conformed(table, rows, target.stage)
    if check_staging:
        check_staging(staged)
    loaded = target.replace_with(staged, gather)
    require(
        loaded.count() == staged_count,
        f"{table.name} doesn't hold the {staged_count} staged rows",
    )
    return loaded


def check_user_keys(staged: DataFrame) -> None:
    """Fail the load if ``user_key`` is not unique across user versions."""
    require(
        audits.find_duplicate_keys(staged, "user_key").isEmpty(),
        "dim_users: a user_key repeats",
    )


def load_users(store: Store, events: DataFrame, aware_sessions: DataFrame) -> DataFrame:
    """Load the user dimension with the initial version of each user."""
    rows = dimensions.dim_users(events, aware_sessions)
    return load_table(store, star.DIM_USERS, rows, check_user_keys)


def apply_tier_changes(store: Store, events: DataFrame) -> DataFrame:
    """Merge subscription changes from clean events into the stored user dimension (SCD Type 2)."""
    users = get_keyed_table(store, star.DIM_USERS).rows()
    initial_load_ts = users.agg(F.min("valid_from")).scalar()
    history = dimensions.apply_scd2_changes(
        users, dimensions.extract_tier_changes(events, after=initial_load_ts)
    )
    return load_table(store, star.DIM_USERS, history, check_user_keys)


def load_sessions(store: Store, aware_sessions: DataFrame) -> DataFrame:
    """Load the session fact from materialized sessions, requiring exactly one row per session."""

    def check_one_row_per_session(staged: DataFrame) -> None:
        session_ids = staged.select("session_id").distinct()
        counts = collect_row_counts(
            sessions=aware_sessions, staged=staged, ids=session_ids
        )
        require(len(set(counts.values())) == 1, f"not one row per session: {counts}")

    return load_table(
        store,
        star.FACT_SESSIONS,
        facts.fact_sessions(aware_sessions),
        check_one_row_per_session,
    )


def _run_quality_checks(
    table: StarTable, fact: DataFrame, parent_tables: Tables
) -> DataFrame:
    """Count a fact's invalid values, duplicate keys and foreign keys missing from ``parent_tables``."""
    tables = {**parent_tables, table.name: fact}
    foreign_keys = {
        name: foreign_key
        for name, foreign_key in audits.FOREIGN_KEYS.items()
        if foreign_key.child == table.name and foreign_key.parent in parent_tables
    }
    results = [
        audits.check_invalid_values({table.name: fact}),
        audits.check_key_uniqueness({table.name: fact}),
    ]
    if foreign_keys:
        orphans = audits.check_referential_integrity(tables, foreign_keys)
        results.append(orphans.withColumnRenamed("orphans", "violations"))
    return union_by_name(results)


def load_engagement(
    store: Store, sessionized: DataFrame, parent_tables: Tables, gather: bool = True
) -> DataFrame:
    """Load the engagement fact and report data quality violations.

    Set ``gather=False`` to skip repartitioning if events are already stored by date and user bucket.
    """
    table = star.FACT_CONTENT_ENGAGEMENT
    fact = load_table(
        store, table, facts.fact_content_engagement(sessionized), gather=gather
    )
    store.report(table.name, _run_quality_checks(table, fact, parent_tables))
    return fact


def load_attribution(
    store: Store, sessionized: DataFrame, parent_tables: Tables
) -> DataFrame:
    """Load the attribution fact and report data quality violations and orphan clicks."""
    table = star.FACT_AD_ATTRIBUTION
    ad_events = materialize(attribution.extract_ad_events(sessionized))
    chains = materialize(attribution.build_ad_chains(ad_events))
    fact = load_table(store, table, facts.fact_ad_attribution(chains))
    chain_violations = combine_single_rows(
        attribution.find_campaign_mismatches(chains).selectExpr(
            "count(*) AS campaign_mismatches"
        ),
        attribution.select_clicks(ad_events).selectExpr("count(*) AS clicks"),
        chains.selectExpr("count(DISTINCT click_event_id) AS linked_clicks"),
    ).selectExpr("campaign_mismatches", "clicks - linked_clicks AS orphan_clicks")
    chain_violations = chain_violations.unpivot([], None, "check_name", "violations")
    store.report(
        table.name,
        union_by_name(
            [_run_quality_checks(table, fact, parent_tables), chain_violations]
        ),
    )
    return fact


def load_lookups(store: Store, inputs: WarehouseInputs) -> dict[str, DataFrame]:
    """Load the content, campaign and date dimensions, which don't depend on sessions."""
    rows_by_table = {
        star.DIM_CONTENT: dimensions.build_dim_content(inputs.titles),
        star.DIM_CAMPAIGN: dimensions.build_dim_campaign(inputs.campaigns),
        star.DIM_DATE: dimensions.build_arrival_calendar(inputs.bronze),
    }
    loaded = run_concurrently(
        store.spark,
        *(partial(load_table, store, *item) for item in rows_by_table.items()),
    )
    return {table.name: df for table, df in zip(rows_by_table, loaded)}


def load_users_and_facts(
    store: Store,
    sessionized: DataFrame,
    aware_sessions: DataFrame,
    lookups: Tables,
    gather: bool = True,
) -> dict[str, DataFrame]:
    """Load the user dimension and the three facts from a single snapshot of events and sessions.

    A late event can renumber a user's sessions, so facts from different snapshots wouldn't join.
    """
    sessions_snapshot = materialize(aware_sessions)
    parent_tables = {**lookups, star.FACT_SESSIONS.name: sessions_snapshot}
    loaders = {
        star.FACT_AD_ATTRIBUTION.name: lambda: load_attribution(
            store, sessionized, parent_tables
        ),
        star.FACT_CONTENT_ENGAGEMENT.name: lambda: load_engagement(
            store, sessionized, parent_tables, gather
        ),
        star.FACT_SESSIONS.name: lambda: load_sessions(store, sessions_snapshot),
        star.DIM_USERS.name: lambda: load_users(store, sessionized, sessions_snapshot),
    }
    return dict(zip(loaders, run_concurrently(store.spark, *loaders.values())))


def reconcile(
    store: Store, tables: Tables, row_counts: RowCounts | None = None
) -> DataFrame:
    """Write the reconciliation, layer balance and deduplication reports."""
    reconciliation, balance = run_concurrently(
        store.spark,
        lambda: store.report(
            "reconciliation", audits.reconcile_across_layers(tables, row_counts)
        ),
        lambda: store.report(
            "layer_balance", audits.check_layer_balance(tables, row_counts)
        ),
    )
    dedup_counts = balance.selectExpr(
        "validated_rows AS rows_in", "clean_events AS rows_out"
    )
    store.report("deduplication", cleaning.check_dedup_rate(dedup_counts))
    return reconciliation


def reconcile_layers(store: Store, tables: Tables) -> dict[str, int]:
    """Count each layer once, pass the row counts to :func:`reconcile`, and return them."""
    row_counts = collect_row_counts(**{layer: tables[layer] for layer in audits.LAYERS})
    silver.check_split_counts(
        *(
            row_counts[layer]
            for layer in (layers.BRONZE, layers.VALIDATED, layers.DEAD_LETTERS)
        )
    )
    reconcile(store, tables, row_counts)
    return row_counts


def build_layers(store: Store, inputs: WarehouseInputs) -> dict[str, int]:
    """Build all silver tables, star tables and merge indexes, and return row counts per layer.

    Every step overwrites its tables, so a failed build can safely be rerun. Tables that
    incremental merges have added to the store are also rebuilt.
    """
    store.write_note(COVERAGE_METADATA_FILE)
    create_star_schema(store)
    (valid, dead), lookups = run_concurrently(
        store.spark,
        lambda: silver.write_validated(store, inputs.bronze),
        lambda: load_lookups(store, inputs),
    )
    clean = silver.write_clean_events(store, valid)

    def build_sessions_and_facts() -> dict[str, DataFrame]:
        session_tables = silver.build_session_tables(store, clean)
        labelled = session_tables[layers.AWARE_EVENTS]
        aware_sessions = sessions.aggregate_sessions(labelled, ACTIVITY_AWARE_RULE)
        return session_tables | load_users_and_facts(
            store, labelled, aware_sessions, lookups, gather=False
        )

    live_tables = (table for table in silver.LIVE_TABLES if store.exists(table.name))
    tables, *_ = run_concurrently(
        store.spark,
        build_sessions_and_facts,
        *(partial(index.update, CleanEventTable(store)) for index in INDEXES),
        *(
            partial(silver.write_live_table, store, table, clean)
            for table in live_tables
        ),
    )
    event_layers = {
        layers.BRONZE: inputs.bronze,
        layers.VALIDATED: valid,
        layers.DEAD_LETTERS: dead,
        layers.DEDUPED: clean,
    }
    return reconcile_layers(store, event_layers | lookups | tables)


def build_warehouse(store: Store, inputs: WarehouseInputs) -> DataFrame:
    """Run :func:`build_layers` and return the row counts as a DataFrame."""
    return audits.check_layer_row_counts(store.spark, build_layers(store, inputs))


def build_warehouse_catalog(store: Store) -> DataFrame:
    """Return one row per column of the stored star tables, with its data type and null count."""
    star_tables = read_star_tables(store)
    profiles = {
        table.name: audits.profile_columns(star_tables[table.name], table.required)
        for table in star.STAR_TABLES
    }
    return union_with_labels("table_name", profiles)
