"""Cross-layer reconciliation and audits of facts, foreign keys, payloads and client sessions."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail import layers
from viewtrail.operators import attribution, audits, cleaning, payloads, rollups
from viewtrail.plans import warehouse
from viewtrail.plans.silver import EVENT_DETAIL_COLUMNS
from viewtrail.queries import derived
from viewtrail.sources.inputs import read_bronze, read_input
from viewtrail.sources.store import Store


def _build_event_layers(bronze: DataFrame, clean: DataFrame) -> dict[str, DataFrame]:
    validated = cleaning.validate_events(bronze)
    return {
        layers.BRONZE: bronze,
        layers.VALIDATED: cleaning.filter_valid_events(validated),
        layers.DEAD_LETTERS: cleaning.dead_letter_events(validated),
        layers.DEDUPED: clean,
    }


def layer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per event layer, duplicates removed, and whether they reconcile with bronze."""
    clean = derived.read_clean_events(spark, data_dir, columns=())
    return audits.check_layer_balance(
        _build_event_layers(read_bronze(spark, data_dir), clean)
    )


def cross_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six checks that no event is lost or duplicated between bronze and the fact tables."""
    clean = derived.read_detailed_events(spark, data_dir)
    tables = _build_event_layers(
        read_bronze(spark, data_dir), clean
    ) | derived.derive_event_tables(clean)
    return warehouse.reconcile(Store.scratch(spark), tables)


def fact_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fifteen checks for invalid values, missing ids and duplicate keys in the fact tables."""
    tables = derived.derive_event_tables(derived.read_detailed_events(spark, data_dir))
    return audits.check_fact_quality(
        tables | {"dim_content": derived.titles(spark, data_dir)}
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for nine foreign keys of the star schema."""
    lookups = {
        "dim_content": derived.titles(spark, data_dir),
        "dim_campaign": derived.campaigns(spark, data_dir),
        "dim_date": derived.derive_date_dimension(spark, data_dir),
    }
    tables = derived.derive_event_tables(derived.read_detailed_events(spark, data_dir))
    return audits.check_referential_integrity(tables | lookups)


def campaign_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad chains whose events reference different campaigns."""
    chains = attribution.build_ad_chains(derived.derive_ad_events(spark, data_dir))
    return attribution.find_campaign_mismatches(chains)


def orphan_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with no matching impression, along with their unattributed conversions."""
    return attribution.find_orphan_clicks(derived.derive_ad_events(spark, data_dir))


def payload_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected payload keys per event type and app version."""
    clean = derived.read_clean_events(spark, data_dir, EVENT_DETAIL_COLUMNS)
    return payloads.audit_payload_contract(
        clean, read_input(spark, data_dir, "payload_rules")
    )


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of raw events that populate each declared payload key."""
    rules = read_input(spark, data_dir, "payload_rules")
    return payloads.compute_declared_field_coverage(read_bronze(spark, data_dir), rules)


def client_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each client-side session begins with a page view and has matching start and end events."""
    clean = derived.read_clean_events(spark, data_dir, ("session_id", "event_type"))
    return audits.audit_client_sessions(clean)


def engagement_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which columns of the engagement fact are populated for each event type."""
    return audits.profile_engagement_nulls(
        derived.derive_engagement_fact(spark, data_dir)
    )


def hot_cold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily real-time and warehouse counts, accounting for dead letters and duplicates."""
    bronze = read_bronze(spark, data_dir)
    return audits.reconcile_hot_cold_paths(
        rollups.volume_rollup(bronze),
        cleaning.validate_events(bronze),
        cleaning.clean_events(bronze, columns=()),
    )
