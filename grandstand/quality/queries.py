"""Data quality checks and audits that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.models.marts import build_all_models
from grandstand.models.star import Star
from grandstand.quality import audits, offenders
from grandstand.quality.constraints import build_constraint_report
from grandstand.quality.gate import run_checks
from grandstand.sources.parquet import read_raw_tables, read_table
from grandstand.sources.schemas import EVENT_FEED, EVENTS


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 64 staging and mart checks. `gate.require_checks_passed` enforces the result."""
    return run_checks(build_all_models(Star.from_folder(spark, folder)))


def raw_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report load constraint violations for every key and required column of the raw tables."""
    return build_constraint_report(read_raw_tables(spark, folder))


def null_check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging rows that fail not-null checks."""
    return offenders.find_staging_nulls(Star.from_folder(spark, folder))


def duplicate_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate geo keys, content-category pairs and feed event ids."""
    feed_df = read_table(spark, folder, EVENT_FEED)
    return offenders.find_duplicate_keys(Star.from_folder(spark, folder), feed_df)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user, session, item and category keys that fail referential integrity checks."""
    return offenders.find_staging_orphans(Star.from_folder(spark, folder))


def category_tree_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's path from its root, or the missing parent or cycle that breaks it."""
    return audits.audit_category_tree(Star.from_folder(spark, folder).categories)


def event_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of events with implausible measures or inconsistent timestamps."""
    return audits.audit_event_rules(Star.from_folder(spark, folder))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily seconds between events and the fact table, showing midnight carryover."""
    return audits.reconcile_seconds(Star.from_folder(spark, folder).events)


def tag_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare automatic and reader tags with editor tags to help set a confidence threshold."""
    star = Star.from_folder(spark, folder)
    return audits.compute_tag_agreement(star.tags, star.closure)
