"""Tests that data quality checks detect every injected violation and pass on clean data."""

from collections import Counter

import pytest

from grandstand.errors import QualityGateFailed
from grandstand.models.fact import FACT_TABLE
from grandstand.operators.frames import create_literal_df
from grandstand.quality import queries
from grandstand.quality.checks import find_duplicate_values
from grandstand.quality.gate import require_checks_passed
from grandstand.quality.rules import RULES, STG_USER_KEY_RULE, Rule
from grandstand.sources.schemas import EVENTS, SESSIONS
from tests.sites import TINY_TABLES
from tests.support import assert_same_rows, parse_utc, make_event, write_tables


def test_declared_checks():
    check_counts = Counter(check for rule in RULES for check in rule.checks)
    assert check_counts == {"not_null": 35, "unique": 14, "relationships": 15}


def test_rule_rejects_non_key_parent():
    with pytest.raises(ValueError):
        Rule(
            "child",
            "id",
            parent=Rule("middle", "id", unique=True, parent=STG_USER_KEY_RULE),
        )


def test_finds_duplicates_across_full_bigint_range(spark):
    duplicates = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    values = [*range(-70, 70), -(2**63), 2**63 - 1, *duplicates, 0, None, None]
    df = create_literal_df(spark, [(value,) for value in values], "id bigint")
    assert_same_rows(
        find_duplicate_values(df, "id"), [(n, values.count(n)) for n in duplicates]
    )


def test_clean_data_passes(spark, tiny_site):
    require_checks_passed(queries.quality_gate(spark, tiny_site))


def test_invalid_rows_fail_only_expected_checks(spark, tmp_path):
    now = parse_utc("2025-12-30 08:00")
    invalid_rows = {
        EVENTS: [
            make_event(6, now, session=""),
            make_event(7, now, user=3),
            make_event(7, now, user=3),
        ],
        SESSIONS: [
            ("s3", 1, now, "TV", "CA", "a|b", "c"),
            ("s4", 1, now, "TV", "CA", "a", "b|c"),
        ],
    }
    tables = {
        table: rows + invalid_rows.get(table, []) for table, rows in TINY_TABLES.items()
    }
    report_df = queries.quality_gate(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        report_df.filter("NOT passed").drop("passed"),
        [
            ("geo_dim", "geo_id", "unique", 1),
            ("stg_user_content_events", "event_id", "unique", 1),
            ("stg_user_content_events", "session_id", "not_null", 1),
            ("stg_user_content_events", "user_id", "relationships", 2),
            (FACT_TABLE, "content_session_id", "not_null", 1),
            (FACT_TABLE, "session_id", "not_null", 1),
            (FACT_TABLE, "user_id", "relationships", 1),
        ],
    )
    with pytest.raises(QualityGateFailed, match="geo_dim.geo_id unique: 1"):
        require_checks_passed(report_df)


def test_reconciliation_balances_every_day(spark, odd_site):
    daily_rows = queries.fact_reconciliation(spark, odd_site).collect()
    assert any(row.carried_in for row in daily_rows)
    for row in daily_rows:
        assert row.event_seconds == row.fact_seconds + row.carried_in - row.carried_out
