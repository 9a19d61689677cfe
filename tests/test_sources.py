"""Tests for CSV reads and exports, and for parsing and validating landing records."""

from contextlib import nullcontext
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from grandstand.errors import WriteVerificationFailed, MalformedInput
from grandstand.sources import csv_files, csv_records, landing
from grandstand.sources.parquet import read_raw_tables
from grandstand.sources.schemas import (
    CATEGORIES,
    CONTENT,
    LANDING_RECORDS,
    RAW_TABLES,
    SESSIONS,
    TAGS,
    USERS,
)
from grandstand.sources.snapshot import Snapshot
from tests.sites import (
    EDGE_CASE_TEXTS,
    TINY_TABLES,
    make_landing_records,
    write_csv_files,
)
from tests.support import assert_same_rows, parse_utc, raw, to_sorted_rows

EDGE_CASE_ITEMS = [
    (content_id, text, parse_utc("1969-12-31 23:59:59.000001"), text, -1, text)
    for content_id, text in enumerate(EDGE_CASE_TEXTS)
]

# Synthetic records, most deliberately corrupted, mapped to the expected (reason, column), or None if valid.
USER_RECORDS = {
    "1,2025-01-01T00:00:00Z,CA,email,Polo": None,
    '"+2","2025-01-01T05:30:00.5+05:30","","a,""b""", ': None,
    "001,2025-01-01T00:00:00Z,US,email,Polo": ("duplicate_key", "user_id"),
    "3,2025-01-01T00:00:00Z,CA,email": ("malformed", None),
    "3,2025-01-01T00:00:00Z,CA,email,Polo,": ("malformed", None),
    '3,2025-01-01T00:00:00Z,CA,email,"Polo': ("malformed", None),
    '3,2025-01-01T00:00:00Z,CA,em"ail,Polo': ("malformed", None),
    '3,2025-01-01T00:00:00Z,"CA"x,email,Polo': ("malformed", None),
    "": ("malformed", None),
    " 3,2025-01-01T00:00:00Z,CA,email,Polo": ("bad_value", "user_id"),
    "3.0,2025-01-01T00:00:00Z,CA,email,Polo": ("bad_value", "user_id"),
    '"3\n",2025-01-01T00:00:00Z,CA,email,Polo': ("bad_value", "user_id"),
    '"",2025-01-01T00:00:00Z,CA,email,Polo': ("bad_value", "user_id"),
    "9223372036854775808,never,CA,email,Polo": ("bad_value", "user_id"),
    ",2025-02-29T00:00:00Z,CA,email,Polo": ("bad_value", "signup_ts"),
    "3,2025-01-01T00:00:00,CA,email,Polo": ("bad_value", "signup_ts"),
    "3,2025-01-01T00:00:00Z,CA,,": ("missing_value", "marketing_channel"),
    "3,2025,CA,email,Polo": ("bad_value", "signup_ts"),
    "3,12:30:00,CA,email,Polo": ("bad_value", "signup_ts"),
    "3,2024-02-29T00:00:00-0800,CA,email,Polo": None,
}
TAG_RECORDS = {
    "1,1,primary,nlp,,": None,
    "1,1,primary,nlp,99.9994,.5": None,
    "1,1,primary,nlp,99.9995,1": ("bad_value", "confidence_score"),
    '1,1,primary,nlp,"0,5","1,25"': ("bad_value", "confidence_score"),
    "1,1,primary,nlp,1,NaN": ("bad_value", "attribution_weight"),
}


def test_rejected_records_report_their_first_validation_error(spark):
    records = raw(
        spark,
        LANDING_RECORDS,
        make_landing_records({USERS: [*USER_RECORDS], TAGS: [*TAG_RECORDS]}),
    )
    rejected_df = landing.find_rejected_records(records).join(records, "record_id")
    actual = {
        row.csv_text: (row.reason, row.column_name) for row in rejected_df.collect()
    }
    assert actual == {
        text: error for text, error in (USER_RECORDS | TAG_RECORDS).items() if error
    }


@pytest.mark.parametrize("text", [*USER_RECORDS, *TAG_RECORDS])
def test_csv_validation_matches_landing_record_validation(spark, tmp_path, text):
    table = USERS if text in USER_RECORDS else TAGS
    reason, _ = (USER_RECORDS | TAG_RECORDS)[text] or (None, None)
    (tmp_path / "table.csv").write_text(f"header\n{text}\n")
    is_unparseable = reason in ("malformed", "bad_value")
    expectation = pytest.raises(MalformedInput) if is_unparseable else nullcontext()
    with expectation, csv_files.reporting_malformed_records():
        df = csv_files.read_csv(spark, str(tmp_path / "table.csv"), table)
        (required_values,) = df.select(*table.required).collect()
        assert (None in list(required_values)) == (reason == "missing_value")


def test_parsing_landing_records_preserves_text_and_numbers(spark):
    delivery = {
        CONTENT: [*EDGE_CASE_ITEMS, (99, '"' * 50_000, *TINY_TABLES[CONTENT][0][2:])]
    }
    records = raw(
        spark,
        LANDING_RECORDS,
        make_landing_records(delivery | {TAGS: ["1,-2,a,b,0.0005,"]}),
    )
    tables = landing.get_delivery_tables(landing.parse_all_tables(records), 1)
    assert_same_rows(tables[CONTENT], delivery[CONTENT])
    assert to_sorted_rows(tables[TAGS]) == [(1, -2, "a", "b", Decimal("0.001"), None)]


def test_invalid_records_are_quarantined_with_raw_text(spark, tmp_path):
    records = raw(
        spark, LANDING_RECORDS, make_landing_records({USERS: [*USER_RECORDS]})
    )
    parsed_df = landing.parse_and_quarantine_records(records, USERS, str(tmp_path))
    quarantined_df = Snapshot(spark, str(tmp_path)).read("unreadable_users")
    reasons = {text: error[0] for text, error in USER_RECORDS.items() if error}
    expected = [
        (text,) for text, reason in reasons.items() if reason != "duplicate_key"
    ]
    assert_same_rows(quarantined_df.select("csv_text"), expected)
    assert parsed_df.count() + quarantined_df.count() == len(USER_RECORDS)


def test_all_raw_tables_round_trip_through_csv_export(spark, odd_site, tmp_path):
    tables = read_raw_tables(spark, odd_site) | {
        CONTENT: raw(spark, CONTENT, EDGE_CASE_ITEMS)
    }
    export_path = csv_files.export_csv_tables(spark, tables, str(tmp_path))
    reloaded_tables = csv_files.read_csv_tables(spark, export_path)
    for table in RAW_TABLES:
        assert_same_rows(reloaded_tables[table], tables[table])


@pytest.mark.parametrize("line_breaks", ["", "\r\n"], ids=["one line", "several lines"])
def test_special_character_sequences_round_trip(spark, tmp_path, line_breaks):
    alphabet = '",\\ a#\t\x00\ufeff' + line_breaks
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    sessions = [
        (text, 1, parse_utc("9999-12-31 23:59:59.999999"), *[text] * 4)
        for text in texts
    ]
    csv_files.write_csv(raw(spark, SESSIONS, sessions), str(tmp_path / "out"))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path / "out"), SESSIONS), sessions
    )


def test_compressed_files_respect_record_limit_and_round_trip(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_COMPRESSED_FILE", 1)
    folder = tmp_path / "out"
    content_df = raw(spark, CONTENT, EDGE_CASE_ITEMS)
    csv_files.write_csv(content_df.coalesce(1), str(folder), compressed=True)
    assert len(list(folder.glob("*.csv.gz"))) == len(EDGE_CASE_ITEMS)
    df = csv_files.read_csv(spark, str(folder), CONTENT)
    assert_same_rows(df, EDGE_CASE_ITEMS)
    assert any(path.endswith(".zstd.parquet") for path in df.inputFiles())


def test_export_distinguishes_null_from_empty_string_and_escapes_quotes(
    spark, tmp_path
):
    df = raw(spark, CATEGORIES, [(1, 'say "hi"', "", None, None)])
    csv_files.write_csv(df, str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text().splitlines() == [
        ",".join(CATEGORIES.columns),
        '1,"say ""hi""","",,',
    ]


def test_only_verified_export_replaces_previous_export(spark, tmp_path, monkeypatch):
    def export_users(users):
        return csv_files.export_csv_tables(
            spark, {USERS: raw(spark, USERS, users)}, str(tmp_path)
        )

    export_users(TINY_TABLES[USERS][:1])
    second_export = export_users(TINY_TABLES[USERS][1:])
    original_write = csv_files.write_csv
    monkeypatch.setattr(
        csv_files, "write_csv", lambda df, path: original_write(df.limit(1), path)
    )
    with pytest.raises(WriteVerificationFailed):
        export_users(TINY_TABLES[USERS])
    assert csv_files.get_latest_export(spark, str(tmp_path)) == second_export
    assert [str(folder) for folder in tmp_path.glob("export-*")] == [second_export]


def test_reads_mixed_line_endings(spark, tmp_path: Path):
    path = tmp_path / "categories.csv"
    header = b'a,"b\nb",c,d,e\r\n'
    path.write_bytes(
        header + b'1,"x\r\ny",sport,,""\r\n2,y,team,1,\r\n3,z,team,1,x\n4,z,t,,x'
    )
    assert to_sorted_rows(csv_files.read_csv(spark, str(path), CATEGORIES)) == [
        (1, "x\r\ny", "sport", None, ""),
        (2, "y", "team", 1, None),
        (3, "z", "team", 1, "x"),
        (4, "z", "t", None, "x"),
    ]


@pytest.mark.parametrize(
    "name", ['a "b", c', "two\nlines", '\n9,"like",a,,record\n' * 99]
)
def test_large_file_is_read_in_multiple_splits(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(csv_records, "LINES_PER_STRETCH_BITS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    categories = [(n, "plain" if n % 70 else name, "", None, None) for n in range(300)]
    folder = write_csv_files(tmp_path / "csv", {CATEGORIES: categories})
    df = csv_files.read_csv(session, f"{folder}/categories.csv", CATEGORIES)
    assert_same_rows(df, categories)
    splits = spark.read.schema("split long").parquet(*df.inputFiles())
    assert splits.distinct().count() > 2


def test_multiline_records_are_not_mixed_across_tables(spark, tmp_path):
    categories = [(1, "two\nlines", "sport", None, '"\n"')]
    expected = dict.fromkeys(RAW_TABLES, []) | {
        CONTENT: EDGE_CASE_ITEMS,
        CATEGORIES: categories,
    }
    tables = csv_files.read_csv_tables(
        spark, write_csv_files(tmp_path / "csv", expected)
    )
    for table in (CONTENT, CATEGORIES, USERS):
        assert_same_rows(tables[table], expected[table])
