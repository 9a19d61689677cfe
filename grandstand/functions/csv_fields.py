"""Strict parsing of CSV records stored in a string column.

`from_csv` repairs malformed quoting, parses numbers leniently and does not report which field
failed, so these expressions are used instead to decide what a load must reject. They are
written as SQL because a load needs them for dozens of columns, and parsing one expression is
much faster than building a tree of `Column` objects.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_TYPE_PATTERNS = {
    IntegralType: r"[+-]?\d+",
    DecimalType: r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d{1,3})?",
    TimestampType: r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)",
}


def split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, keeping quotes; null if quoting is malformed."""
    return rf"""
        CASE
            WHEN {record} NOT LIKE ALL ('%"%', '%\n%', '%\r%')
                THEN split({record}, ',')
            WHEN {record} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
                THEN regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),', 1)
        END"""


def unquote(field: str) -> str:
    """Return SQL that unquotes a field. An empty field becomes null unless it was quoted."""
    return f"""
        CASE
            WHEN startswith({field}, '"')
                THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            WHEN {field} <> '' THEN {field}
        END"""


def try_cast_field(field: str, data_type: DataType) -> str:
    """Return SQL that casts a field to `data_type`; null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return field
    regex = next(
        pattern for cls, pattern in _TYPE_PATTERNS.items() if isinstance(data_type, cls)
    )
    cast_sql = f"try_cast({field} AS {data_type.simpleString()})"
    return rf"CASE WHEN {field} RLIKE r'\A{regex}\z' THEN {cast_sql} END"
