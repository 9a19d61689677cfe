"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from grandstand.operators.frames import create_literal_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "id",
    "size",
    "words",
    "copies",
    "start",
    "origin",
    "first",
)
SYLLABLES = ("an", "re", "th", "ou", "tion", "é", "ß", "ку", "in", "er", "ly", "St")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "\x00\x01 nul\x7f",
    "naïve café 😀 漢字 no break\u0085 é × ÷. İK",
    "it's <|endoftext|> a  <|endoftext|>'ll.\n\n 12,5.",
]


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a long text, null and duplicate ids, and a duplicate row."""
    rows = [(9000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (9100, generate_prose(9100, 60), None)
    return rows + [
        duplicate_row,
        duplicate_row,
        (9101, generate_prose(9101, 70), "odd"),
        (9101, generate_prose(9102, 50), ""),
        (None, generate_prose(9103, 45), None),
        (None, None, None),
        (-(2**62), generate_prose(9104, 30_000), "long"),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, f"source {doc_id % 3}") for doc_id, text in enumerate(texts)]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text, source) DataFrame with extra columns to test name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string, source string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def write_corpus(corpus_dir: Path, rows: Iterable[tuple]) -> str:
    schema = pyarrow.schema(
        {"doc_id": "int64", "text": "string", "source": "string", "n_chars": "int64"}
        | dict.fromkeys(CLASHING_COLUMNS, "string")
    )
    records = [dict(zip(schema.names, (*row, len(row[1] or "")))) for row in rows]
    table = pyarrow.Table.from_pylist(records, schema)
    pyarrow.parquet.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir)


def run_sql(corpus_dir: str, sql: str) -> pyarrow.Table:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    return pyarrow.table(connection.sql(sql))
