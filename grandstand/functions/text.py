"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def readable_label(code: Column) -> Column:
    """Title-case a code: `game_event` becomes `Game Event` and `live-blog` becomes `Live-Blog`.

    Spark's `initcap` only treats spaces as word boundaries, so it is applied word by word.
    """
    spaced = F.translate(code, "_", " ")
    tokens = F.regexp_extract_all(spaced, F.lit(f"(?s){WORD_PATTERN}|."), 0)
    capitalised = F.transform(
        tokens,
        lambda token: F.when(token.rlike(WORD_PATTERN), F.initcap(token)).otherwise(
            token
        ),
    )
    return F.array_join(capitalised, "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased words in `text`, or an empty array if it is null."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0))


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL literal, for clauses that do not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
