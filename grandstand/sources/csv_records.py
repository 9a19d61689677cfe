"""Split CSV files into records, and strictly parse records from files or the landing table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grandstand.functions.csv_fields import split_fields, try_cast_field, unquote
from grandstand.scratch import materialize
from grandstand.session import get_bulk_codec
from grandstand.sources.schemas import Table

CSV_ERROR_PREFIX = "Refused CSV input "
LINES_PER_STRETCH_BITS = 10
# Quotes more than this many lines apart are treated as stray quotes, not one multiline value.
MAX_LINES_PER_RECORD = 100_000

_SEGMENT_KEYS = ["file", "split", "stretch"]


def raise_csv_error(*details: Column | str) -> Column:
    """Return an expression that fails the job with a message naming the row's `file`."""
    return F.raise_error(
        F.concat(
            F.lit(CSV_ERROR_PREFIX), F.concat_ws(": ", "file", *map(F.lit, details))
        )
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file` and `csv_text` of every non-header record, without its line ending.

    Files are split across tasks at line feeds. A line continues the previous one if an odd number
    of quotes precedes it in its file. Quotes are counted per segment of lines (`stretch`), and only
    segments that contain a header or part of a multiline record are sorted.
    """
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            (quote_count % 2).alias("toggles"),
        ),
        get_bulk_codec(spark),
    ).withColumn("stretch", F.shiftright("line", LINES_PER_STRETCH_BITS))
    segments_df = materialize(_find_multiline_segments(lines_df))
    single_line_df = lines_df.join(segments_df, _SEGMENT_KEYS, "anti").select(
        "file", "value"
    )
    records_df = single_line_df.unionByName(
        _merge_multiline_records(lines_df.join(segments_df, _SEGMENT_KEYS))
    )
    value = F.col("value")
    text = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    validated_text = F.when(F.is_valid_utf8(value), text).otherwise(
        raise_csv_error("it is not UTF-8")
    )
    return records_df.select("file", validated_text.alias("csv_text"))


def _find_multiline_segments(lines_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("split", "stretch")
    quote_toggles = F.col("toggles")
    quotes_balanced = F.sum(quote_toggles).over(Window.partitionBy("file")) % 2 == 0
    preceding_toggles = F.when(
        quotes_balanced, F.sum(quote_toggles).over(file_window) - quote_toggles
    )
    return (
        lines_df.groupBy(*_SEGMENT_KEYS)
        .agg(F.sum(quote_toggles).alias("toggles"))
        .withColumn(
            "before",
            preceding_toggles.otherwise(raise_csv_error("a quote is never closed")),
        )
        .withColumn("opens_file", F.row_number().over(file_window) == 1)
        .filter("before % 2 = 1 OR toggles > 0 OR opens_file")
        .drop("toggles")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("line")
    running_toggles = F.col("before") + F.sum("toggles").over(segment_window)
    is_single_line = (F.col("toggles") == 0) & (running_toggles % 2 == 0)
    # All lines of a multiline record share the same pair of opening and closing quotes.
    quote_pair_id = F.struct(
        F.lit(-1).alias("split"), F.shiftright(running_toggles + 1, 1).alias("line")
    )
    keyed_df = lines_df.withColumns(
        {
            "record": F.when(is_single_line, F.struct("split", "line")).otherwise(
                quote_pair_id
            ),
            "is_header": F.col("opens_file")
            & (F.row_number().over(segment_window) == 1),
        }
    )
    within_line_limit = (
        F.count("*").over(Window.partitionBy("file", "record")) <= MAX_LINES_PER_RECORD
    )
    part = F.when(within_line_limit, F.struct("split", "line", "value"))
    sorted_parts = F.sort_array(F.collect_list("part"))
    return (
        keyed_df.withColumn(
            "part", part.otherwise(raise_csv_error("a quote is closed far too late"))
        )
        .groupBy("file", "record")
        .agg(
            F.array_join(sorted_parts["value"], "\n").alias("value"),
            F.max("is_header").alias("skip"),
        )
        .filter("NOT skip")
        .select("file", "value")
    )


def parse_csv_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse `csv_text` into the typed columns of `table` and report each record's first error.

    `reason` is null for a valid record, and otherwise `malformed` (quoting or field count),
    `bad_value` or `missing_value`. `column_name` is the leftmost column with that error.
    """
    text_exprs, cast_exprs = [], []
    for position, (name, data_type) in enumerate(table.columns.items()):
        text_exprs.append(unquote(f"get(fields, {position})") + f" AS {name}_text")
        cast_exprs.append(try_cast_field(f"{name}_text", data_type) + f" AS {name}")
    return (
        records_df.selectExpr("*", f"{split_fields('csv_text')} AS fields")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .withColumn("fault", _first_parse_error(table))
        .selectExpr(*records_df.columns, *table.columns, "fault.*")
    )


def _first_parse_error(table: Table) -> Column:
    errors = {
        f"array_size(fields) IS DISTINCT FROM {len(table.columns)}": "'malformed', NULL"
    }
    for name in table.columns:
        errors[f"{name}_text IS NOT NULL AND {name} IS NULL"] = f"'bad_value', '{name}'"
    for name in table.required:
        errors[f"{name} IS NULL"] = f"'missing_value', '{name}'"
    branches = " ".join(
        f"WHEN {condition} THEN struct({error})" for condition, error in errors.items()
    )
    return F.expr(f"CASE {branches} END").cast(
        "struct<reason string, column_name string>"
    )
