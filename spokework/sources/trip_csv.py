"""Parse trip CSV text into typed records.

Trip files vary in the spelling, order and presence of columns, while Spark's CSV reader binds columns
by position. Files are therefore read as numbered lines, each with its file's header layout. Every
line becomes a typed ride or an invalid record with a rejection reason; none is silently dropped.

Format: one record per non-empty line after the header; fields may be double-quoted, with embedded
quotes escaped by doubling; whitespace is not trimmed; an empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType

from spokework.functions.naming import cleaned, has_duplicates
from spokework.functions.values import compute_once
from spokework.schemas import (
    DOUBLE,
    LONG,
    RIDE_SCHEMA,
    RIDE_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    record,
)

# Valid records populate the ride columns; invalid ones populate `reason` and `raw_line` instead.
RECORD_SCHEMA = record(
    record(line_number=LONG, reason=TEXT, raw_line=TEXT), RIDE_SCHEMA
)

# The header's field count, whether its normalized names collide, and the index of each ride column.
LAYOUT_COLUMNS = ("header_width", "names_clash", "positions")
LINES_PER_BLOCK = 2000

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# Maps each data type to its validation regex and the rejection reason for a mismatch.
_TYPED_FIELDS = {
    TIMESTAMP_NTZ: (r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z", "time"),
    DOUBLE: (r"^-?\d+(?:\.\d+)?\z", "coordinate"),
}


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), quoted_fields
    )


def _unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _clean_header_line() -> Column:
    return regexp_replace("header", "^\ufeff|\r\\z", "")


def _with_header_names(df: DataFrame) -> DataFrame:
    """Replace the raw `header` line with `names`, which is null for an empty or malformed header."""
    line = _clean_header_line()
    return (
        df.withColumn("names", when(line != "", _split_fields(line)))
        .withColumn("names", expr(f"transform(names, name -> {_unquote_sql('name')})"))
        .drop("header")
    )


def with_layout(df: DataFrame) -> DataFrame:
    """Replace `header` with the `LAYOUT_COLUMNS`."""
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in RIDE_COLUMNS
    )
    layout = (
        array_size("names"),
        has_duplicates(col("names")),
        expr(f"array({positions})"),
    )
    normalized = _with_header_names(df).withColumn("names", transform("names", cleaned))
    return normalized.withColumns(dict(zip(LAYOUT_COLUMNS, layout))).drop("names")


def _cast_field_sql(name: str, data_type: DataType) -> str:
    if data_type not in _TYPED_FIELDS:
        return f"{name}_text"
    pattern, _ = _TYPED_FIELDS[data_type]
    return f"if({name}_text RLIKE r'{pattern}', try_cast({name}_text AS {data_type.typeName()}), NULL)"


def _rejection_reason() -> Column:
    """Return the first applicable rejection reason, or null for a valid record."""
    reason = when(col("names_clash"), "header").when(
        expr("NOT coalesce(array_size(fields) = header_width, false)"), "field_count"
    )
    for data_type, (_, reason_code) in _TYPED_FIELDS.items():
        names = [field.name for field in RIDE_SCHEMA if field.dataType == data_type]
        cast_failed = " OR ".join(
            f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in names
        )
        reason = reason.when(expr(cast_failed), reason_code)
    return reason


def parse_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse (`keys`, `LAYOUT_COLUMNS`, `line_number`, `raw_line`) into `keys` and `RECORD_SCHEMA`."""
    text_columns = {
        f"{name}_text": expr(
            f"nullif({_unquote_sql(f'get(fields, positions[{i}])')}, '')"
        )
        for i, name in enumerate(RIDE_COLUMNS)
    }
    validated = (
        lines.filter("line_number > 1 AND raw_line != ''")
        .withColumn("fields", _split_fields(col("raw_line")))
        .withColumns(text_columns)
        .withColumns(
            {
                field.name: expr(_cast_field_sql(field.name, field.dataType))
                for field in RIDE_SCHEMA
            }
        )
        .withColumn("reason", compute_once(_rejection_reason()))
    )
    return validated.selectExpr(
        *keys,
        "line_number",
        "reason",
        "if(reason IS NULL, NULL, raw_line) AS raw_line",
        *[f"if(reason IS NULL, {name}, NULL) AS {name}" for name in RIDE_COLUMNS],
    )


def parse_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse blocks of complete lines: (`keys`, `header`, `first_line` number, `text`).

    Splitting a file into blocks is cheap and parsing is expensive, so blocks are repartitioned in
    between. One very large file then gets the same parallelism as many small ones.
    """
    repartitioned = with_layout(blocks).repartition(*keys, "first_line")
    text_lines = split(replace("text", lit("\r\n"), lit("\n")), "\n")
    lines = repartitioned.select(
        *keys,
        *LAYOUT_COLUMNS,
        "first_line",
        posexplode(text_lines).alias("offset", "raw_line"),
    )
    return parse_lines(
        lines.withColumn("line_number", expr("first_line + offset")), keys
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of (`file_path`, `body`) into records."""
    block_texts = regexp_extract_all(
        "body", lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{LINES_PER_BLOCK}}}+"), 0
    )
    blocks = _with_first_line(files).select(
        "file_path", "header", posexplode(block_texts).alias("block", "text")
    )
    first_line = col("block").cast("long") * LINES_PER_BLOCK + 1
    return parse_blocks(blocks.withColumn("first_line", first_line), ["file_path"])


def _with_first_line(files: DataFrame) -> DataFrame:
    return files.withColumn("header", substring_index("body", "\n", 1))


def count_files_by_header(files: DataFrame) -> DataFrame:
    """Return each distinct `header` line with its file count in `files`."""
    return _with_first_line(files).groupBy("header").agg(count("*").alias("files"))


def is_header_malformed() -> Column:
    """Return whether a header from `count_files_by_header` cannot be split into column names."""
    return _split_fields(_clean_header_line()).isNull()


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Report each raw column name, its normalized form, and its total and colliding file counts.

    Expects the output of `count_files_by_header`.
    """
    name_variants = (
        _with_header_names(headers)
        .withColumn("clean_names", transform("names", cleaned))
        .select(
            "files", "clean_names", explode(array_distinct("names")).alias("raw_name")
        )
        .withColumn("clean_name", cleaned(col("raw_name")))
    )
    has_collision = expr(
        "size(clean_names) - size(array_remove(clean_names, clean_name)) > 1"
    )
    is_ride_column = col("clean_name").isin(*RIDE_COLUMNS).alias("is_ride_column")
    return name_variants.groupBy("raw_name", "clean_name", is_ride_column).agg(
        F.sum("files").alias("files"),
        F.sum(when(has_collision, col("files")).otherwise(0)).alias("colliding_files"),
    )
