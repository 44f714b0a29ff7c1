"""Trip CSV files in a landing folder, read by pattern as a batch or as a stream.

Files are read in splits like any text, so no task or row ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokework.functions.values import compute_once
from spokework.sources.patterns import load_matching
from spokework.sources.trip_csv import (
    LAYOUT_COLUMNS,
    LINES_PER_BLOCK,
    parse_lines,
    with_layout,
)
from spokework.storage import files

DEFAULT_PATTERN = "csv/*.csv"

_SPLIT_KEY_COLUMNS = ["uri", "file_size", "split_start"]


def _read_text_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    root: str,
    pattern: str,
) -> DataFrame:
    text_reader = reader.format("text").schema("value string").option("lineSep", "\n")
    return load_matching(spark, text_reader, files.join(root, pattern)).select(
        substring_index("_metadata.file_path", "/", -len(pattern.split("/"))).alias(
            "uri"
        ),
        col("_metadata.file_block_start").alias("split_start"),
        "_metadata.file_size",
        "value",
    )


def parse_text_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse lines that come directly from a scan or a `stream_folder` micro-batch into records.

    Lines within a split get consecutive IDs and are shuffled in blocks to balance the parsing load.
    Each block is then joined to its file's header and to the offset that converts those IDs into
    line numbers.
    """
    indexed_lines = raw_lines.withColumn("position", monotonically_increasing_id())
    blocks = indexed_lines.withColumn("block", _block_index("position")).repartition(
        *_SPLIT_KEY_COLUMNS, "block"
    )
    in_split_range = col("position").between(col("first"), col("last"))
    file_changed_error = raise_error(
        concat("uri", lit(" changed while it was being read"))
    )
    lines = blocks.join(
        _compute_block_offsets(blocks).hint("shuffle_hash"),
        [*_SPLIT_KEY_COLUMNS, "block"],
        "left",
    )
    has_crlf = col("value").endswith("\r") & expr("NOT position <=> unterminated")
    without_last_char = expr("left(value, length(value) - 1)")
    stripped_line = when(has_crlf, without_last_char).otherwise(col("value"))
    numbered_lines = lines.select(
        "file_path",
        *LAYOUT_COLUMNS,
        when(in_split_range, expr("position + offset"))
        .otherwise(file_changed_error)
        .alias("line_number"),
        # Block predicate pushdown so both sides of the join share one scan and one shuffle.
        compute_once(stripped_line).alias("raw_line"),
    )
    return parse_lines(numbered_lines, ["file_path"])


def _block_index(position_column: str) -> Column:
    return expr(f"{position_column} div {LINES_PER_BLOCK}")


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's line number offset and header layout from per-split aggregates."""
    split_stats = blocks.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        count("*").alias("lines"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        min_by("value", "position").alias("opening"),
        F.sum(octet_length("value") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("uri").orderBy("split_start")
    # A missing final line feed overcounts by one byte; a byte-order mark undercounts by three.
    lacks_line_feed = (F.sum("bytes").over(file_window) - col("file_size")).isin(1, -2)
    is_last_split = lead("split_start").over(file_window).isNull()
    split_offsets = split_stats.withColumns(
        {
            # A plus sign is literal in a file URI, but `url_decode` would turn it into a space.
            "file_path": expr("url_decode(replace(uri, '+', '%2B'))"),
            "offset": F.sum("lines").over(file_window) - col("last"),
            "header": first("opening").over(file_window),
            "unterminated": when(is_last_split & lacks_line_feed, col("last")),
        }
    )
    block_indices = explode(sequence(_block_index("first"), _block_index("last")))
    return with_layout(split_offsets).withColumn("block", block_indices)


def scan_folder(
    spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Read records from files under `root` matching `pattern`, with `file_path` relative to `root`."""
    return parse_text_lines(_read_text_lines(spark, spark.read, root, pattern))


def stream_folder(
    spark: SparkSession,
    root: str,
    pattern: str = DEFAULT_PATTERN,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from matching files as they arrive, for parsing with `parse_text_lines`."""
    # By default Spark skips files a week older than the latest, and moving a file keeps its mtime.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _read_text_lines(spark, reader, root, pattern)
