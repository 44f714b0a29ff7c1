"""Cross-document substring deduplication using a depth-limited radix sort of suffixes.

Two fixed-length windows are equal if and only if their suffixes tie when sorted to that depth, so
the full suffix array is never needed. The sort runs most significant digit first. Each distributed
pass computes bucket sizes and then shuffles the buckets. A bucket that fits in one task is sorted
there; an oversized one is split across several tasks, which partition it by the next digit.
The sort compares raw bytes rather than hashes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from spokework.llm import radix
from spokework.llm.frames import (
    nest_rows,
    eager_shuffle_cleanup,
    let,
    map_batches,
    settle,
    get_shuffle_partitions,
    unnest_rows,
)
from spokework.operators.lookup import Lookup
from spokework.session import use_default_settings, scan_wide_rows
from spokework.storage import files
from spokework.storage.scratch import new_scratch_path

WINDOW_BYTES = 50
# Target number of suffixes per bucket, and the maximum that one task sorts at once.
BUCKET_SUFFIXES = 1 << 19
MAX_BUCKET_SUFFIXES = 3 << 19
MAX_FAN = 2048

# Tasks sort their buckets sequentially, so past the task limit each one just gets more buckets.
_BUCKETS_PER_TASK, _MAX_TASKS = 32, 200_000
_BUCKETS_PER_LANE = 12
_ANCHOR_BYTES = 10
_PIECE_BYTES = 1 << 17
_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Avoids a per-task sort to separate spans from blocks before the partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


def find_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Mark the bytes covered by a `window` that also occurs in a document with a smaller `doc_id`.

    Adds `n_bytes` (UTF-8 text length), `spans` (maximal marked ranges, with a zero-based `start`
    and an exclusive `end`), `n_removed` (their total bytes) and `kept` (the remaining bytes,
    concatenated). Windows never cross documents, may overlap, and are matched on the original input.

    Null, empty and short texts have no windows. Long texts are processed in full, in chunks. Rows
    with the same `doc_id` are not deduplicated against each other, and rows with a null `doc_id`
    are excluded from matching. Empty input returns no rows. Other columns pass through unless an
    added column has the same name.
    """
    rows = _with_spans(docs, window)
    new_columns = {
        "n_bytes": length("data").cast("long"),
        "n_removed": expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
        ),
        "kept": _text_outside_spans(whole_characters=False).cast("binary"),
    }
    return unnest_rows(rows.withColumns(new_columns), "spans", *new_columns)


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans identified by `find_repeats` from each document's `text`.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. Documents whose
    text is fully removed are dropped. All others are kept, including null and empty ones.
    """
    has_no_spans = F.size("spans") == 0
    text = when(has_no_spans, col("row.text")).otherwise(
        _text_outside_spans(whole_characters=True)
    )
    remaining = F.filter(array(text), lambda x: has_no_spans | (x != ""))
    rows = _with_spans(docs, window).select("row", explode(remaining).alias("text"))
    return unnest_rows(
        rows.select(col("row").withField("text", col("text")).alias("row"))
    )


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    total_bytes, has_duplicate_ids = docs.agg(
        F.sum(octet_length("text")), count("doc_id") > count_distinct("doc_id")
    ).first()
    # A hash distinguishes different texts with the same id. Skip that overhead if ids are unique.
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    rows = nest_rows(docs, doc_id=col("doc_id").cast("long"), variant=variant)
    data = coalesce("row.text", lit("")).cast("binary").alias("data")

    starts = sequence(lit(0), length("data").cast("long") - window, lit(_PIECE_BYTES))
    chunk = substring("data", col("start").cast("int") + 1, _PIECE_BYTES + window - 1)
    chunks = (
        rows.select("doc_id", "variant", data)
        .filter(col("doc_id").isNotNull() & (length("data") >= window))
        .withColumn("start", explode(starts))
        .select(*radix.LOCATION_COLUMNS, chunk.alias("data"))
    )
    if has_duplicate_ids:
        chunks = settle(chunks.dropDuplicates(list(radix.LOCATION_COLUMNS)), "pieces")
    spans = _merge_spans(_find_repeated_spans(chunks, window, total_bytes or 0))
    empty_spans = array().cast(spans.schema["spans"].dataType)
    joined = rows.join(spans, ["doc_id", "variant"], "left")
    return joined.select("row", data, coalesce("spans", empty_spans).alias("spans"))


def _find_repeated_spans(chunks: DataFrame, window: int, size: int) -> DataFrame:
    """Find repeated, possibly overlapping spans in `chunks`, which total `size` bytes."""
    spark = chunks.sparkSession
    fanout = min(
        MAX_FAN,
        max(4 * get_shuffle_partitions(spark), math.ceil(size / BUCKET_SUFFIXES)),
    )
    # A multi-pass sort both stores and shuffles suffixes between passes, so process half at a time.
    num_waves = 2 if size > fanout * MAX_BUCKET_SUFFIXES else 1
    span_dfs = []
    with eager_shuffle_cleanup(spark), use_default_settings(spark, _SETTINGS):
        for wave in range(num_waves):
            radix_pass = radix.RadixPass(
                window, min(_ANCHOR_BYTES, window), fanout, wave, num_waves
            )
            span_dfs += _run_radix_passes(chunks, radix_pass, size // num_waves)
    return reduce(DataFrame.union, span_dfs)


def _run_radix_passes(
    chunks: DataFrame, radix_pass: radix.RadixPass, size: int
) -> Iterator[DataFrame]:
    """Yield the spans found by each radix pass until all buckets are sorted."""
    spark = chunks.sparkSession
    avg_bucket_size = size * radix_pass.waves / radix_pass.fan
    prev_folder = None
    counts = map_batches(chunks, radix.COUNTS_SCHEMA, radix.count_suffixes, radix_pass)
    blocks = map_batches(chunks, radix.BLOCKS_SCHEMA, radix.deal_suffixes, radix_pass)
    while True:
        bucket_sizes = counts.groupBy("bucket").agg(F.sum("suffixes").alias("size"))
        oversized = Lookup.of(bucket_sizes.filter(col("size") > MAX_BUCKET_SUFFIXES))
        remaining, max_bucket_size = oversized.rows.agg(
            F.sum("size"), F.max("size")
        ).first()
        # Buckets that even a full-window anchor cannot split repeat one sequence; sort them once.
        is_last = not remaining or (
            prev_folder and radix_pass.anchor == radix_pass.window and remaining == size
        )
        if is_last:
            blocks = blocks.withColumn("size", lit(None).cast("long"))
        else:
            # Once the average bucket is small, skew comes from a frequent anchor, so lengthen it.
            anchor = (
                radix_pass.anchor
                if avg_bucket_size > BUCKET_SUFFIXES
                else 3 * radix_pass.anchor
            )
            fanout = min(MAX_FAN, math.ceil(max_bucket_size / BUCKET_SUFFIXES))
            radix_pass = radix.RadixPass(
                radix_pass.window, min(anchor, radix_pass.window), fanout
            )
            blocks = oversized.attach_to(blocks, ["bucket"])

        folder = new_scratch_path(spark, "suffixes")
        spans, blocks = _one_pass(blocks, size, radix_pass, folder)
        if prev_folder:
            files.delete_path(spark, files.join(prev_folder, "kind=block"))
        yield spans
        if is_last:
            return
        counts = blocks
        size = remaining
        avg_bucket_size = avg_bucket_size / radix_pass.fan
        prev_folder = folder


def _one_pass(
    blocks: DataFrame, suffixes: int, next_digit: radix.RadixPass, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Sort each bucket, or salt it and split it by `next_digit` if oversized (non-null `size`).

    Writes the spans found and the blocks for the next pass to `folder`, and returns both.
    """
    spark = blocks.sparkSession
    num_salts = ceil(col("size") / (BUCKET_SUFFIXES * _BUCKETS_PER_LANE))
    salt = pmod(xxhash64("places"), num_salts)
    salted = blocks.withColumns(
        {"lane": xxhash64("bucket", salt), "overfull": salt.isNotNull()}
    )
    target_partitions = suffixes // (BUCKET_SUFFIXES * _BUCKETS_PER_TASK)
    num_partitions = max(
        get_shuffle_partitions(spark), min(target_partitions, _MAX_TASKS)
    )
    partitioned = salted.repartition(num_partitions, "lane").sortWithinPartitions(
        "lane"
    )
    rows = map_batches(
        partitioned, radix.SPANS_AND_BLOCKS_SCHEMA, radix.sort_buckets, next_digit
    )
    rows = rows.withColumn("kind", expr("if(bucket IS NULL, 'span', 'block')"))
    rows.write.partitionBy("kind").parquet(folder)

    def read_output(session: SparkSession) -> DataFrame:
        return session.read.schema(rows.schema).parquet(folder)

    spans = (
        read_output(spark)
        .filter("kind = 'span'")
        .select(*radix.LOCATION_COLUMNS, "end")
    )
    return spans, scan_wide_rows(spark, read_output).filter("kind = 'block'").select(
        radix.BLOCKS_SCHEMA.names
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` within each document.

    Starts and ends are sorted independently, then paired up at the gaps between spans.
    """
    return (
        spans.groupBy("doc_id", "variant")
        .agg(
            *[
                sort_array(collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            ]
        )
        .selectExpr(
            "doc_id",
            "variant",
            """zip_with(filter(starts, (start, n) -> coalesce(get(ends, n - 1) < start, true)),
                        filter(ends, (end, n) -> coalesce(end < get(starts, n + 1), true)),
                        (start, end) -> struct(int(start) AS start, int(end) AS end)) AS spans""",
        )
    )


def _text_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes of `data` not covered by `spans` into a string."""

    def concat_gaps(data: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            candidates = sequence(offset, offset + 3 * step)
            char_boundaries = F.filter(
                candidates,
                lambda n: ~substring(data, n + 1, 1).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(char_boundaries, 0), offset)

        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(start, 1)
            end = align_offset(end, -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", length(data))
        return array_join(zip_with(starts, ends, extract_gap), "")

    return let(col("data"), concat_gaps)
