"""Replay a stored table as a stream to backfill a live table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from spokework.sources.tables import configure_table_scan, read_table, table_path
from spokework.storage import files
from spokework.storage.scratch import new_scratch_path

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Stream a table's `columns` (all by default) in at least `MIN_BATCHES` micro-batches.

    The file source cannot split a file across batches. A table with enough files is read in place;
    one with too few is first copied to a scratch directory as smaller files.
    """
    df, path = read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    selected_cols = columns or df.columns
    file_count = len(df.inputFiles())
    if file_count < MIN_BATCHES or not files.is_folder(spark, path):
        df, path = df.select(*selected_cols), new_scratch_path(
            spark, f"{table_name}-replay"
        )
        rows_per_file = max(1, math.ceil(df.count() / (2 * MIN_BATCHES)))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        file_count = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    target_files = math.ceil(file_count / MIN_BATCHES)
    max_files = (file_count - 1) // (MIN_BATCHES - 1)
    files_per_batch = max(1, min(target_files, max_files, MAX_FILES_PER_BATCH))

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(df.schema).parquet(path)

    return configure_table_scan(spark, table_name, read_stream).select(*selected_cols)
