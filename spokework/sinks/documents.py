"""Write serialized report entries as part files or as a single document.

Existing output in either layout is replaced only after the new output is fully written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokework.storage import files
from spokework.storage.scratch import checkpoint


@dataclass(frozen=True)
class Framing:
    """A document's header, entry separator and footer. The header may depend on the entry count."""

    opening: Callable[[int], bytes]
    separator: bytes = b""
    closing: bytes = b""


def write_part_files(
    entries: DataFrame, path: str, file_format: str, *partition_cols: str
) -> None:
    """Write part files from the executors to `path`, partitioned by `partition_cols`."""
    with files.replacing(entries.sparkSession, path) as staging_path:
        entries.write.format(file_format).partitionBy(*partition_cols).save(
            staging_path
        )


def write_document(entries: DataFrame, path: str, framing: Framing) -> None:
    """Stream a single sorted string or binary column to the file at `path`.

    Executors serialize and sort the entries. The driver only concatenates them, one partition at
    a time.
    """
    spark = entries.sparkSession
    binary_df = checkpoint(entries.toDF("entry").select(col("entry").cast("binary")))

    def iter_chunks() -> Iterator[bytes]:
        yield framing.opening(binary_df.count())
        for index, row in enumerate(binary_df.toLocalIterator()):
            yield framing.separator + row.entry if index else row.entry
        yield framing.closing

    with files.replacing(spark, path) as staging_path:
        files.write_stream(spark, staging_path, iter_chunks())
