"""Load files that match a glob pattern."""

from __future__ import annotations

import posixpath
import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from spokework.storage import files

_GLOB_CHARS = re.compile(r"[*?\[{]")
# Hadoop's default local file system looks for a checksum file, which fails on names with a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def load_matching(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, pattern: str
) -> DataFrame:
    """Load matching files, where `*` never matches a slash. Batch reads fail if nothing matches.

    The last path segment is applied as a filter on a single directory listing. Passing it as part of
    the path would make Spark list each match separately and also include matching directories.
    """
    reader, (dir_pattern, file_pattern) = reader.options(
        **_NO_CHECKSUM_OPTIONS
    ), posixpath.split(pattern)
    if isinstance(reader, DataFrameReader):
        if not files.has_matching_files(spark, pattern):
            raise FileNotFoundError(f"no file matches {pattern}")
        if not _GLOB_CHARS.search(pattern):
            return reader.load(pattern)
    elif not _GLOB_CHARS.search(dir_pattern) and not files.is_folder(
        spark, dir_pattern or "."
    ):
        # A streaming read fails on a missing directory but waits for a glob to match, so use a glob.
        parent, dir_name = posixpath.split(dir_pattern)
        dir_pattern = posixpath.join(parent, f"{{{dir_name}}}")
    # Recursive lookup disables partition discovery from subdirectory names.
    df = reader.options(pathGlobFilter=file_pattern, recursiveFileLookup=True).load(
        dir_pattern or "."
    )
    depth = urlsplit(files.qualify_path(spark, pattern)).path.count("/")
    depth_regex = f"^[^/]*(//[^/]*)?+(/[^/]++){{{depth}}}$"
    return df.filter(col("_metadata.file_path").rlike(depth_regex))
