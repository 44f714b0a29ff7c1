"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Backup directory, next to an output, for previous outputs that could not be overwritten directly.
REPLACED = "_replaced"

_WRITE_BUFFER_BYTES = 1 << 20
# Use Hadoop's own local file system, as Hive's variant will not rename over an existing file.
_RENAMING_ONTO_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def join(folder: str, *names: str) -> str:
    """Append path segments to `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str, settings: Mapping[str, str] | None = None):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in (settings or {}).items():
        hadoop_conf.set(key, value)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def has_matching_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file matches a glob pattern, ignoring directories."""
    dir_pattern, file_pattern = posixpath.split(pattern)
    fs, hadoop_path = _resolve(spark, dir_pattern or ".")
    # Hadoop cannot glob names containing a colon, so filter the directory listing instead.
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(file_pattern)
    return any(
        entry.isFile()
        for folder in fs.globStatus(hadoop_path) or ()
        if folder.isDirectory()
        for entry in fs.listStatus(folder.getPath(), glob_filter)
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string, "{path,path}", to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(f",{listing}".split(f",{fs.makeQualified(hadoop_path)}/")[1:])


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_stream(spark: SparkSession, path: str, pieces: Iterable[bytes]) -> None:
    """Write `pieces` to a new file, buffering about a megabyte at a time."""
    fs, hadoop_path = _resolve(spark, path)
    output = fs.create(hadoop_path, False)
    try:
        buffer = bytearray()
        for chunk in pieces:
            buffer += chunk
            if len(buffer) >= _WRITE_BUFFER_BYTES:
                output.write(buffer)
                buffer.clear()
        output.write(buffer)
    finally:
        output.close()


def delete_path(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a path. Use only on paths the caller named and wrote during this run."""
    fs, hadoop_path = _resolve(spark, own_path)
    fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a file or directory that replaces `path` when the block succeeds.

    If the block fails, `path` is unchanged. A file replaces another file atomically where the file
    system supports it. Any other previous output is moved to `REPLACED` and never deleted.
    """
    fs, target = _resolve(spark, path, _RENAMING_ONTO_FILES)
    parent, name = posixpath.split(str(path).rstrip("/"))
    versioned_name = f"{name}-{uuid.uuid4().hex[:12]}"
    staging_path = posixpath.join(parent, f"_draft-{versioned_name}")
    staging = _resolve(spark, staging_path)[1]
    backup = _resolve(spark, posixpath.join(parent, REPLACED, versioned_name))[1]
    try:
        yield staging_path
        if fs.isFile(staging) and fs.isFile(target) and fs.rename(staging, target):
            return
        target_existed = fs.exists(target)
        if target_existed and not (
            fs.mkdirs(backup.getParent()) and fs.rename(target, backup)
        ):
            raise OSError(f"the earlier {path} cannot be moved aside")
        try:
            if not fs.rename(staging, target):
                raise OSError(f"the new {path} cannot be put in place")
        finally:
            if target_existed and not fs.exists(target):
                fs.rename(backup, target)
    finally:
        delete_path(spark, staging_path)
