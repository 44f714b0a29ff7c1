"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokework.storage import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokework-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage and preserving partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to Parquet for reuse, with column pruning and accurate size statistics."""
    return save_table(rows, new_scratch_path(rows.sparkSession, prefix))


def save_and_measure(
    rows: DataFrame, path: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `save_table` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    return save_table(observed_df, path), observation.get
