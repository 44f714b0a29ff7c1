"""Write validated rows to separate accepted and quarantined tables in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, isnull, lit, when

log = logging.getLogger(__name__)

# Output is partitioned by this column, so each value is a Parquet table in its own directory.
VERDICT = "verdict"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


@dataclass(frozen=True)
class ValidationResult:
    """The rows that passed validation and the rows that failed it."""

    accepted: DataFrame
    quarantined: DataFrame


def with_verdict(rows: DataFrame, problem: str) -> DataFrame:
    """Mark rows as quarantined if their `problem` column is non-null, and as accepted otherwise."""
    return rows.withColumn(
        VERDICT, when(isnull(problem), ACCEPTED).otherwise(QUARANTINED)
    )


def split_by_verdict(df: DataFrame) -> ValidationResult:
    """Split stored rows by verdict. Partition pruning limits each result to its own files."""
    return ValidationResult(
        accepted=df.filter(col(VERDICT) == ACCEPTED).drop(VERDICT),
        quarantined=df.filter(col(VERDICT) == QUARANTINED).drop(VERDICT),
    )


@contextmanager
def counting(rows: DataFrame, problem: str, what: str) -> Iterator[DataFrame]:
    """Yield an observed DataFrame for the block to write, then log how many rows had a `problem`."""
    observation = Observation()
    yield rows.observe(
        observation, count(problem).alias("bad"), count(lit(1)).alias("seen")
    )
    log.info(
        "%d of %d %s were set aside",
        observation.get["bad"],
        observation.get["seen"],
        what,
    )


def write_with_quarantine(rows: DataFrame, problem: str, path: str) -> ValidationResult:
    """Write `<path>/verdict=accepted` and `<path>/verdict=quarantined` and read both back."""
    with counting(
        with_verdict(rows, problem), problem, f"rows in {path}"
    ) as observed_rows:
        observed_rows.write.partitionBy(VERDICT).parquet(path)
    return split_by_verdict(
        rows.sparkSession.read.schema(observed_rows.schema).parquet(path)
    )
