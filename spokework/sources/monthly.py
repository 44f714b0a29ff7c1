"""Partition and filter trips by feed and file month.

Date ranges filter on the month in the file name, not on ride timestamps.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, lit

from spokework.functions.naming import FEED_PREFIXES, feed_from_path, file_month
from spokework.schemas import TABLE_SCHEMAS, TEXT, record
from spokework.storage.scratch import new_scratch_path

PARTITION_SCHEMA = record(feed=TEXT, file_month=TEXT)


def _to_file_month(date_str: str) -> str:
    try:
        parsed = date.fromisoformat(
            f"{date_str}-01" if len(date_str) == len("YYYY-MM") else date_str
        )
    except ValueError:
        raise ValueError(f"expected YYYY-MM or YYYY-MM-DD, not {date_str!r}") from None
    return f"{parsed.year:04d}{parsed.month:02d}"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of file months for one feed. A date selects its entire month."""

    start: str = "2022-01-01"
    end: str = "2022-02-01"
    feed: str = "main"

    def __post_init__(self) -> None:
        if self.feed not in FEED_PREFIXES:
            raise ValueError(
                f"feed is one of {sorted(FEED_PREFIXES)}, not {self.feed!r}"
            )
        if self.first > self.last:
            raise ValueError(
                f"the range ends ({self.end}) before it starts ({self.start})"
            )

    @property
    def first(self) -> str:
        return _to_file_month(self.start)

    @property
    def last(self) -> str:
        return _to_file_month(self.end)

    def selects_partition(self) -> Column:
        """Return a predicate on `feed` and `file_month` that enables partition pruning."""
        return (col("feed") == self.feed) & col("file_month").between(
            self.first, self.last
        )

    def selects_name(self, column: str) -> Column:
        """Return a file name predicate, using a string range to allow Parquet predicate pushdown."""
        prefix = FEED_PREFIXES[self.feed]
        file_name = col(column)
        upper_bound = f"{int(self.last) + 1:06d}"
        in_range = (file_name >= prefix + self.first) & (
            file_name < prefix + upper_bound
        )
        return in_range & file_month(file_name).isNotNull()


def with_partition_columns(df: DataFrame, path_column: str) -> DataFrame:
    """Add `feed` and `file_month`, derived from a column of trip file names or paths."""
    return df.withColumns(
        {"feed": feed_from_path(path_column), "file_month": file_month(path_column)}
    )


def write_by_month(rides: DataFrame, path: str) -> None:
    """Write rides to a new table partitioned by feed and file month."""
    with_partition_columns(rides, "source_file").write.partitionBy(
        *PARTITION_SCHEMA.names
    ).parquet(path)


def read_months(spark: SparkSession, path: str, months: MonthRange) -> DataFrame:
    """Read a month range from a table written by `write_by_month`, pruning other partitions."""
    stored_rides = spark.read.schema(
        record(TABLE_SCHEMAS["rides"], PARTITION_SCHEMA)
    ).parquet(path)
    return stored_rides.filter(months.selects_partition())


def split_by_month(rides: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per file month, covering both feeds, in chronological order.

    Rides are written to partitioned storage in one scan, so each month reads only its own files.
    """
    spark = rides.sparkSession
    observation = Observation()
    scratch_path = new_scratch_path(spark, "rides-by-month")
    distinct_months = concat_ws(
        " ", collect_set(coalesce(file_month("source_file"), lit("none")))
    )
    write_by_month(
        rides.observe(observation, distinct_months.alias("months")), scratch_path
    )
    months = observation.get["months"].split()
    if "none" in months:
        raise ValueError("every source_file must start with its file month")
    stored_rides = spark.read.schema(record(rides.schema, PARTITION_SCHEMA)).parquet(
        scratch_path
    )
    return {
        month: stored_rides.filter(col("file_month") == month).select(rides.columns)
        for month in sorted(months)
    }
