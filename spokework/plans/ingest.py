"""Ingest trip files and archives into stored rides tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by
from pyspark.sql.types import StructType

from spokework.operators.lookup import Lookup
from spokework.schemas import INT, LONG, RIDE_COLUMNS, TEXT, TIMESTAMP_NTZ, record
from spokework.sources import archives
from spokework.sources.monthly import PARTITION_SCHEMA, with_partition_columns
from spokework.sources.trip_csv import RECORD_SCHEMA
from spokework.sources.trip_folder import DEFAULT_PATTERN, scan_folder
from spokework.storage.quarantine import (
    VERDICT,
    ValidationResult,
    split_by_verdict,
    counting,
    write_with_quarantine,
    with_verdict,
)
from spokework.storage.store import COMMIT, Change, Store

_LEDGER_SCHEMA = record(
    file_name=TEXT,
    landed_at=TIMESTAMP_NTZ,
    delivery_id=LONG,
    replaces=LONG,
    load_run=INT,
)
_PARTITION_SCHEMA = record(record(**{VERDICT: TEXT}), PARTITION_SCHEMA)


def write_records(
    change: Change, records: DataFrame, file_name_column: str = "file_name"
) -> None:
    """Write trip records to a change, partitioned by validation verdict, feed and file month."""
    with counting(records, "reason", "records") as observed:
        partitioned = with_partition_columns(
            with_verdict(observed, "reason"), file_name_column
        )
        change.write("records", partitioned, _PARTITION_SCHEMA.names)


def read_stored_records(store: Store, source_schema: StructType) -> DataFrame:
    """Read committed `write_records` output; `source_schema` defines the source file columns."""
    return store.read(
        "records", record(source_schema, RECORD_SCHEMA, _PARTITION_SCHEMA)
    ).drop(COMMIT)


def load_trip_folder(
    spark: SparkSession, root: str, table_path: str, pattern: str = DEFAULT_PATTERN
) -> ValidationResult:
    """Load the matching CSV files under `root` into a new table, quarantining invalid records."""
    result = write_with_quarantine(
        scan_folder(spark, root, pattern), "reason", table_path
    )
    return ValidationResult(
        accepted=result.accepted.select("file_path", *RIDE_COLUMNS),
        quarantined=result.quarantined.drop(*RIDE_COLUMNS),
    )


class RideWarehouse:
    """Rides partitioned by feed and file month, with a ledger of their source archives.

    Each run writes its records and ledger entries in one commit, so archives load atomically.
    Replacing an archive rewrites no other rides: the ledger just marks the older delivery as
    replaced. Loads are planned from file names and delivery IDs, and an archive is only extracted
    if it is a candidate for loading.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root)

    def load(self, deliveries: DataFrame, run: int | None = None) -> None:
        """Load the earliest intact delivery of each file name that is not loaded yet."""
        change = self.draft_load(deliveries, run)
        if change:
            change.commit()

    def draft_load(
        self, deliveries: DataFrame, run: int | None = None
    ) -> Change | None:
        """Stage a `load` without committing it. Return None if there is nothing new to load."""
        new_deliveries = deliveries.join(
            self._ledger().select("file_name"), "file_name", "anti"
        )
        candidates = new_deliveries.select(
            "delivery_id", lit(None).cast(LONG).alias("replaces")
        )
        return self._draft("load", deliveries, candidates, run, newest=False)

    def replace_republished(
        self, deliveries: DataFrame, run: int | None = None
    ) -> None:
        """Replace each loaded archive with its latest intact delivery, if that one is newer."""
        loaded = self.loaded_archives().select(
            "file_name",
            archives.arrival_order().alias("stored"),
            col("delivery_id").alias("replaces"),
        )
        newer_deliveries = Lookup.of(loaded).attach_to(
            deliveries.drop("content"),
            ["file_name"],
            "inner",
            archives.arrival_order() > col("stored"),
        )
        candidates = newer_deliveries.select("delivery_id", "replaces")
        change = self._draft("replace", deliveries, candidates, run, newest=True)
        if change:
            change.commit()

    def loaded_archives(self) -> DataFrame:
        """Return one row per loaded `file_name`, with its current delivery and `load_run`."""
        return with_partition_columns(
            self._without_replaced(self._ledger()), "file_name"
        ).drop("replaces")

    def rides(self) -> DataFrame:
        """Return the loaded archives' valid records. Feed and month filters prune partitions."""
        return self._without_replaced(self._all_rides())

    def bad_records(self) -> DataFrame:
        """Return the loaded archives' quarantined records, with their line and rejection reason."""
        quarantined = self._records().quarantined.drop(*RIDE_COLUMNS)
        return self._without_replaced(quarantined)

    def damaged_deliveries(self) -> DataFrame:
        """Return the deliveries that failed the integrity check."""
        checked = self._store.read("checked", archives.CHECKED_DELIVERY_SCHEMA).drop(
            COMMIT
        )
        return checked.filter("damage IS NOT NULL")

    def inventory(self) -> DataFrame:
        """Return `loaded_archives` with each archive's stored ride count in `rides`."""
        counts = self._all_rides().groupBy("delivery_id").agg(count("*").alias("rides"))
        return (
            self.loaded_archives()
            .join(counts, "delivery_id", "left")
            .fillna(0, "rides")
        )

    def revisions(self) -> DataFrame:
        """Count the rides `added` and `removed` in each replaced archive since its first load."""
        signed_deliveries = (
            self._ledger()
            .groupBy("file_name")
            .agg(
                min_by("delivery_id", archives.arrival_order()).alias("first"),
                max_by("delivery_id", archives.arrival_order()).alias("newest"),
            )
            .filter("first != newest")
            .selectExpr("stack(2, first, -1, newest, 1) AS (delivery_id, sign)")
        )
        net_changes = (
            Lookup.of(signed_deliveries)
            .attach_to(self._all_rides(), ["delivery_id"], "inner")
            .groupBy("file_name", *RIDE_COLUMNS)
            .agg(F.sum("sign").alias("surplus"))
        )
        return net_changes.groupBy("file_name").agg(
            expr("sum(greatest(surplus, 0)) AS added"),
            expr("sum(greatest(-surplus, 0)) AS removed"),
        )

    def _draft(
        self,
        label: str,
        deliveries: DataFrame,
        candidates: DataFrame,
        run: int | None,
        newest: bool,
    ) -> Change | None:
        pending = Lookup.of(
            candidates.join(self.damaged_deliveries(), "delivery_id", "anti")
        )
        if not pending.row_count:
            return None
        # Unlike a join, an ID range filter is pushed down, so the scan can skip older deliveries.
        id_range = pending.rows.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        in_range = deliveries.filter(col("delivery_id").between(*id_range))

        change = self._store.begin(label)
        check_results = archives.check_deliveries(
            pending.attach_to(in_range, ["delivery_id"], "semi")
        )
        with counting(check_results, "damage", "deliveries") as observed:
            checked = change.write(
                "checked", observed.select(*archives.CHECKED_DELIVERY_SCHEMA.names)
            )
        ledger_entries = (
            archives.deduplicate_by_file_name(checked, newest)
            .join(pending.rows, "delivery_id")
            .withColumn("load_run", lit(run or change.pending.number))
        )
        saved_entries = change.write(
            "ledger", ledger_entries.select(*_LEDGER_SCHEMA.names)
        )
        deliveries_to_load = in_range.join(saved_entries, "delivery_id", "semi")
        write_records(
            change, archives.read_records(deliveries_to_load, known_intact=True)
        )
        return change

    def _ledger(self) -> DataFrame:
        return self._store.read("ledger", _LEDGER_SCHEMA).drop(COMMIT)

    def _records(self) -> ValidationResult:
        return split_by_verdict(
            read_stored_records(self._store, archives.MEMBER_SCHEMA)
        )

    def _all_rides(self) -> DataFrame:
        return self._records().accepted.drop("line_number", "reason", "raw_line")

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        if not self._store.find("replace"):
            return df
        replaced_ids = (
            self._ledger().select(col("replaces").alias("delivery_id")).dropna()
        )
        return Lookup.of(replaced_ids).attach_to(df, ["delivery_id"], "anti")
