"""Slow, simple Python reference implementations for checking Spark logic that SQL cannot express."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from spokework.schemas import RIDE_COLUMNS


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input Parquet table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def _split_fields(line: str) -> list[str]:
    if not re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)*', f"{line},"):
        raise ValueError("broken quoting")
    return next(csv.reader([line]))


def _cast_field(name: str, text: str | None):
    if not text:
        return None
    if name.endswith("_at"):
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text):
            raise ValueError("not a time")
        return datetime.fromisoformat(text)
    if name.endswith(("_lat", "_lng")):
        if not re.fullmatch(r"-?\d+(\.\d+)?", text):
            raise ValueError("not a coordinate")
        return float(text)
    return text


def parse_trips(text: str) -> list[tuple | None]:
    """Parse a trip CSV into tuples of ride columns, with None for each malformed record."""
    header, *lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
    columns = [re.sub(r"[ ./_-]+", "_", name.lower()) for name in _split_fields(header)]

    def parse_line(line: str) -> tuple | None:
        try:
            fields = dict(zip(columns, _split_fields(line), strict=True))
            values = tuple(_cast_field(name, fields.get(name)) for name in RIDE_COLUMNS)
        except ValueError:
            return None
        return values if len(fields) == len(columns) else None

    return [parse_line(line) for line in lines if line]


@dataclass
class Delivery:
    """A delivered archive with the records of each trip CSV; `members` is None if it is corrupt."""

    delivery_id: int
    file_name: str
    landed_at: datetime
    content: bytes
    right_size: bool
    members: dict[str, list[tuple | None]] | None

    @property
    def rides(self) -> list[tuple]:
        return [
            record for records in self.members.values() for record in records if record
        ]


def _parse_members(content: bytes) -> dict[str, list[tuple | None]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            extracted = {name: archive.read(name) for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return None
    trip_files = [
        name for name in extracted if name.endswith(".csv") and "/" not in name
    ]
    return {name: parse_trips(extracted[name].decode()) for name in trip_files}


def deliveries(data_dir: str) -> list[Delivery]:
    """Return all deliveries, ordered from oldest to newest."""
    parsed = []
    for row in read_rows(data_dir, "ride_archives"):
        has_valid_size = row.pop("declared_bytes") in (None, 0, len(row["content"]))
        members = _parse_members(row["content"]) if has_valid_size else None
        parsed.append(Delivery(**row, right_size=has_valid_size, members=members))
    return sorted(
        parsed, key=lambda delivery: (delivery.landed_at, delivery.delivery_id)
    )


def group_intact_deliveries(data_dir: str) -> dict[str, list[Delivery]]:
    """Group intact deliveries by file name, ordered from oldest to newest."""
    by_file_name = {}
    for delivery in deliveries(data_dir):
        if delivery.members is not None:
            by_file_name.setdefault(delivery.file_name, []).append(delivery)
    return by_file_name


def pack(value) -> bytes:
    """Encode as MessagePack. Supports only the counts, strings, lists and small maps in reports."""
    if isinstance(value, int):
        if value < 128:
            return bytes([value])
        return b"\xcc" + bytes([value]) if value < 256 else b"\xcd" + value.to_bytes(2)
    if isinstance(value, str):
        encoded = value.encode()
        if len(encoded) < 32:
            return bytes([0xA0 + len(encoded)]) + encoded
        if len(encoded) < 256:
            return b"\xd9" + bytes([len(encoded)]) + encoded
        return b"\xda" + len(encoded).to_bytes(2) + encoded
    if isinstance(value, list):
        header = (
            bytes([0x90 + len(value)])
            if len(value) < 16
            else b"\xdc" + len(value).to_bytes(2)
        )
        return header + b"".join(map(pack, value))
    return bytes([0x80 + len(value)]) + b"".join(
        pack(k) + pack(v) for k, v in value.items()
    )
