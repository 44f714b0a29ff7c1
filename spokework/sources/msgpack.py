"""Deserialize MessagePack payloads into typed columns."""

from __future__ import annotations

import io
import json
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, from_json
from pyspark.sql.types import DataType

from spokework.functions.msgpack import ARRAY, FALSE, MAP, NIL, STRING, TRUE, UNSIGNED

# Pickle the decoder by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONSTANTS = {NIL: None, FALSE: False, TRUE: True}
# Maps each format byte to its type, inline value or length, and number of size bytes that follow.
_HEADERS = {
    format_byte + number: (value_type, number, width)
    for value_type, formats in (
        (int, UNSIGNED),
        (str, STRING),
        (list, ARRAY),
        (dict, MAP),
    )
    for limit, format_byte, width in formats
    for number in range(1 if width else limit)
}


def _decode(stream: io.BytesIO) -> Any:
    (format_byte,) = stream.read(1)
    if format_byte in _CONSTANTS:
        return _CONSTANTS[format_byte]
    value_type, number, width = _HEADERS[format_byte]
    number += int.from_bytes(stream.read(width), "big")
    if value_type is str:
        return stream.read(number).decode()
    if value_type is list:
        return [_decode(stream) for _ in range(number)]
    if value_type is dict:
        return {_decode(stream): _decode(stream) for _ in range(number)}
    return number


def _decode_to_json(payloads: pa.Array) -> pa.Array:
    json_strings = [
        json.dumps(_decode(io.BytesIO(payload))) for payload in payloads.to_pylist()
    ]
    return pa.array(json_strings, pa.string())


def from_msgpack(payload: Column | str, data_type: DataType) -> Column:
    """Decode a payload containing an array, map or struct. The inverse of `to_msgpack`."""
    return from_json(
        arrow_udf(_decode_to_json, "string")(payload), data_type, {"mode": "FAILFAST"}
    )
