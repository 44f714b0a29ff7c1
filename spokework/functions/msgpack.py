"""MessagePack encoding as a column expression, the binary counterpart of `to_json`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    lpad,
    octet_length,
    raise_error,
    size,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

# The size classes of the MessagePack format, shortest first: (exclusive limit, marker byte, bytes
# that follow). When no bytes follow, the number is added to the marker byte.
SizeClasses = Sequence[tuple[int, int, int]]
UNSIGNED = (
    (2**7, 0x00, 0),
    (2**8, 0xCC, 1),
    (2**16, 0xCD, 2),
    (2**32, 0xCE, 4),
    (2**63, 0xCF, 8),
)
STRING = ((2**5, 0xA0, 0), (2**8, 0xD9, 1), (2**16, 0xDA, 2), (2**32, 0xDB, 4))
ARRAY = ((2**4, 0x90, 0), (2**16, 0xDC, 2), (2**32, 0xDD, 4))
MAP = ((2**4, 0x80, 0), (2**16, 0xDE, 2), (2**32, 0xDF, 4))
NIL, FALSE, TRUE = 0xC0, 0xC2, 0xC3


def header_bytes(number: int, size_classes: SizeClasses) -> bytes:
    """Return the shortest header that encodes `number` in the given format family."""
    marker, width = next(
        (marker, width) for limit, marker, width in size_classes if number < limit
    )
    return (
        bytes([marker]) + number.to_bytes(width, "big")
        if width
        else bytes([marker + number])
    )


def _encode_header(number: Column, size_classes: SizeClasses) -> Column:
    header_hex = when(number < 0, raise_error(lit("negative numbers are not packed")))
    for limit, marker, width in size_classes:
        if width:
            encoded = concat(lit(f"{marker:02x}"), lpad(F.hex(number), 2 * width, "0"))
        else:
            encoded = lpad(F.hex(number + marker), 2, "0")
        header_hex = header_hex.when(number <= limit - 1, encoded)
    return unhex(header_hex)


def _encode_key(name: str) -> Column:
    name_bytes = name.encode()
    return lit(header_bytes(len(name_bytes), STRING) + name_bytes)


def _encode_non_null(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return when(value, lit(bytes([TRUE]))).otherwise(lit(bytes([FALSE])))
    if isinstance(data_type, IntegralType):
        return _encode_header(value.cast("long"), UNSIGNED)
    if isinstance(data_type, StringType):
        return concat(_encode_header(octet_length(value), STRING), value.cast("binary"))
    if isinstance(data_type, ArrayType):
        return aggregate(
            value,
            _encode_header(size(value), ARRAY),
            lambda acc, item: concat(acc, to_msgpack(item, data_type.elementType)),
        )
    if isinstance(data_type, StructType):
        encoded_fields = [
            part
            for field in data_type.fields
            for part in (
                _encode_key(field.name),
                to_msgpack(value[field.name], field.dataType),
            )
        ]
        return concat(lit(header_bytes(len(data_type), MAP)), *encoded_fields)
    raise TypeError(f"cannot pack a column of type {data_type.simpleString()}")


def to_msgpack(value: Column, data_type: DataType) -> Column:
    """Encode a string, non-negative integer, boolean, array or struct in its shortest form."""
    return when(value.isNull(), lit(bytes([NIL]))).otherwise(
        _encode_non_null(value, data_type)
    )
