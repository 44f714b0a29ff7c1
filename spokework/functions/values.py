"""Small general-purpose expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    explode,
    lit,
    rint,
    to_json,
    try_element_at,
)


def compute_once(value: Column) -> Column:
    """Wrap `value` in a generator so that downstream filters reuse its result.

    Catalyst inlines a column's definition into every filter it pushes down, which re-evaluates
    expensive parsing. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def round_to_one_decimal(value: Column) -> Column:
    """Round to one decimal place using half-to-even rounding, so 0.25 gives 0.2."""
    return rint(value * 10) / 10


def code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, falling back to the code as a string."""
    lookup = create_map(*[lit(item) for pair in labels.items() for item in pair])
    return coalesce(try_element_at(lookup, code), code.cast("string"))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize `value` to compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
