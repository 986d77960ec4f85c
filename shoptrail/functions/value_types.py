"""Column type inference from string values.

The types form a lattice: ``void`` widens to any type, ``bigint`` to ``double``, ``date`` to
``timestamp``, and every type to ``string``. Each value maps to a bitmask of its compatible types.
A column's compatible types are the bitwise AND of those masks, which can be aggregated across
partitions in any order.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

from shoptrail.functions.text import DECIMAL_PATTERN

# Maps each type to its direct promotions. Order matters: inference picks the first compatible type.
_TYPE_PROMOTIONS = {
    "void": ["bigint", "boolean", "date"],
    "bigint": ["double"],
    "double": ["string"],
    "boolean": ["string"],
    "date": ["timestamp"],
    "timestamp": ["string"],
    "string": [],
}
TYPES = tuple(_TYPE_PROMOTIONS)

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "date": _DAY,
    "timestamp": rf"{_DAY} \d\d:\d\d:\d\d",
    "bigint": r"[+-]?\d++",
    "double": DECIMAL_PATTERN,
}


def type_bits(kind: str) -> int:
    """Return a bitmask of the given type and every type it can widen to."""
    wider_masks = map(type_bits, _TYPE_PROMOTIONS[kind])
    return reduce(int.__or__, wider_masks, 1 << TYPES.index(kind))


def narrowest_type(masks: Iterable[int]) -> str:
    """Return the narrowest type present in all the given bitmasks."""
    common_mask = reduce(and_, masks, type_bits("void"))
    return next(kind for index, kind in enumerate(TYPES) if common_mask >> index & 1)


def common_type(kinds: Iterable[str]) -> str:
    """Return the narrowest common type. If types differ, any outside the lattice act as string."""
    kinds = set(kinds)
    if len(kinds) == 1:
        return kinds.pop()
    return narrowest_type(
        type_bits(kind if kind in TYPES else "string") for kind in kinds
    )


def compatible_type_mask(column_name: str, text: Column) -> Column:
    """Return a bitmask of the types compatible with a column value. Whitespace is not trimmed.

    Columns whose names end in ``_id`` are always strings, so ``007`` and ``7`` stay distinct.
    """
    if column_name.lower().endswith("_id"):
        return lit(type_bits("string"))
    mask = when(text.isNull(), type_bits("void"))
    mask = mask.when(text.isin("true", "false"), type_bits("boolean"))
    # This pre-check is much cheaper than a regex and lets most values skip all but one pattern.
    date_like = substring(text, 5, 1) == "-"
    for kind, regex in _TYPE_PATTERNS.items():
        valid = text.rlike(rf"^(?:{regex})\z") & from_text(text, kind).isNotNull()
        mask = mask.when(
            date_like & valid if regex.startswith(_DAY) else valid, type_bits(kind)
        )
    return mask.otherwise(type_bits("string"))


def from_text(text: Column, kind: str) -> Column:
    """Cast a compatible string to ``kind``. Timestamps are UTC, and ``void`` stays a string."""
    if kind == "timestamp":
        text = concat(text, when(length(text) == 10, " 00:00:00Z").otherwise("Z"))
    return text if kind in ("void", "string") else text.try_cast(kind)


def widen_value(value: Column, kind: str, target_kind: str) -> Column:
    """Cast a value to a wider type. String results use the format that ``from_text`` parses."""
    if (kind, target_kind) == ("date", "timestamp"):
        return from_text(value.cast("string"), target_kind)
    if (kind, target_kind) == ("timestamp", "string"):
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        value = timestamp_add("MICROSECOND", unix_micros(value), epoch)
    return value.cast(target_kind)
