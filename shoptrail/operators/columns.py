"""Helpers for adding and renaming columns in arbitrary schemas without name collisions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct

from shoptrail.functions.text import blank_to_null

EXTRA_PREFIX = "extra_"


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines projected expressions into downstream filters, so Spark would
    reparse the same string for every rule that references it. Filters on a generator's output
    are not pushed down, so the values are emitted by a single-row generator. Filters on other
    columns are still pushed down to the scan.
    """
    struct_col = unique_column_name("_computed", rows.columns)
    singleton_array = array(
        struct(*(value.alias(name) for name, value in columns.items()))
    )
    exploded = rows.select("*", explode(singleton_array).alias(struct_col))
    new_names = [name for name in columns if name not in rows.columns]
    names = (*rows.columns, *new_names)
    return exploded.select(
        *(f"{struct_col}.{n}" if n in columns else quoted(n) for n in names)
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def unique_column_name(
    name: str, existing_names: Iterable[str], prefix: str = "_"
) -> str:
    """Prepend ``prefix`` until ``name`` differs from all existing names, ignoring case."""
    existing_names = {other.lower() for other in existing_names}
    while name.lower() in existing_names:
        name = prefix + name
    return name


def rename_columns(rows: DataFrame, **new_names: str) -> DataFrame:
    """Rename columns, prefixing existing columns that collide with a new name with ``extra_``."""
    target_names = {new for old, new in new_names.items() if old in rows.columns}
    conflicts = (name for name in rows.columns if name.lower() in target_names)
    mapping = new_names | {
        name: unique_column_name(name, rows.columns, EXTRA_PREFIX) for name in conflicts
    }
    return rows.toDF(*(mapping.get(name, name) for name in rows.columns))


def escape_column_name(name: str, *reserved: str) -> str:
    """Prefix ``name`` with ``extra_`` if it collides with a job's ``reserved`` column names.

    Already escaped names are prefixed again, so ``unescape_reserved_columns`` is an exact inverse.
    """
    conflict = re.fullmatch(
        f"({EXTRA_PREFIX})*({'|'.join(reserved)})", name, re.IGNORECASE
    )
    return EXTRA_PREFIX + name if conflict else name


def escape_reserved_columns(rows: DataFrame, *reserved: str) -> DataFrame:
    """Apply ``escape_column_name`` to every column."""
    return rows.toDF(*(escape_column_name(name, *reserved) for name in rows.columns))


def unescape_reserved_columns(rows: DataFrame, *reserved: str) -> DataFrame:
    """Undo ``escape_reserved_columns`` once the job's own reserved columns have been removed."""
    escaped = {
        name for name in rows.columns if escape_column_name(name, *reserved) != name
    }
    return rows.toDF(
        *(n.removeprefix(EXTRA_PREFIX) if n in escaped else n for n in rows.columns)
    )


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip does."""
    return rows.select(
        *(
            (
                blank_to_null(col(quoted(name))).alias(name)
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in rows.dtypes
        )
    )
