"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that Python processes at a time, sized to keep its arrays in the CPU cache.
SLICE_BYTES = 1 << 19


def unique_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Prefix ``names`` with underscores to avoid collisions with the columns of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def pack_row(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects all input columns from overwrites."""
    return rows.select(*columns, struct("*").alias("row"))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES``. Texts are never split, however long."""
    start = total_bytes = 0
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    for end, size in enumerate(sizes, 1):
        total_bytes += size + 1
        if total_bytes >= SLICE_BYTES or end == len(sizes):
            yield slice(start, end)
            start, total_bytes = end, 0


def with_computed(
    rows: DataFrame,
    inputs: list[Column | str],
    schema: str,
    prepare: Callable[[], Callable[..., Iterable]],
) -> DataFrame:
    """Add the columns in ``schema`` to ``rows``, computing them from ``inputs`` in an Arrow UDF.

    ``prepare`` runs once per task. It returns a function that takes one Arrow array per input,
    the first of which must contain text, and returns one sequence per column in ``schema``.
    Only the inputs are serialised to Python, and only once, regardless of how results are used.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(fields))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_slice = prepare()
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_text_slices(arrays[0]):
                results = compute_slice(*(array[row_slice] for array in arrays))
                outputs = [
                    pa.array(r, f.type)
                    for r, f in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(outputs, fields=arrow_fields)

    # ``inline`` blocks predicate pushdown, which would otherwise evaluate the UDF a second time.
    computed = inline(F.array(arrow_udf(compute_batches, fields)(struct(*inputs))))
    temp_names = unique_column_names(rows, *fields.names)
    result_df = rows.select("*", computed.alias(*temp_names)).drop(*fields.names)
    return result_df.withColumnsRenamed(
        dict(zip(temp_names, fields.names, strict=True))
    )


def in_training_fold(id_column: str = "doc_id") -> Column:
    """Check whether an id is in the 75% training split. CRC32 lets other systems reproduce it."""
    return expr(f"coalesce(crc32(cast({id_column} AS string)) % 4 <> 2, true)")
