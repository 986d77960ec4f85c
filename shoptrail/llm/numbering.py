"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from shoptrail.llm.columns import unique_column_names

# Target bucket size, small enough for one task to process easily.
ROWS_PER_BUCKET = 100_000


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    output_col: str = "number",
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by ``bucket``, then ``order_by``.

    Rows are sorted within each bucket, and only the bucket sizes are accumulated per group.
    ``df`` is read twice. Group keys and buckets must not be null.
    """
    bucket_col, size_col, offset_col, rank_col = unique_column_names(
        df, "cell", "size", "before", "inside"
    )
    keys = [*group_cols, bucket_col]
    bucketed = df.withColumn(bucket_col, bucket)
    running_total = F.sum(size_col).over(
        Window.partitionBy(*group_cols).orderBy(bucket_col)
    )
    offsets = (
        bucketed.groupBy(*keys)
        .agg(count("*").alias(size_col))
        .select(*keys, (running_total - col(size_col)).alias(offset_col))
    )
    return (
        bucketed.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .join(offsets, keys)
        .withColumn(output_col, col(offset_col) + col(rank_col) - 1)
        .drop(bucket_col, offset_col, rank_col)
    )
