"""Window functions for skewed keys that have too many rows for one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. Here the caller supplies a
``bucket`` expression that is non-decreasing in the sort order, such as a timestamp truncated to the
hour. Rows are sorted per key and bucket, and only bucket summaries are compared across the key.

Keys must not be null. Deduplicate or pre-aggregate first, since equal rows share a bucket.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over a row, its ties and all preceding or following rows."""

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["earlier", "later"] = "earlier"


_COMBINE_SQL = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}
_SORT_DIRECTION = {"earlier": "ASC", "later": "DESC"}


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by one column. Empty ``keys`` spans all rows.

    A running maximum over preceding rows acts as a backward as-of join, and a running minimum
    over following rows as a forward as-of join. ``rows`` is read twice.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucket_aggs = []
    cross_bucket_exprs = []
    output_cols = {}
    for name, (function, value, side) in aggs.items():
        direction = _SORT_DIRECTION[side]
        bucket_aggs.append(expr(f"{function}({value}) AS _{name}"))
        cross_bucket_exprs.append(
            f"{function}(_{name}) OVER ({partition_clause} ORDER BY _bucket {direction}"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _{name}"
        )
        within_bucket = (
            f"{function}({value}) OVER"
            f" (PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_by} {direction})"
        )
        output_cols[name] = expr(
            _COMBINE_SQL[function].format(within_bucket, f"_{name}")
        )
    cross_bucket_totals = (
        bucketed.groupBy(*bucket_keys)
        .agg(*bucket_aggs)
        .selectExpr(*bucket_keys, *cross_bucket_exprs)
        .filter(" OR ".join(f"_{name} IS NOT NULL" for name in aggs))
    )
    joined = bucketed.join(cross_bucket_totals, bucket_keys, "left")
    return joined.withColumns(output_cols).select(*rows.columns, *output_cols)


def with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
    side: Literal["earlier", "later"],
) -> DataFrame:
    """Add ``output_col`` with the lag (``earlier``) or lead (``later``) of ``value_col`` per key.

    ``order_by`` must have no ties. The first pass finds adjacent rows within each bucket. The
    second co-locates the boundary rows of a key's buckets, while interior rows stay distributed.
    """
    shift, reverse_shift = (lag, lead) if side == "earlier" else (lead, lag)
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    flagged = rows.withColumn("_bucket", bucket).withColumns(
        {
            "_inside": shift(value_col).over(bucket_window),
            "_looks_out": shift("_bucket").over(bucket_window).isNull(),
            "_looked_at": reverse_shift("_bucket").over(bucket_window).isNull(),
        }
    )
    interior_bucket = expr("if(_looks_out OR _looked_at, NULL, _bucket)")
    cross_bucket = shift(value_col).over(
        Window.partitionBy(*keys, interior_bucket).orderBy(*order_by)
    )
    adjacent = when(col("_looks_out"), cross_bucket).otherwise(col("_inside"))
    return flagged.select(*rows.columns, adjacent.alias(output_col))


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
