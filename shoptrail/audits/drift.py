"""Distribution drift of each day's feed against a baseline of the preceding days.

A missing event type or prices in cents pass the cleaning rules, but they shift a distribution.
Both distance metrics are exact. The feed is pre-aggregated to a count per day and value, so
high-frequency values do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from shoptrail.functions.money import log_bucket
from shoptrail.functions.text import blank_to_null, parse_price
from shoptrail.operators.ordered import RunningAggregate, with_running_aggregates
from shoptrail.sources.scratch import materialize

CATEGORICAL = ("event_type", "product_id", "category_code", "brand")

_DRIFT_KEYS = ["batch_date", "column_name"]


def distribution_drift(
    feed: DataFrame, columns: Sequence[str] = CATEGORICAL, baseline_days: int = 7
) -> DataFrame:
    """Compute the ``distance`` (0 to 1) from the baseline per ``batch_date`` and ``column_name``.

    The baseline pools all available rows from the preceding ``baseline_days`` calendar days. For
    ``columns`` the metric is total variation distance: the share of rows that would have to change
    value, with null and empty treated as equal. For ``price`` it is the Kolmogorov-Smirnov
    statistic over finite values. ``day_rows`` and ``baseline_rows`` count the rows used, and if
    either is 0 the distance is null. Duplicates and rows that cleaning would drop are included.
    """
    price = parse_price(col("price"))
    values = [
        _column_value_struct(name, blank_to_null(col(name)), lit(None))
        for name in columns
    ]
    values.append(
        _column_value_struct(
            "price", lit(None), when(F.abs(price) < float("inf"), price)
        )
    )
    counts = materialize(
        feed.select("batch_date", inline(array(*values)))
        .groupBy(*_DRIFT_KEYS, "value", "price")
        .agg(expr("count_if(column_name <> 'price' OR price IS NOT NULL) AS rows"))
    )
    # One row per day and column, so this table is small enough to broadcast.
    totals = materialize(
        counts.groupBy(*_DRIFT_KEYS)
        .agg(F.sum("rows").alias("day_rows"))
        .withColumn(
            "baseline_rows",
            _sum_preceding_days("day_rows", ["column_name"], baseline_days),
        )
    )
    categorical_drift = _total_variation(
        counts.filter("column_name <> 'price'"), totals, baseline_days
    )
    price_drift = _kolmogorov_smirnov(
        counts.filter("price IS NOT NULL"), totals, baseline_days
    )
    return totals.join(categorical_drift.union(price_drift), _DRIFT_KEYS, "left")


def _column_value_struct(name: str, value: Column, price: Column) -> Column:
    return struct(
        lit(name).alias("column_name"),
        value.cast("string").alias("value"),
        price.cast("double").alias("price"),
    )


def _sum_preceding_days(count_col: str, keys: Sequence[str], days: int) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-days, -1)
    )
    return coalesce(F.sum(count_col).over(window), lit(0))


def _with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    return df.join(
        broadcast(totals.filter("day_rows > 0 AND baseline_rows > 0")), _DRIFT_KEYS
    )


def _total_variation(counts: DataFrame, totals: DataFrame, days: int) -> DataFrame:
    """Compute total variation distance as the sum of the increases in each value's share.

    Increases and decreases balance out, so values absent from a day need no row for that day.
    """
    with_baseline = counts.withColumn(
        "before", _sum_preceding_days("rows", ["column_name", "value"], days)
    )
    share_sql = (
        "sum(if(rows / day_rows > before / baseline_rows, {}, 0)) / max({})".format
    )
    distance = f"greatest({share_sql('rows', 'day_rows')} - {share_sql('before', 'baseline_rows')}, 0)"
    return (
        _with_totals(with_baseline, totals)
        .groupBy(*_DRIFT_KEYS)
        .agg(expr(distance).alias("distance"))
    )


def _kolmogorov_smirnov(counts: DataFrame, totals: DataFrame, days: int) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between each day's prices and its baseline.

    Each count is exploded to its own day and to the baselines of the following ``days`` days.
    """
    price_counts = (
        counts.withColumn("later", explode(sequence(lit(0), lit(days))))
        .withColumn("batch_date", date_add("batch_date", "later"))
        .groupBy(*_DRIFT_KEYS, "price")
        .agg(
            expr("sum(if(later = 0, rows, 0)) AS own"),
            expr("sum(if(later > 0, rows, 0)) AS before"),
        )
    )
    running_sums = {
        f"{side}_at_most": RunningAggregate("sum", side) for side in ("own", "before")
    }
    cumulative = with_running_aggregates(
        price_counts, _DRIFT_KEYS, "price", log_bucket("price"), **running_sums
    )
    distance = expr("max(abs(own_at_most / day_rows - before_at_most / baseline_rows))")
    return (
        _with_totals(cumulative, totals)
        .groupBy(*_DRIFT_KEYS)
        .agg(distance.alias("distance"))
    )
