"""Single-pass, fixed-memory approximate aggregations and deterministic user sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    department,
    has_usable_price,
    is_type,
    all_not_null,
)
from shoptrail.schemas import schema_of
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import DayTable

# A theta sketch keeps the 2^14 smallest hashes: 128 KiB, with a standard error of 0.8%. Unlike
# HyperLogLog, it gives estimates that are independent of row order and supports intersection.
_SKETCH_BITS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
TRAFFIC_KEYS = ("user_id", "user_session", "product_id", "brand")

_MERGE_TASKS = 256


def _distinct_sketch(column: str) -> Column:
    # Hash values first: the sketch skips empty strings, which must count as a distinct value.
    return theta_sketch_agg(when(all_not_null(column), xxhash64(column)), _SKETCH_BITS)


def sketch_table(spark: SparkSession, path: str) -> DayTable:
    """Return the ``daily_sketches`` table. Loading or reloading a day overwrites only its row."""
    schema = schema_of(
        event_date=DateType(),
        events=LongType(),
        users=BinaryType(),
        sessions=BinaryType(),
    )
    return DayTable(spark, path, schema, ["event_date"])


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build bounded-size daily sketches for estimating distinct counts over any period."""
    return events.groupBy("event_date").agg(
        count("*").alias("events"),
        _distinct_sketch("user_id").alias("users"),
        _distinct_sketch("user_session").alias("sessions"),
    )


def period_uniques(sketches: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and sessions per day, week, month and overall."""
    periods = (
        "stack(4, 'day', event_date, 'week', trunc(event_date, 'week'),"
        " 'month', trunc(event_date, 'month'), 'all', NULL) AS (grain, period)"
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("users", "sessions")
    )
    return (
        sketches.selectExpr("*", periods)
        .groupBy("grain", "period")
        .agg(
            expr("min(event_date) AS first_day"),
            expr("sum(events) AS events"),
            *estimates,
        )
        .selectExpr(
            "grain",
            "coalesce(period, first_day) AS period_start",
            "events",
            "users",
            "sessions",
        )
    )


def price_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price quantiles per category for view, cart and purchase events.

    Each quantile is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        events.filter(
            all_not_null("category_id")
            & is_type(VIEW, CART, PURCHASE)
            & has_usable_price()
        )
        .groupBy("category_id", "event_type")
        .agg(count("*").alias("prices"), estimates.alias("quantiles"))
        .selectExpr(
            "category_id",
            "event_type",
            "prices",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users, sessions, products and brands with at least ``min_share`` of non-null rows.

    One frequent-items sketch per column estimates shares to within ``min_share / 20``. The
    reporting threshold is ``0.75 * min_share``, so there are no false negatives above
    ``min_share`` and no false positives below half of it.
    """
    top_k = round(2 / min_share)
    max_tracked = round(100 / min_share)
    # Merge sketches in two stages so that no single task receives one from every partition.
    partial_sketches = events.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        *(
            expr(
                f"struct(count({name}) AS counted_rows, approx_top_k_accumulate({name}, {max_tracked})"
                f" FILTER (WHERE {name} IS NOT NULL) AS sketch) AS {name}"
            )
            for name in TRAFFIC_KEYS
        )
    )
    estimates = partial_sketches.agg(
        *(
            expr(
                f"struct(sum({name}.counted_rows) AS counted_rows, approx_top_k_estimate("
                f"approx_top_k_combine({name}.sketch, {max_tracked}), {top_k}) AS top) AS {name}"
            )
            for name in TRAFFIC_KEYS
        )
    )
    return (
        estimates.unpivot([], list(TRAFFIC_KEYS), "column_name", "sketch")
        .selectExpr(
            "column_name",
            "inline(sketch.top) AS (value, estimated_rows)",
            "sketch.counted_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("counted_rows"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience sizes and shared users for each pair of departments.

    Events are aggregated into one sketch per department. The output has one row per pair, so its
    size is quadratic in the number of departments but independent of event volume.
    """
    audiences = materialize(
        events.select(department().alias("department"), "user_id")
        .filter(all_not_null("department", "user_id"))
        .groupBy("department")
        .agg(_distinct_sketch("user_id").alias("audience"))
    )
    row_number = F.row_number().over(Window.orderBy("department"))
    numbered = audiences.join(
        audiences.select("department", row_number.alias("no")), "department"
    )
    audiences_a = numbered.selectExpr(
        "department AS department_a", "audience AS a", "no"
    )
    audiences_b = numbered.filter("no > 1").selectExpr(
        "department AS department_b",
        "audience AS b",
        "explode(sequence(1, no - 1)) AS no",
    )
    return audiences_b.join(audiences_a, "no").selectExpr(
        "department_a",
        "department_b",
        "theta_sketch_estimate(a) AS users_a",
        "theta_sketch_estimate(b) AS users_b",
        "least(theta_sketch_estimate(theta_intersection(a, b)), users_a, users_b) AS shared_users",
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Return all events for a random ``fraction`` of users, keeping sessions and funnels intact.

    Sampling hashes the user id with the seed, so a user's inclusion does not depend on other rows.
    """
    normalized_hash = pmod(xxhash64("user_id", lit(seed)), lit(2**32)) / 2**32
    return events.filter(all_not_null("user_id") & (normalized_hash < fraction))
