"""Audits of the event lake for data quality issues that the cleaning rules do not catch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    unix_micros,
    when,
    xxhash64,
)

from shoptrail.functions.events import (
    SESSION_KEY,
    SESSION_COLUMNS,
    has_usable_price,
    is_sale,
    all_not_null,
)
from shoptrail.functions.money import log_bucket
from shoptrail.functions.times import to_micros
from shoptrail.operators.columns import unique_column_name, quoted
from shoptrail.operators.ordered import RunningAggregate, with_running_aggregates
from shoptrail.operators.skew import FEW_KEYS, skew_join
from shoptrail.sources.scratch import materialize


def duplicate_events(events: DataFrame) -> DataFrame:
    """Measure how much exact duplicate events inflate each day's counts and revenue.

    Most events are unique, so only those returned by ``_find_duplicate_candidates`` are compared
    on all columns.
    """
    candidates = _find_duplicate_candidates(events)
    copy_counts = candidates.groupBy(*events.columns).agg(count("*").alias("copies"))
    duplicate_sales = when(is_sale(), col("copies") - 1)
    duplicate_stats = copy_counts.groupBy("event_date").agg(
        expr("sum(copies - 1) AS surplus_rows"),
        F.sum(duplicate_sales).alias("surplus_purchases"),
        F.sum(duplicate_sales * col("price")).alias("surplus_revenue"),
        expr("max(copies) AS max_copies"),
    )
    daily_counts = events.groupBy("event_date").agg(expr("count(*) AS day_rows"))
    return (
        daily_counts.unionByName(duplicate_stats, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            expr("sum(day_rows) AS day_rows"),
            expr("nvl(sum(surplus_rows), 0) AS surplus_rows"),
            expr("nvl(sum(surplus_purchases), 0) AS surplus_purchases"),
            expr("nvl(sum(surplus_revenue), 0) AS surplus_revenue"),
            expr("nvl(max(max_copies), 1) AS max_copies"),
        )
    )


def _find_duplicate_candidates(events: DataFrame) -> DataFrame:
    """Return all duplicated events, possibly with false positives.

    Row hashes are counted to keep memory use low. Each duplicate hash sets two bits in a Bloom
    filter of ``FEW_KEYS`` words, which can be broadcast regardless of the size of the lake.
    """
    hash_col, word_col, bits_col = (
        unique_column_name(name, events.columns)
        for name in ("_hash", "_word", "_marks")
    )
    hashed = events.withColumn(hash_col, _fingerprint(events))
    word_index = f"pmod({hash_col}, {FEW_KEYS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {n}) & 63))" for n in (52, 58)
    )
    duplicate_hashes = hashed.groupBy(hash_col).count().filter("count > 1")
    bloom = duplicate_hashes.groupBy(expr(f"{word_index} AS {word_col}")).agg(
        expr(f"bit_or({bitmask}) AS {bits_col}")
    )
    might_contain = expr(
        f"{word_index} = {word_col} AND (({bitmask}) & ~{bits_col}) = 0"
    )
    return hashed.join(broadcast(materialize(bloom)), might_contain, "left_semi").drop(
        hash_col
    )


def _fingerprint(events: DataFrame) -> Column:
    """Hash all columns of an event. NaNs and signed zeros are normalized, as in ``groupBy``."""
    return xxhash64(*(events[quoted(name)] for name in events.columns))


def shared_session_ids(events: DataFrame) -> DataFrame:
    """List the users who share a session id on the same day, which violates the warehouse key."""
    per_user = materialize(
        events.filter("user_session <> '' AND user_id <> ''")
        .groupBy(*SESSION_KEY)
        .agg(
            expr("count(*) AS events"),
            expr("min(event_time) AS first_time"),
            expr("max(event_time) AS last_time"),
        )
    )
    join_keys = ["event_date", "user_session"]
    shared_ids = (
        per_user.groupBy(*join_keys).agg(count("*").alias("users")).filter("users > 1")
    )
    return skew_join(per_user, materialize(shared_ids), join_keys, "users").select(
        *SESSION_COLUMNS, "users", "events", "first_time", "last_time"
    )


def automated_users(
    events: DataFrame,
    window_duration: timedelta = timedelta(seconds=60),
    min_events: int = 20,
) -> DataFrame:
    """Find likely bots: users with at least ``min_events`` events within ``window_duration``.

    Each user's history is split into time buckets ten windows long, each overlapping the next by
    one window, so the sort for a hot key is spread across tasks. The sliding-window count is the
    difference of two running totals, which takes linear time however dense the burst.
    """
    window_micros = to_micros(window_duration)
    bucket_micros = 10 * window_micros
    user_events = events.filter(all_not_null("user_id"))
    timestamp_counts = user_events.groupBy(
        "user_id", unix_micros("event_time").alias("at")
    ).count()
    bucket = f"floor(at / {bucket_micros})"
    first_bucket = f"floor((at - {window_micros}) / {bucket_micros})"
    bucketed = timestamp_counts.selectExpr(
        "*",
        f"{bucket} AS own",
        f"explode(sequence({first_bucket}, {bucket})) AS stretch",
    )
    window_spec = Window.partitionBy("user_id", "stretch").orderBy("at")
    count_through_end = F.sum("count").over(
        window_spec.rangeBetween(Window.unboundedPreceding, window_micros - 1)
    )
    count_before_start = F.sum("count").over(window_spec) - col("count")
    peaks = (
        bucketed.withColumn("burst", count_through_end - count_before_start)
        .filter("stretch = own")
        .groupBy("user_id")
        .agg(
            expr("max(struct(burst, -at AS earliness)) AS peak"),
            expr("sum(count) AS events"),
        )
    )
    total_count = user_events.select(count("*")).scalar()
    return peaks.filter(col("peak.burst") >= min_events).select(
        "user_id",
        expr("peak.burst AS peak_events"),
        expr("timestamp_micros(-peak.earliness) AS peak_start"),
        expr("events AS total_events"),
        (col("events") / total_count).alias("traffic_share"),
    )


def price_outliers(events: DataFrame, factor: float = 10) -> DataFrame:
    """Find events priced more than ``factor`` times above or below their product's median price.

    Uses the exact lower median, computed from each product's counts per distinct price.
    """
    priced_events = events.filter(all_not_null("product_id") & has_usable_price())
    counts = materialize(priced_events.groupBy("product_id", "price").count())
    cumulative = with_running_aggregates(
        counts,
        ["product_id"],
        "price",
        log_bucket("price", steps=16),
        at_most=RunningAggregate("sum", "count"),
        at_least=RunningAggregate("sum", "count", "later"),
    ).withColumn("prices", expr("at_most + at_least - count"))
    median_rows = cumulative.filter(
        "2 * at_most >= prices AND 2 * (at_most - count) < prices"
    )
    medians = median_rows.selectExpr("product_id", "price AS median_price", "prices")
    price = col("price")
    median = col("median_price")
    return (
        skew_join(priced_events, materialize(medians), ["product_id"], "prices")
        .filter((price > median * factor) | (price * factor < median))
        .select("event_time", "event_type", "product_id", "user_id", price, median)
        .withColumn("ratio", price / median)
    )
