"""Customer journey analytics: funnels, cart abandonment, sessionization and attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    sequence,
    when,
)

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    REMOVE,
    SESSION_KEY,
    VIEW,
    is_sale,
    is_type,
    all_not_null,
    sales_revenue,
)
from shoptrail.functions.times import shift_timestamp, time_bucket, time_slot
from shoptrail.operators.ordered import RunningAggregate, with_running_aggregates
from shoptrail.operators.visits import INACTIVITY, activity_slot, with_visit_number
from shoptrail.sources.scratch import materialize

_INTEREST = ["user_id", "product_id"]
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per day at each step of the ordered view -> cart -> purchase funnel.

    A session completes the funnel if it has a cart event between its first view and last purchase.
    The first and last cart timestamps almost always determine this, so only the unresolved
    sessions are joined to their cart events.
    """
    valid_events = events.filter(all_not_null(*SESSION_KEY))
    sessions = valid_events.groupBy(*SESSION_KEY).agg(
        expr(f"min(event_time) FILTER (WHERE event_type = '{VIEW}') AS first_view"),
        expr(f"min(event_time) FILTER (WHERE event_type = '{CART}') AS first_cart"),
        expr(f"max(event_time) FILTER (WHERE event_type = '{CART}') AS last_cart"),
        expr(
            f"max(event_time) FILTER (WHERE event_type = '{PURCHASE}') AS last_purchase"
        ),
    )
    in_order = "{} BETWEEN first_view AND last_purchase".format
    daily_counts = sessions.groupBy("event_date").agg(
        expr("count(*) AS sessions"),
        expr("count(first_view) AS viewed"),
        expr("count_if(last_cart >= first_view) AS carted"),
        expr(
            f"count_if({in_order('first_cart')} OR {in_order('last_cart')}) AS purchased"
        ),
        expr("count(last_purchase) AS buying"),
    )
    hours = sequence(time_slot("first_view", _HOUR), time_slot("last_purchase", _HOUR))
    unresolved_sessions = sessions.filter(
        "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
    ).withColumn("hour", explode(hours))
    carts = (
        valid_events.filter(is_type(CART)).select(*SESSION_KEY, "event_time").distinct()
    )
    confirmed_counts = (
        carts.withColumn("hour", time_slot("event_time", _HOUR))
        .join(unresolved_sessions, [*SESSION_KEY, "hour"])
        .filter(in_order("event_time"))
        .groupBy("event_date")
        .agg(count_distinct("user_session", "user_id").alias("confirmed"))
    )
    return (
        daily_counts.join(confirmed_counts, "event_date", "left")
        .withColumn("purchased", expr("purchased + coalesce(confirmed, 0)"))
        .withColumn("other_purchased", expr("buying - purchased"))
        .drop("buying", "confirmed")
    )


def abandoned_carts(
    events: DataFrame, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return cart items that were neither purchased nor removed within ``timeout``.

    Only the last cart event per day, user and product is considered.
    """
    cart_activity = (
        events.filter(all_not_null(*_INTEREST) & is_type(CART, PURCHASE, REMOVE))
        .groupBy(*_INTEREST, "event_date", "event_time", "event_type")
        .agg(expr("max(price) FILTER (WHERE abs(price) < double('Infinity')) AS price"))
    )
    with_outcomes = with_running_aggregates(
        materialize(cart_activity),
        _INTEREST,
        "event_time",
        time_bucket("event_time"),
        closed_at=RunningAggregate(
            "min", f"if(event_type <> '{CART}', event_time, NULL)", "later"
        ),
        bought_at=RunningAggregate(
            "min", f"if(event_type = '{PURCHASE}', event_time, NULL)", "later"
        ),
    )
    last_carts = (
        with_outcomes.filter(is_type(CART))
        .groupBy("event_date", *_INTEREST)
        .agg(
            expr(
                "max(struct(event_time AS carted_at, price, closed_at, bought_at)) AS cart"
            )
        )
        .select("event_date", *_INTEREST, "cart.*")
    )
    closed_in_time = col("closed_at") <= shift_timestamp("carted_at", timeout)
    return (
        last_carts.filter(~closed_in_time.eqNullSafe(True))
        .drop("closed_at")
        .withColumnRenamed("bought_at", "bought_later_at")
    )


def sessionize_by_inactivity(
    events: DataFrame, gap: timedelta = INACTIVITY
) -> DataFrame:
    """Group each user's events into visits that end after more than ``gap`` of inactivity.

    A visit can span multiple session ids and cross midnight.
    """
    partial_aggs = materialize(
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", activity_slot(gap), "user_session")
        .agg(
            expr("min(event_time) AS visit_start"),
            expr("max(event_time) AS visit_end"),
            expr("count(*) AS events"),
            count_if(is_sale()).alias("purchases"),
            sales_revenue().alias("revenue"),
        )
    )
    bounds = expr("min(visit_start) AS visit_start"), expr(
        "max(visit_end) AS visit_end"
    )
    slots = with_visit_number(partial_aggs.groupBy("user_id", "slot").agg(*bounds), gap)
    return (
        partial_aggs.join(
            slots.select("user_id", "slot", "visit_no"), ["user_id", "slot"]
        )
        .groupBy("user_id", "visit_no")
        .agg(
            *bounds,
            expr("sum(events) AS events"),
            expr("sum(purchases) AS purchases"),
            expr("sum(revenue) AS revenue"),
            expr("count(DISTINCT user_session) AS source_sessions"),
        )
    )


def purchase_attribution(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """For each sale, summarize the buyer's views of the product within the ``lookback`` window.

    To avoid a range join between sales and views, both boundaries of each window are added to the
    user-product timeline, and running aggregates are evaluated at those rows.
    """
    timeline = materialize(_attribution_timeline(events, lookback))
    running_aggs = with_running_aggregates(
        timeline,
        _INTEREST,
        "at",
        time_bucket("at"),
        views_from_here=RunningAggregate("sum", "views", "later"),
        next_view=RunningAggregate("min", "if(views > 0, at, NULL)", "later"),
        last_view=RunningAggregate(
            "max", "if(views > 0, struct(at, view_session), NULL)"
        ),
    )
    sales = (
        running_aggs.filter("purchased_at IS NOT NULL")
        .groupBy(*_INTEREST, "purchased_at")
        .agg(
            expr("sum(units) AS units"),
            expr("sum(revenue) AS revenue"),
            expr(
                "sum(if(units = 0, views_from_here, views - views_from_here)) AS views"
            ),
            expr("min(next_view) AS first_view_at"),
            expr("max(last_view.at) AS last_view_at"),
            expr(
                "max(last_view.view_session) FILTER (WHERE units > 0) AS last_view_session"
            ),
        )
    )
    view_cols = ("first_view_at", "last_view_at", "last_view_session")
    return sales.withColumns(
        {name: expr(f"if(views > 0, {name}, NULL)") for name in view_cols}
    )


def _attribution_timeline(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Aggregate views and sales per timestamp and add a row at the start of each lookback window.

    Only days that overlap a lookback window are included.
    """
    valid_events = events.filter(all_not_null(*_INTEREST))
    per_timestamp = (
        valid_events.filter(is_type(VIEW) | is_sale())
        .groupBy(*_INTEREST, col("event_time").alias("at"))
        .agg(
            count_if(is_type(VIEW)).alias("views"),
            F.max(when(is_type(VIEW), col("user_session"))).alias("view_session"),
            count_if(is_sale()).alias("units"),
            sales_revenue().alias("revenue"),
        )
    )
    first_day = time_slot(shift_timestamp("event_time", -lookback), _DAY)
    days = sequence(first_day, time_slot("event_time", _DAY))
    window_days = (
        valid_events.filter(is_sale())
        .select(*_INTEREST, explode(days).alias("day"))
        .distinct()
    )
    candidates = per_timestamp.withColumn("day", time_slot("at", _DAY)).join(
        window_days, [*_INTEREST, "day"], "left_semi"
    )
    stack_expr = (
        "stack(2,"
        " at, views, view_session, units, revenue, if(units > 0, at, NULL),"
        " opens_at, 0L, NULL, 0L, 0D, at"
        ") AS (at, views, view_session, units, revenue, purchased_at)"
    )
    window_start = when(col("units") > 0, shift_timestamp("at", -lookback))
    return (
        candidates.withColumn("opens_at", window_start)
        .selectExpr(*_INTEREST, stack_expr)
        .filter("at IS NOT NULL")
    )
