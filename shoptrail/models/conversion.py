"""Conversion prediction from the first minute of a session."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    REMOVE,
    SESSION_KEY,
    SESSION_COLUMNS,
    VIEW,
    all_not_null,
)
from shoptrail.functions.times import shift_timestamp
from shoptrail.models.logistic import fit_logistic_regression
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

_FEATURES = (
    "ln(1 + views)",
    "int(carts > 0)",
    "ln(1 + carts)",
    "ln(1 + removals)",
    "int(actions = 1)",
    "active_seconds / 60",
    "ln(1 + past_sessions)",
    "ln(1 + past_conversions)",
    "ln((past_conversions + 0.5D) / (past_sessions - past_conversions + 3.5D))",
)


def predict_conversion(
    events: DataFrame,
    learn_before: date,
    feature_window: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return the purchase probability and actual outcome of each session from ``learn_before`` on.

    Features use only non-purchase events in the session's initial ``feature_window`` and the
    user's conversion history on earlier days before ``learn_before``. This prevents leakage of
    future data from this session or any other.
    """
    valid_events = events.filter(all_not_null(*SESSION_KEY))
    not_purchase = f"NOT (event_type <=> '{PURCHASE}')"
    sessions = materialize(
        valid_events.groupBy(*SESSION_KEY)
        .agg(
            expr(f"min(event_time) FILTER (WHERE {not_purchase}) AS started"),
            expr(f"count_if(event_type = '{PURCHASE}') > 0 AS converted"),
            expr("count(*) AS events"),
        )
        .filter("started IS NOT NULL")
    )
    session_features = (
        skew_join(valid_events.filter(not_purchase), sessions, SESSION_KEY, "events")
        .filter(col("event_time") <= shift_timestamp("started", feature_window))
        .groupBy(*SESSION_KEY, "converted")
        .agg(
            expr("count(*) AS actions"),
            expr(f"count_if(event_type = '{VIEW}') AS views"),
            expr(f"count_if(event_type = '{CART}') AS carts"),
            expr(f"count_if(event_type = '{REMOVE}') AS removals"),
            expr(
                "max(unix_seconds(event_time) - unix_seconds(started)) AS active_seconds"
            ),
        )
    )
    is_training = col("event_date") < learn_before
    history = materialize(_user_history(sessions, learn_before))
    examples = materialize(
        skew_join(
            materialize(session_features),
            history,
            ["event_date", "user_id"],
            "sessions",
        )
    )
    probability = fit_logistic_regression(
        examples.filter(is_training), _FEATURES, "converted"
    )
    test_examples = examples.filter(~is_training)
    return test_examples.select(
        *SESSION_COLUMNS, "converted", probability.alias("probability")
    )


def _user_history(sessions: DataFrame, learn_before: date) -> DataFrame:
    """For each user and day, count sessions and conversions on prior training days."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    prior = user_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_counts = sessions.groupBy("user_id", "event_date").agg(
        expr("count(*) AS sessions"), expr("count_if(converted) AS conversions")
    )
    is_training = col("event_date") < learn_before
    history_columns = {
        f"past_{name}": coalesce(
            F.sum(when(is_training, col(name))).over(prior), lit(0)
        )
        for name in ("sessions", "conversions")
    }
    return daily_counts.withColumns(history_columns)
