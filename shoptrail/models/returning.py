"""User retention prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from shoptrail.models.logistic import fit_logistic_regression
from shoptrail.sources.scratch import materialize

_FEATURES = (
    "ln(1 + days_since_last)",
    "days_since_last / 30",
    "ln(1 + days_since_first)",
    "ln(active_days)",
    "ln(1 + recent_days)",
    "ln(1 + fairly_recent_days)",
    "ln(1 + buying_days)",
)


def predict_return(sessions: DataFrame, cutoff: date, horizon: int = 14) -> DataFrame:
    """Predict the probability that each user seen by ``cutoff`` returns within ``horizon`` days.

    The model is trained on features as of one horizon earlier, so all training labels are
    known by the cutoff. ``returned`` is the actual outcome and is not used in the prediction.
    """
    active_days = materialize(
        sessions.filter(col("etl_date") <= cutoff + timedelta(horizon))
        .groupBy("user_id", "etl_date")
        .agg(expr("count_if(converted) > 0 AS bought"))
    )
    training = materialize(
        _user_features_as_of(active_days, cutoff - timedelta(horizon), horizon)
    )
    probability = fit_logistic_regression(training, _FEATURES, "returned")
    user_features = _user_features_as_of(active_days, cutoff, horizon)
    return user_features.select("user_id", "returned", probability.alias("probability"))


def _user_features_as_of(
    active_days: DataFrame, as_of_date: date, horizon: int
) -> DataFrame:
    """Compute each user's features at the end of ``as_of_date``, plus the ``returned`` label."""
    return (
        active_days.withColumn("age", datediff(lit(as_of_date), "etl_date"))
        .filter(f"age >= -{horizon}")
        .groupBy("user_id")
        .agg(
            expr("count_if(age < 0) > 0 AS returned"),
            expr("min(age) FILTER (WHERE age >= 0) AS days_since_last"),
            expr("max(age) AS days_since_first"),
            expr("count_if(age >= 0) AS active_days"),
            expr(f"count_if(age >= 0 AND age < {horizon}) AS recent_days"),
            expr(f"count_if(age >= 0 AND age < {3 * horizon}) AS fairly_recent_days"),
            expr("count_if(age >= 0 AND bought) AS buying_days"),
        )
        .filter("active_days > 0")
    )
