"""Named model queries on a snapshot. Each trains on historical data and scores the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.models import (
    conversion,
    departments,
    forecast,
    recommend,
    returning,
    segments,
    unusual,
)
from shoptrail.sources.snapshot import lake_events, warehouse_sessions

# Both dates hold out the last two weeks of their table as a test set.
LAKE_SPLIT = date(2024, 5, 1)
WAREHOUSE_CUTOFF = date(2024, 4, 16)


def predict_session_conversion(
    spark: SparkSession, data_dir: str, learn_before: date = LAKE_SPLIT
) -> DataFrame:
    """Predict each test session's purchase probability from its first minute."""
    return conversion.predict_conversion(lake_events(spark, data_dir), learn_before)


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Predict each user's probability of returning within 14 days after the cutoff."""
    return returning.predict_return(warehouse_sessions(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, learn_before: date = LAKE_SPLIT
) -> DataFrame:
    """Recommend ten products per user that they have not viewed, carted or bought."""
    return recommend.recommend_products(lake_events(spark, data_dir), learn_before)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by session count, event count, revenue and recency."""
    return segments.segment_users(warehouse_sessions(spark, data_dir))


def forecast_daily_traffic(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Forecast daily sessions and users for the 14 days after the cutoff."""
    return forecast.forecast_traffic(warehouse_sessions(spark, data_dir), cutoff)


def infer_product_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer departments for uncategorised products; IDs ending in 0 or 1 form the holdout set."""
    is_holdout = expr("right(product_id, 1) IN ('0', '1')")
    return departments.infer_departments(lake_events(spark, data_dir), is_holdout)


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session for signs of scraping, fraud or logging faults."""
    return unusual.score_sessions(lake_events(spark, data_dir))
