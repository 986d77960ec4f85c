"""Named analytics queries that run against a data snapshot."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    baskets,
    journeys,
    networks,
    paths,
    prices,
    products,
    sketches,
    traffic,
    trends,
    users,
)
from shoptrail.plans.layout import Layout
from shoptrail.sources.snapshot import lake_events, warehouse_sessions


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily KPIs by week, by month and over all history, with exact distinct counts."""
    return trends.period_summary(warehouse_sessions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and stickiness for every calendar day."""
    return trends.rolling_active_users(warehouse_sessions(spark, data_dir))


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its 7-day average, week-on-week ratio and month-to-date total."""
    return trends.revenue_trends(warehouse_sessions(spark, data_dir))


def daily_kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in daily sessions, users and revenue against a same-weekday baseline."""
    return trends.kpi_anomalies(warehouse_sessions(spark, data_dir))


def stitch_midnight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sessions that the daily batches split at midnight."""
    return traffic.stitch_midnight_sessions(warehouse_sessions(spark, data_dir))


def session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate, session depth and duration percentiles by day and conversion status."""
    return traffic.session_engagement(warehouse_sessions(spark, data_dir))


def hour_of_week_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, users, revenue and conversion rate by hour of the week."""
    return traffic.hour_of_week_traffic(warehouse_sessions(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day, for capacity planning."""
    return traffic.peak_concurrent_sessions(warehouse_sessions(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned users per week."""
    return users.growth_accounting(warehouse_sessions(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by week for each weekly cohort."""
    return users.retention_cohorts(warehouse_sessions(spark, data_dir))


def user_lifetime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per user with lifetime activity, spending and first-purchase metrics."""
    return users.lifetime_profiles(warehouse_sessions(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return users.rfm_scores(warehouse_sessions(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying users by revenue, with cumulative share and an ABC tier."""
    return users.revenue_concentration(warehouse_sessions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each stage of the ordered view, cart, purchase funnel."""
    return journeys.purchase_funnel(lake_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart items that were neither purchased nor removed within 24 hours."""
    return journeys.abandoned_carts(lake_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity timeout, regardless of source session ids."""
    return journeys.sessionize_by_inactivity(lake_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the buyer's first and last view of the product in the prior week."""
    return journeys.purchase_attribution(lake_events(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common sequences of actions in a session."""
    return paths.top_session_paths(lake_events(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, users and revenue at every level of the dotted category path."""
    return products.category_rollup(lake_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return products.top_products_per_category(lake_events(spark, data_dir))


def brand_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly share of department revenue."""
    return products.weekly_brand_shares(lake_events(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current product catalog from event attributes."""
    return products.product_catalog(lake_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods (SCD Type 2)."""
    return products.price_history(lake_events(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of the add-to-cart rate per category."""
    return prices.price_elasticity(lake_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least two sessions, with confidence and lift."""
    return baskets.bought_together(lake_events(spark, data_dir))


def also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten others most often viewed in the same session."""
    return baskets.also_viewed(lake_events(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets with at least 0.1% support and a minimum of three baskets."""
    return baskets.frequent_product_sets(lake_events(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose audiences have a Jaccard similarity of at least 0.3."""
    return baskets.similar_products(lake_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared session ids."""
    return networks.linked_user_groups(lake_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the product page transition graph."""
    return networks.product_browse_rank(lake_events(spark, data_dir))


def product_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a purchase within ten transitions from each product page."""
    return networks.purchase_probabilities(lake_events(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together, to cross-check the category tree."""
    return networks.product_communities(lake_events(spark, data_dir))


def approx_period_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate distinct users and sessions per period."""
    table = sketches.sketch_table(
        spark, Layout.in_scratch(spark).path("daily_sketches")
    )
    table.overwrite_partitions(sketches.daily_sketches(lake_events(spark, data_dir)))
    return sketches.period_uniques(table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category for view, cart and purchase events."""
    return sketches.price_quantiles(lake_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sessions, products and brands that account for at least 1% of traffic."""
    return sketches.heavy_hitters(lake_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of departments."""
    return sketches.audience_overlap(lake_events(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of users."""
    return sketches.sample_users(lake_events(spark, data_dir))
