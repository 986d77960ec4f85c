"""Category, brand and product analytics, derived from events as there is no source catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit, struct, when

from shoptrail.functions.events import (
    VIEW,
    department,
    has_usable_price,
    is_sale,
    is_type,
    all_not_null,
    sales_revenue,
)
from shoptrail.functions.money import sum_prices
from shoptrail.functions.times import time_bucket, week_start
from shoptrail.operators.ordered import top_per_key, with_adjacent_value

UNKNOWN = "(none)"


def category_rollup(events: DataFrame) -> DataFrame:
    """Aggregate traffic, users and sales at every level of the dotted category path.

    Events are pre-aggregated by code and user before each code is exploded into its ancestors.
    """
    per_user = events.groupBy(expr("nullif(category_code, '') AS code"), "user_id").agg(
        F.count("*").alias("events"),
        count_if(is_type(VIEW)).alias("views"),
        count_if(is_sale()).alias("purchases"),
        sales_revenue().alias("revenue"),
    )
    depths = r"if(code IS NULL, array(0), sequence(1, size(split(code, '\\.'))))"
    path = expr(f"coalesce(substring_index(code, '.', depth), '{UNKNOWN}')")
    return (
        per_user.selectExpr("*", f"explode({depths}) AS depth")
        .groupBy(path.alias("path"), "depth")
        .agg(
            expr("sum(events) AS events"),
            expr("sum(views) AS views"),
            expr("count(DISTINCT user_id) AS users"),
            expr("sum(purchases) AS purchases"),
            expr("sum(revenue) AS revenue"),
        )
    )


def top_products_per_category(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each category's top products by revenue rounded to cents; the lower id wins ties."""
    sales = (
        events.filter(is_sale() & all_not_null("category_id", "product_id"))
        .groupBy("category_id", "product_id")
        .agg(
            expr("count(*) AS purchases"),
            expr("count(DISTINCT user_id) AS buyers"),
            F.round(sum_prices(col("price")), 2).alias("revenue"),
        )
    )
    sort_order = [desc("revenue"), "product_id"]
    return top_per_key(
        sales, ["category_id"], sort_order, count, "product_rank"
    ).select(
        "category_id", "product_id", "product_rank", "purchases", "buyers", "revenue"
    )


def weekly_brand_shares(events: DataFrame) -> DataFrame:
    """Compute weekly shares of department revenue by trimmed, lowercased brand."""
    market_key = ["week_start", "department"]
    brand_sales = (
        events.filter(is_sale())
        .groupBy(
            week_start("event_date").alias("week_start"),
            coalesce(department(), lit(UNKNOWN)).alias("department"),
            expr(f"coalesce(nullif(lower(trim(brand)), ''), '{UNKNOWN}') AS brand"),
        )
        .agg(F.count("*").alias("purchases"), sum_prices(col("price")).alias("revenue"))
    )
    market_totals = brand_sales.groupBy(*market_key).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return brand_sales.join(market_totals, market_key).selectExpr(
        *brand_sales.columns, "revenue / market_revenue AS share"
    )


def product_catalog(events: DataFrame) -> DataFrame:
    """Return each product's latest valid category, brand and price, resolved per column."""
    validity_checks = {
        "category_id": expr("category_id <> ''"),
        "category_code": expr("category_code <> ''"),
        "brand": expr("brand <> ''"),
        "price": has_usable_price(),
    }
    # max() over structs requires a sort, so first reduce to the few distinct attribute combinations.
    variants = (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id", *validity_checks)
        .agg(
            expr("min(event_time) AS first_seen"), expr("max(event_time) AS last_seen")
        )
    )
    latest_values = (
        F.max(when(is_valid, struct("last_seen", name)))[name].alias(name)
        for name, is_valid in validity_checks.items()
    )
    return variants.groupBy("product_id").agg(
        *latest_values,
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 price history per product; the highest price wins timestamp ties."""
    prices = (
        events.filter(all_not_null("product_id") & has_usable_price())
        .groupBy("product_id", col("event_time").alias("valid_from"))
        .agg(F.max("price").alias("price"))
    )
    window_args = ["product_id"], ["valid_from"], time_bucket("valid_from")
    changes = with_adjacent_value(
        prices, *window_args, "price", "previous_price", "earlier"
    ).filter("NOT (price <=> previous_price)")
    return with_adjacent_value(
        changes, *window_args, "valid_from", "valid_to", "later"
    ).select("product_id", "valid_from", "valid_to", "price", "previous_price")


def product_departments(events: DataFrame) -> DataFrame:
    """Return each product's most frequent ``department``, breaking ties lexicographically."""
    return (
        events.select("product_id", department().alias("department"))
        .filter(all_not_null("product_id", "department"))
        .groupBy("product_id", "department")
        .count()
        .groupBy("product_id")
        .agg(expr("min(struct(-count, department)).department AS department"))
    )
