"""How shoppers respond to price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from shoptrail.functions.events import (
    CART,
    SESSION_KEY,
    VIEW,
    has_usable_price,
    is_type,
    all_not_null,
)

_PRODUCT = ["category_id", "product_id"]


def price_elasticity(events: DataFrame) -> DataFrame:
    """Estimate the percent change in add-to-cart rate for a 1% price increase, per category.

    Each observation (counted in ``looks``) is a product viewed in a session, at its lowest viewed
    price. The regression is within-product, so price differences between products do not confound
    the slope. Observations priced more than a factor of two from the product's median are dropped
    as logging errors.
    """
    observations = (
        events.filter(is_type(VIEW, CART) & all_not_null(*SESSION_KEY, *_PRODUCT))
        .groupBy(*SESSION_KEY, *_PRODUCT)
        .agg(
            F.min(when(is_type(VIEW) & has_usable_price(), col("price"))).alias(
                "price"
            ),
            F.max(is_type(CART).cast("int")).alias("carted"),
        )
        .filter("price IS NOT NULL")
    )
    # Pre-aggregate to one row per product and price so the windows do not grow with view counts.
    price_counts = observations.groupBy(*_PRODUCT, "price").agg(
        expr("count(*) n"), expr("sum(carted) carts")
    )
    product_window = Window.partitionBy(*_PRODUCT)
    in_upper_half = 2 * F.sum("n").over(product_window.orderBy("price")) >= F.sum(
        "n"
    ).over(product_window)
    product_stats = (
        price_counts.withColumn("upper", when(in_upper_half, col("price")))
        .withColumn("median", F.min("upper").over(product_window))
        .filter("price BETWEEN median / 2 AND median * 2")
        .withColumn("x", expr("ln(price / median)"))
        .groupBy(*_PRODUCT)
        .agg(
            expr("sum(n) AS looks"),
            expr("sum(carts) AS carts"),
            expr("count(*) > 1 AS repriced"),
            expr("sum(carts * x) - sum(carts) * sum(n * x) / sum(n) AS covariation"),
            expr("sum(n * x * x) - pow(sum(n * x), 2) / sum(n) AS variation"),
        )
    )
    slope = "try_divide(sum(covariation), sum(variation))"
    return product_stats.groupBy("category_id").agg(
        expr("sum(looks) AS looks"),
        expr("sum(carts) / sum(looks) AS cart_rate"),
        expr("count_if(repriced) AS repriced_products"),
        expr(f"round(try_divide({slope}, sum(carts) / sum(looks)), 6) AS elasticity"),
    )
