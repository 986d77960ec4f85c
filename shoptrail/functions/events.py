"""Event definitions and predicates shared by all analyses of the lake."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from shoptrail.functions.money import sum_prices

VIEW = "view"
CART = "cart"
REMOVE = "remove_from_cart"
PURCHASE = "purchase"

# The key is composite because the shop may reuse a session id across days or users. The id comes
# first because Spark sorts fastest when the leading column has high cardinality.
SESSION_KEY = ["user_session", "user_id", "event_date"]
SESSION_COLUMNS = ["event_date", "user_session", "user_id"]

# NaN sorts above infinity in Spark, so the upper bound excludes both.
_USABLE_PRICE = "price > 0 AND price < double('Infinity')"


def is_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches any of the given types."""
    return expr(
        "event_type IN ({})".format(", ".join(f"'{name}'" for name in event_types))
    )


def has_usable_price() -> Column:
    """Check whether the price is finite and positive."""
    return expr(_USABLE_PRICE)


def is_sale() -> Column:
    """Check whether the event is a purchase with a finite, positive price."""
    return expr(f"event_type = '{PURCHASE}' AND {_USABLE_PRICE}")


def sales_revenue() -> Column:
    """Sum the revenue from sales in a group of events."""
    return sum_prices(when(is_sale(), col("price")))


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def department() -> Column:
    """Return the first segment of the category code, or null if it is missing or empty."""
    return expr("nullif(substring_index(category_code, '.', 1), '')")
