"""Market basket analysis: co-purchases, co-views, product similarity and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from shoptrail.functions.events import (
    PURCHASE,
    SESSION_KEY,
    VIEW,
    is_type,
    all_not_null,
)
from shoptrail.operators.itemsets import find_frequent_itemsets
from shoptrail.operators.overlap import (
    memberships,
    find_overlapping_pairs,
    top_cooccurring_items,
)
from shoptrail.sources.scratch import materialize


def _filter_session_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(is_type(event_type) & all_not_null(*SESSION_KEY, "product_id"))


def bought_together(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs purchased in the same session, with confidence and lift."""
    members = memberships(
        _filter_session_events(events, PURCHASE), SESSION_KEY, "product_id"
    )
    pairs = find_overlapping_pairs(
        members, min_baskets, f"{min_baskets}", f"shared >= {min_baskets}"
    )
    total_baskets = members.select(count_distinct("group_no")).scalar()
    return pairs.withColumn("all_baskets", total_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS baskets",
        "groups_a AS baskets_a",
        "groups_b AS baskets_b",
        "shared / groups_a AS confidence_a_to_b",
        "shared / groups_b AS confidence_b_to_a",
        "double(shared) * all_baskets / (double(groups_a) * groups_b) AS lift",
    )


def also_viewed(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product's ``top_n`` most co-viewed products by session, with cosine similarity."""
    members = memberships(
        _filter_session_events(events, VIEW), SESSION_KEY, "product_id"
    )
    return top_cooccurring_items(members, top_n).selectExpr(
        "item AS product_id",
        "other AS other_product_id",
        "rank AS other_rank",
        "shared AS shared_sessions",
        "shared / sqrt(double(groups) * other_groups) AS similarity",
    )


def similar_products(
    events: DataFrame, min_jaccard: Fraction = Fraction(3, 10), min_viewers: int = 5
) -> DataFrame:
    """Return all product pairs whose viewer sets have Jaccard similarity >= ``min_jaccard``.

    These are likely substitutes or duplicate listings.
    """
    views = events.filter(is_type(VIEW) & all_not_null("user_id", "product_id"))
    numerator, denominator = min_jaccard.as_integer_ratio()
    pairs = find_overlapping_pairs(
        memberships(views, ["user_id"], "product_id"),
        min_viewers,
        least_shared=f"({numerator} * groups + {denominator - 1}) div {denominator}",
        enough=f"{denominator + numerator} * least(shared, groups_a, groups_b)"
        f" >= {numerator} * (groups_a + groups_b)",
    )
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_users",
        "shared / (groups_a + groups_b - shared) AS jaccard",
    )


def frequent_product_sets(
    events: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 3
) -> DataFrame:
    """Return all product itemsets, of any size, that meet ``min_support`` and ``min_baskets``.

    The number of frequent products is at most the mean basket size divided by ``min_support``,
    which bounds the size of each pruned basket regardless of data volume.
    """
    purchases = _filter_session_events(events, PURCHASE)
    basket_items = materialize(
        purchases.selectExpr(*SESSION_KEY, "product_id AS item").distinct()
    )
    total_baskets = basket_items.select(*SESSION_KEY).distinct().count()
    min_support_count = max(min_baskets, math.ceil(total_baskets * min_support))
    return find_frequent_itemsets(
        basket_items, SESSION_KEY, min_support_count
    ).selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "baskets",
        f"baskets / {total_baskets}D AS support",
    )
