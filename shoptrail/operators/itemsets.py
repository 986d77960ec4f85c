"""Frequent itemset mining by pattern growth, one item per iteration.

Spark's ``FPGrowth`` serialises its trees recursively, so a single basket with several hundred
frequent items overflows the stack and crashes the application. This module stores conditional
baskets as plain rows instead, so a large basket is just a long array.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize


def find_frequent_itemsets(
    members: DataFrame, basket_key: Sequence[str], needed: int
) -> DataFrame:
    """Return sorted itemsets (``items``) with a support count (``baskets``) of at least ``needed``.

    ``members`` must have one row per basket and ``item``. Infrequent items are pruned before
    baskets are collected, so no array is longer than the input row count divided by ``needed``.
    """
    frequent_items = materialize(
        members.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {needed}")
    )
    itemsets = [frequent_items.selectExpr("array(item) AS items", "baskets")]
    # Each row counts the `baskets` that contain `prefix` and have the candidate extensions `tail`.
    conditional_db = (
        skew_join(members, frequent_items, ["item"], "baskets")
        .groupBy(*basket_key)
        .agg(expr("sort_array(collect_list(item)) AS tail"))
        .selectExpr("slice(tail, 1, 0) AS prefix", "tail", "1L AS baskets")
    )
    while True:
        conditional_db = materialize(
            conditional_db.filter("size(tail) > 1")
            .groupBy("prefix", "tail")
            .agg(expr("sum(baskets) AS baskets"))
        )
        if conditional_db.isEmpty():
            return reduce(DataFrame.union, itemsets)
        projected = (
            conditional_db.selectExpr("*", "posexplode(tail) AS (position, item)")
            .filter("position + 1 < size(tail)")
            .selectExpr(
                "array_append(prefix, item) AS prefix",
                "slice(tail, position + 2, size(tail)) AS tail",
                "baskets",
            )
        )
        extensions = _frequent_extensions(projected, needed)
        itemsets.append(
            extensions.selectExpr("prefix", "inline(frequent)").selectExpr(
                "array_append(prefix, item) AS items", "baskets"
            )
        )
        conditional_db = skew_join(
            projected, extensions, ["prefix"], "occurrences"
        ).selectExpr(
            "prefix", "array_intersect(tail, frequent.item) AS tail", "baskets"
        )


def _frequent_extensions(conditional_db: DataFrame, needed: int) -> DataFrame:
    """Return the items that extend each prefix with a support count of at least ``needed``."""
    support_counts = (
        conditional_db.selectExpr("prefix", "explode(tail) AS item", "baskets")
        .groupBy("prefix", "item")
        .agg(expr("sum(baskets) AS baskets"))
    )
    frequent = expr(
        f"collect_list(struct(item, baskets)) FILTER (WHERE baskets >= {needed})"
    )
    return materialize(
        support_counts.groupBy("prefix").agg(
            frequent.alias("frequent"), expr("sum(baskets) AS occurrences")
        )
    )
