"""Recommending products that a user has not interacted with yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, expr, lit

from shoptrail.functions.events import CART, PURCHASE, VIEW, is_type, all_not_null
from shoptrail.operators.ordered import (
    RunningAggregate,
    top_per_key,
    with_running_aggregates,
)
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

_INTEREST = {VIEW: 1, CART: 2, PURCHASE: 3}

# Weight of global popularity relative to a user's category affinity.
_POPULARITY_WEIGHT = 8.0
_WHOLE_SHOP = "shop"

PLACES_PER_BLOCK = 1000


def recommend_products(
    events: DataFrame, learn_before: date, count: int = 10
) -> DataFrame:
    """Return the top ``count`` unseen products for each user active before ``learn_before``.

    A user is modelled as choosing a ``shelf`` (one of their categories or the full catalogue),
    then a product in proportion to its user count. The ranking within a shelf is the same for all
    users, so the best unseen products are among its top ``count`` plus the number the user has
    seen there. Scoring only these candidates gives the same result as scoring every product.
    """
    event_weights = create_map(
        *(lit(value) for pair in _INTEREST.items() for value in pair)
    )
    history = materialize(
        events.filter(col("event_date") < learn_before)
        .filter(is_type(*_INTEREST) & all_not_null("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(
            F.max(event_weights[col("event_type")]).alias("interest"),
            F.max("category_id").alias("filed"),
        )
    )
    products = materialize(
        history.groupBy("product_id", "filed")
        .count()
        .groupBy("product_id")
        .agg(
            expr("sum(count) AS users"),
            expr(
                "concat_ws(':', 'category', max(struct(count, filed)).filed) AS category"
            ),
        )
    )
    affinities = (
        skew_join(history, products, ["product_id"], "users")
        .selectExpr(
            "user_id", "interest", f"explode(array(category, '{_WHOLE_SHOP}')) AS shelf"
        )
        .groupBy("user_id", "shelf")
        .agg(expr("count(*) AS seen"), expr("sqrt(sum(interest)) AS liking"))
    )
    candidates = _explode_candidate_ranks(materialize(affinities), count)
    popularity = col("users") / products.select(F.sum("users")).scalar()
    affinity_score = expr(f"if(shelf = '{_WHOLE_SHOP}', 0, liking * shelf_share)")
    scores = (
        skew_join(
            candidates,
            materialize(_rank_products(products)),
            ["shelf", "place"],
            "users",
        )
        .withColumn("score", affinity_score + _POPULARITY_WEIGHT * popularity)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "product_id"], "left_anti")
    )
    top_n = top_per_key(
        scores, ["user_id"], [desc("score"), "product_id"], count, "product_rank"
    )
    return top_n.select("user_id", "product_rank", "product_id", "score")


def _explode_candidate_ranks(wanted: DataFrame, count: int) -> DataFrame:
    """Emit each candidate rank (``place``) per user and shelf, splitting long ranges over tasks."""
    block_starts = expr(f"explode(sequence(1L, seen + {count}, {PLACES_PER_BLOCK}))")
    end_sql = f"least(seen + {count}, start + {PLACES_PER_BLOCK - 1})"
    blocks = wanted.withColumn("start", block_starts).repartition(
        "user_id", "shelf", "start"
    )
    return blocks.withColumn(
        "place", expr(f"explode(sequence(start, {end_sql}))")
    ).drop("start")


def _rank_products(products: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (``place``) and share, per category and overall."""
    exploded = products.selectExpr(
        "*", f"explode(array(category, '{_WHOLE_SHOP}')) AS shelf"
    )
    # Most products have very few users, so salt popularity ties with a hash to avoid skew.
    ranked = with_running_aggregates(
        exploded,
        ["shelf"],
        "product_id",
        expr("pmod(hash(product_id), 64) - 64 * users"),
        place=RunningAggregate("sum", "1"),
        users_so_far=RunningAggregate("sum", "users"),
        users_from_here=RunningAggregate("sum", "users", "later"),
    )
    return ranked.selectExpr(
        "shelf",
        "place",
        "product_id",
        "users",
        "users / (users_so_far + users_from_here - users) AS shelf_share",
    )
