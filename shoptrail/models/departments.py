"""Department inference for products without a category code."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, floor, log2, when

from shoptrail.analytics.networks import product_transitions
from shoptrail.analytics.products import product_departments
from shoptrail.functions.events import has_usable_price, all_not_null
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

log = logging.getLogger(__name__)

# Vote weight per signal. Price band is only a weak predictor of department.
_VOTE_WEIGHTS = {"brand": 1.0, "price_band": 0.05, "browsing": 1.0}


def infer_departments(events: DataFrame, is_holdout: Column) -> DataFrame:
    """Return a ``predicted_department`` for unlabelled products and those matching ``is_holdout``.

    Each training product contributes a vote for its department to products with the same brand,
    the same price band, or a browsing transition to or from it. Votes are combined as in
    naive Bayes. Accuracy on the holdout set is logged.
    """
    products = materialize(
        _product_attributes(events).join(
            product_departments(events), "product_id", "left"
        )
    )
    is_training = col("department").isNotNull() & ~is_holdout
    training = products.filter(is_training)
    targets = products.filter(~is_training)

    priors = materialize(
        training.groupBy("department")
        .count()
        .withColumn("prior", col("count") / training.select(count("*")).scalar())
    )
    votes = materialize(
        _votes_by_attribute(training, targets, "brand")
        .union(_votes_by_attribute(training, targets, "price_band"))
        .union(_votes_by_browsing(training, targets, product_transitions(events)))
    )
    # Round scores so that floating-point summation order cannot affect tie-breaking.
    top_departments = (
        skew_join(votes, priors, ["department"], "count")
        .groupBy("product_id", "department", "prior")
        .agg(expr("round(ln(prior) + sum(ln(1 + votes / prior)), 9) AS score"))
        .groupBy("product_id")
        .agg(expr("min(struct(-score, department)).department AS best"))
    )
    majority_class = priors.select(
        expr("min(struct(-count, department)).department")
    ).scalar()
    predictions = materialize(
        targets.join(top_departments, "product_id", "left").select(
            "product_id",
            expr("department AS known_department"),
            coalesce("best", majority_class).alias("predicted_department"),
        )
    )
    _log_accuracy(predictions)
    return predictions


def _product_attributes(events: DataFrame) -> DataFrame:
    """Return each product's most frequent brand and price band."""
    brand = expr("nullif(lower(trim(brand)), '')")
    price_band = when(has_usable_price(), floor(log2("price")))
    mode_sql = "max(if({0} IS NULL, NULL, struct(count, {0}))).{0} AS {0}".format
    return (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id", brand.alias("brand"), price_band.alias("price_band"))
        .count()
        .groupBy("product_id")
        .agg(expr(mode_sql("brand")), expr(mode_sql("price_band")))
    )


def _votes_by_attribute(
    training: DataFrame, targets: DataFrame, column: str
) -> DataFrame:
    vote_counts = (
        training.groupBy(column, "department")
        .count()
        .groupBy(column)
        .agg(expr("collect_list(struct(department, count)) AS ballot"))
        .join(targets.groupBy(column).agg(expr("count(*) AS askers")), column)
    )
    return (
        skew_join(
            targets.select("product_id", column),
            materialize(vote_counts),
            [column],
            "askers",
        )
        .selectExpr("product_id", "inline(ballot)")
        .select(
            "product_id",
            "department",
            (col("count") * _VOTE_WEIGHTS[column]).alias("votes"),
        )
    )


def _votes_by_browsing(
    training: DataFrame, targets: DataFrame, transitions: DataFrame
) -> DataFrame:
    neighbours = materialize(
        transitions.filter("target IS NOT NULL").selectExpr(
            "stack(2, source, target, target, source) AS (product_id, neighbour)"
        )
    )
    product_labels = (
        neighbours.groupBy("product_id").count().join(training, "product_id", "left")
    )
    return (
        skew_join(neighbours, materialize(product_labels), ["product_id"], "count")
        .filter(all_not_null("department"))
        .groupBy(expr("neighbour AS product_id"), "department")
        .agg((count("*") * _VOTE_WEIGHTS["browsing"]).alias("votes"))
        .join(targets, "product_id", "left_semi")
    )


def _log_accuracy(predictions: DataFrame) -> None:
    total, correct = predictions.selectExpr(
        "count(known_department)", "count_if(known_department = predicted_department)"
    ).first()
    accuracy_pct = 100 * correct / total if total else 0
    log.info(
        "%d of %d held-out products are right (%.1f%%)", correct, total, accuracy_pct
    )
