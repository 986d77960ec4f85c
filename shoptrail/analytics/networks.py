"""Graph analytics on users linked by session ids and products linked by page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shoptrail.analytics.products import product_departments
from shoptrail.functions.events import (
    PURCHASE,
    SESSION_KEY,
    VIEW,
    is_type,
    all_not_null,
)
from shoptrail.functions.times import time_bucket
from shoptrail.operators.graphs import (
    LinearUpdate,
    detect_communities,
    connected_components,
)
from shoptrail.operators.ordered import (
    RunningAggregate,
    with_adjacent_value,
    with_running_aggregates,
)
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Find connected components of users who share session ids, labeled by the smallest user id.

    A session's users are each linked to one representative user to avoid all-pairs edges.
    """
    user_sessions = materialize(
        events.filter("user_id <> ''").select("user_session", "user_id").distinct()
    )
    valid_sessions = user_sessions.filter("user_session <> ''")
    shared_sessions = (
        valid_sessions.groupBy("user_session")
        .agg(expr("min(user_id) AS first_user"), expr("count(*) AS users"))
        .filter("users > 1")
    )
    edges = skew_join(
        valid_sessions, materialize(shared_sessions), ["user_session"], "users"
    )
    members = connected_components(edges.selectExpr("user_id AS a", "first_user AS b"))
    groups = members.groupBy("component").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    linked_users = skew_join(members, groups, ["component"], "group_size")
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(linked_users.withColumnRenamed("node", "user_id"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def product_transitions(events: DataFrame) -> DataFrame:
    """Count within-session transitions from one product page to another.

    Every viewed product appears as a ``source``. A session's last view has a null ``target``.
    """
    views = events.filter(is_type(VIEW) & all_not_null(*SESSION_KEY, "product_id"))
    return _count_transitions(
        views.select(*SESSION_KEY, "event_time", "product_id").distinct()
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    order = ["event_time", "product_id"]
    bucket = time_bucket("event_time")
    with_next = with_adjacent_value(
        steps, SESSION_KEY, order, bucket, "product_id", "target", "later"
    )
    return (
        with_next.filter("NOT (product_id <=> target)")
        .groupBy(expr("product_id AS source"), "target")
        .agg(count("*").alias("weight"))
    )


def product_browse_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank over ``product_transitions``, with each score within ``tolerance``.

    Teleportation and dangling nodes contribute uniformly to all products. They only scale the
    scores, so they are omitted from the iteration and accounted for by the final normalization.
    """
    transitions = materialize(product_transitions(events))
    edges = transitions.filter("target IS NOT NULL")
    products = materialize(
        transitions.selectExpr(
            "stack(2, source, 0L, if(target IS NULL, 0, weight), target, weight, 0L)"
            " AS (source, arriving, leaving)"
        )
        .filter("source IS NOT NULL")
        .groupBy("source")
        .agg(expr("sum(arriving) AS in_weight"), expr("sum(leaving) AS out_weight"))
    )
    terms = skew_join(edges, products, ["source"], "out_weight").withColumn(
        "factor", expr("weight / out_weight") * damping
    )
    update = LinearUpdate(
        terms, products.selectExpr("source AS node", "1D AS constant")
    )
    # Both a raw score and the normalizing total carry error, so each gets under half the tolerance.
    raw_scores = update.solve(0.45 * tolerance).withColumnRenamed("node", "source")
    score = col("value") / raw_scores.select(F.sum("value")).scalar()
    return raw_scores.join(products, "source").select(
        expr("source AS product_id"), score.alias("score"), "in_weight", "out_weight"
    )


def purchase_probabilities(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute the probability of a purchase within ``max_steps`` transitions of each product page.

    Sessions are truncated at their first purchase and modeled as a Markov chain over product
    pages, with purchase and exit as absorbing states.
    """
    # Encode a purchase as "$" and a page as "#" + product id, so that no id collides with the
    # purchase marker and a purchase sorts after views with the same timestamp.
    state = expr(f"if(event_type = '{PURCHASE}', '$', '#' || product_id) AS product_id")
    steps = materialize(
        events.filter(is_type(VIEW, PURCHASE) & all_not_null(*SESSION_KEY))
        .select(*SESSION_KEY, "event_time", state)
        .filter(all_not_null("product_id"))
        .distinct()
    )
    until_purchase = with_running_aggregates(
        steps,
        SESSION_KEY,
        "event_time",
        time_bucket("event_time"),
        bought_at=RunningAggregate("min", "if(product_id = '$', event_time, NULL)"),
    ).filter("bought_at IS NULL OR event_time = bought_at")
    transitions = materialize(
        _count_transitions(until_purchase).filter("source <> '$'")
    )
    pages = materialize(
        transitions.groupBy("source").agg(
            expr("sum(weight) AS visits"),
            expr("sum(if(target = '$', weight, 0)) / sum(weight) AS direct_chance"),
        )
    )
    page_edges = skew_join(
        transitions.filter("target <> '$'"), pages, ["source"], "visits"
    )
    update = LinearUpdate(
        page_edges.selectExpr(
            "target AS source", "source AS target", "weight / visits AS factor"
        ),
        pages.selectExpr("source AS node", "direct_chance AS constant"),
    )
    return pages.join(
        update.repeat(max_steps - 1).toDF("source", "chance"), "source"
    ).selectExpr(
        "substr(source, 2) AS product_id",
        "visits",
        "direct_chance",
        f"least(chance, 1) AS chance_{max_steps}",
    )


def product_communities(events: DataFrame) -> DataFrame:
    """Detect communities of products browsed together and compare them with the category tree.

    A community is labeled by its smallest product id. ``department_share`` is the fraction of its
    products with a known department that belong to ``main_department``. A product is flagged as
    possibly miscategorized (``misfiled``) if its department differs and that share is at least 75%.
    """
    transitions = materialize(product_transitions(events))
    edges = transitions.filter("target IS NOT NULL").toDF("a", "b", "weight")
    products = materialize(
        transitions.selectExpr("source AS product_id")
        .distinct()
        .join(
            detect_communities(edges).toDF("product_id", "community"),
            "product_id",
            "left",
        )
        .join(product_departments(events), "product_id", "left")
        .withColumn(
            "community", expr("coalesce(string(community), 'only ' || product_id)")
        )
    )
    community_stats = (
        products.groupBy("community", "department")
        .agg(expr("count(*) AS products"), expr("min(product_id) AS first_product"))
        .withColumn("filed", expr("if(department IS NULL, 0, products)"))
        .groupBy("community")
        .agg(
            expr("min(first_product) AS community_id"),
            expr("sum(products) AS community_size"),
            expr("min(struct(-filed, department)).department AS main_department"),
            expr("try_divide(max(filed), sum(filed)) AS department_share"),
        )
    )
    enriched = skew_join(
        products, materialize(community_stats), ["community"], "community_size"
    )
    return enriched.selectExpr(
        "product_id",
        "community_id",
        "community_size",
        "department",
        "main_department",
        "department_share",
        "coalesce(department <> main_department AND department_share >= 0.75, false) AS misfiled",
    )
