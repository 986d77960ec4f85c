"""User growth, retention and value metrics computed from stored sessions.

Sessions are aggregated to one row per user and day (or week) before any per-user window. This
bounds window partitions by the number of days, even for the most active accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    first,
    floor,
    lag,
    lead,
)

from shoptrail.analytics.trends import loaded_date_spine
from shoptrail.functions.money import TOTAL_DECIMAL_TYPE, log_bucket, total
from shoptrail.functions.times import week_start
from shoptrail.operators.ordered import RunningAggregate, with_running_aggregates
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import materialize

# Maps each score column to the measure it ranks, signed so that higher is better.
_RFM_SCORES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def growth_accounting(sessions: DataFrame) -> DataFrame:
    """Count each week's new, retained and returned users, and churn since the previous week."""
    weekly = (
        sessions.select("user_id", week_start("etl_date").alias("week_start"))
        .distinct()
        .selectExpr(
            "week_start",
            "datediff(week_start, lag(week_start) OVER (PARTITION BY user_id ORDER BY week_start))"
            " AS days_away",
        )
        .groupBy("week_start")
        .agg(
            expr("count(*) AS active_users"),
            expr("count_if(days_away IS NULL) AS new_users"),
            expr("count_if(days_away = 7) AS retained_users"),
            expr("count_if(days_away > 7) AS returned_users"),
        )
    )
    all_weeks = loaded_date_spine(sessions, "week_start", weekly=True).join(
        weekly, "week_start", "left"
    )
    previous_active = lag("active_users", default=0).over(Window.orderBy("week_start"))
    return all_weeks.fillna(0).withColumn(
        "lost_users", previous_active - col("retained_users")
    )


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by first active week."""
    cohort_activity = (
        sessions.groupBy("user_id", week_start("etl_date").alias("week"))
        .agg(total("total_revenue").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(count("*").alias("active_users"), total("revenue").alias("revenue"))
    )
    # Fill gaps by exploding each active week over the inactive weeks that follow it.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    last_day = sessions.select(F.max("etl_date")).scalar()
    last_week_no = floor(datediff(last_day, "cohort_week") / 7).cast("int")
    week_ranges = cohort_activity.withColumn("last_week_no", last_week_no).withColumns(
        {
            "until": coalesce(
                lead("week_no").over(cohort_window) - 1, col("last_week_no")
            ),
            "cohort_users": first("active_users").over(cohort_window),
            "revenue_so_far": F.sum("revenue").over(cohort_window),
        }
    )
    return week_ranges.selectExpr(
        "*", "explode(sequence(week_no, until)) AS each"
    ).selectExpr(
        "cohort_week",
        "each AS week_no",
        "cohort_users",
        "if(each = week_no, active_users, 0) AS active_users",
        "if(each = week_no, active_users, 0) / cohort_users AS retention",
        "if(each = week_no, revenue, 0) AS revenue",
        "double(revenue_so_far) / cohort_users AS revenue_per_user",
    )


def lifetime_profiles(sessions: DataFrame) -> DataFrame:
    """Build one record per user with lifetime activity, spending and first-purchase metrics."""
    user_window = Window.partitionBy("user_id").orderBy("etl_date")
    user_days = (
        sessions.groupBy("user_id", "etl_date")
        .agg(
            expr("count(*) AS session_rows"),
            expr("sum(event_count) AS events"),
            expr("sum(purchase_count) AS purchases"),
            expr("sum(total_revenue) AS revenue"),
            expr("count_if(converted) > 0 AS converted"),
        )
        .withColumns(
            {
                "gap": datediff("etl_date", lag("etl_date").over(user_window)),
                "earlier_rows": F.sum("session_rows").over(user_window)
                - col("session_rows"),
            }
        )
    )
    return user_days.groupBy("user_id").agg(
        expr("min(etl_date) AS first_date"),
        expr("max(etl_date) AS last_date"),
        expr("count(*) AS active_days"),
        expr("sum(session_rows) AS session_rows"),
        expr("coalesce(sum(events), 0) AS total_events"),
        expr("coalesce(sum(purchases), 0) AS total_purchases"),
        total("revenue").alias("total_revenue"),
        expr("min(etl_date) FILTER (WHERE converted) AS first_purchase_date"),
        expr("min(earlier_rows) FILTER (WHERE converted) AS sessions_before_purchase"),
        expr("max(gap) AS longest_gap_days"),
    )


def rfm_scores(sessions: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_bins`` on recency, frequency and monetary value.

    Scores are based on the fraction of buyers who rank strictly lower, so ties get the same score.
    To avoid a global sort of buyers, each score's lower bound is derived from counts per distinct
    value, and buyers are compared against those few thresholds.
    """
    last_day = sessions.select(F.max("etl_date")).scalar()
    buyers = materialize(
        sessions.filter("converted")
        .groupBy("user_id")
        .agg(
            expr("max(etl_date) AS last_purchase"),
            expr("count(*) AS frequency"),
            total("total_revenue").alias("monetary"),
        )
        .select(
            "user_id",
            datediff(last_day, "last_purchase").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    measures = (
        f"CAST({measure} AS {TOTAL_DECIMAL_TYPE}) AS {name}"
        for name, measure in _RFM_SCORES.items()
    )
    value_counts = (
        buyers.selectExpr(*measures)
        .unpivot([], list(_RFM_SCORES), "name", "value")
        .groupBy("name", "value")
        .count()
    )
    ranked = with_running_aggregates(
        value_counts,
        ["name"],
        "value",
        log_bucket("value"),
        at_most=RunningAggregate("sum", "count"),
        at_least=RunningAggregate("sum", "count", "later"),
    )
    score = expr(
        f"1 + {num_bins} * (at_most - count) div (at_most + at_least - count) AS score"
    )
    thresholds = (
        ranked.groupBy("name", score).agg(F.min("value").alias("begins")).collect()
    )

    def build_score_sql(name: str, measure: str) -> str:
        cutoffs = sorted(
            ((t.score, t.begins) for t in thresholds if t.name == name), reverse=True
        )
        cases = " ".join(
            f"WHEN {measure} >= {cutoff}BD THEN {score}" for score, cutoff in cutoffs
        )
        return f"CASE {cases} END AS {name}" if cases else f"1 AS {name}"

    return buyers.selectExpr(
        "*", *(build_score_sql(name, measure) for name, measure in _RFM_SCORES.items())
    )


def revenue_concentration(
    sessions: DataFrame, tier_a_pct: int = 80, tier_b_pct: int = 95
) -> DataFrame:
    """Rank paying users by revenue, with cumulative share and an ABC tier.

    A user is in tier A if higher-revenue users account for less than ``tier_a_pct`` percent of the
    total; ``tier_b_pct`` is the cutoff for tier B. Ties get the same rank, share and tier.
    """
    per_user = sessions.groupBy("user_id").agg(total("total_revenue").alias("revenue"))
    paying_users = materialize(per_user.filter("revenue > 0"))
    revenue_groups = paying_users.groupBy("revenue").agg(
        count("*").alias("users"), total("revenue").alias("held")
    )
    ranked = with_running_aggregates(
        revenue_groups,
        [],
        "revenue",
        log_bucket("revenue"),
        users_from_here=RunningAggregate("sum", "users", "later"),
        held_from_here=RunningAggregate("sum", "held", "later"),
        held_up_to_here=RunningAggregate("sum", "held"),
    ).selectExpr(
        "*", "held_from_here - held AS above", "above + held_up_to_here AS all_held"
    )
    tiers = ranked.selectExpr(
        "revenue",
        "users",
        "users_from_here - users + 1 AS revenue_rank",
        "double(held_from_here) / double(all_held) AS cumulative_share",
        f"CASE WHEN 100 * above < {tier_a_pct} * all_held THEN 'A'"
        f" WHEN 100 * above < {tier_b_pct} * all_held THEN 'B' ELSE 'C' END AS tier",
    )
    return skew_join(paying_users, materialize(tiers), ["revenue"], "users").select(
        "user_id", "revenue", "revenue_rank", "cumulative_share", "tier"
    )
