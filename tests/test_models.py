"""Each model outperforms a naive baseline on held-out data, without data leakage."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, expr, when

from shoptrail import schemas
from shoptrail.catalog import discover_queries
from shoptrail.models import (
    conversion,
    departments,
    forecast,
    queries,
    recommend,
    returning,
    unusual,
)
from shoptrail.models.queries import LAKE_SPLIT, WAREHOUSE_CUTOFF
from shoptrail.sources import snapshot
from tests.support import (
    parse_utc,
    describe_table_diff,
    connect_duckdb,
    frame,
    make_lake_event,
    collect_sorted_rows,
    make_stored_session,
)


def compute_roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    num_pairs = num_positives * (len(labels) - num_positives)
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / num_pairs


def compute_log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_conversion_model_outperforms_base_rate(spark, medium_snapshot):
    result = (
        queries.predict_session_conversion(spark, medium_snapshot).toArrow().to_pandas()
    )
    assert compute_roc_auc(result.converted, result.probability) >= 0.7
    base_rate = result.converted.mean()
    assert compute_log_loss(result.converted, result.probability) < compute_log_loss(
        result.converted, base_rate
    )


def test_conversion_model_ignores_purchases_in_test_period(spark, awkward_snapshot):
    events = snapshot.lake_events(spark, awkward_snapshot)
    is_test_purchase = (col("event_date") >= LAKE_SPLIT) & expr(
        "event_type <=> 'purchase'"
    )
    with_purchases, without_purchases = (
        collect_sorted_rows(
            conversion.predict_conversion(df, LAKE_SPLIT).drop("converted")
        )
        for df in (events, events.where(~is_test_purchase))
    )
    assert with_purchases and with_purchases == without_purchases


def test_return_model_is_accurate_without_data_leakage(spark, medium_snapshot):
    sessions = snapshot.warehouse_sessions(spark, medium_snapshot)
    predictions = returning.predict_return(sessions, WAREHOUSE_CUTOFF)
    result = predictions.toArrow().to_pandas()
    assert compute_roc_auc(result.returned, result.probability) >= 0.75
    assert result.probability.mean() == pytest.approx(result.returned.mean(), abs=0.05)
    history = sessions.where(col("etl_date") <= WAREHOUSE_CUTOFF)
    history_only_predictions = returning.predict_return(history, WAREHOUSE_CUTOFF)
    assert collect_sorted_rows(
        history_only_predictions.drop("returned")
    ) == collect_sorted_rows(predictions.drop("returned"))


def get_products_by_user(data_dir, comparison_op):
    sql = f"""SELECT user_id, list(DISTINCT product_id) FROM lake_events
        WHERE event_type IN ('view', 'cart', 'purchase') AND user_id NOTNULL
            AND product_id NOTNULL AND event_date {comparison_op} DATE '{LAKE_SPLIT}' GROUP BY 1"""
    return {
        user: set(products)
        for user, products in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def get_validated_recommendations(spark, data_dir):
    history = get_products_by_user(data_dir, "<")
    catalog = set().union(*history.values())
    ranked_by_user = defaultdict(list)
    for user, rank, product, score in sorted(
        collect_sorted_rows(queries.recommend_products(spark, data_dir))
    ):
        assert rank == len(ranked_by_user[user]) + 1 and (
            rank == 1 or score <= ranked_by_user[user][-1][1]
        )
        ranked_by_user[user].append((product, score))
    recommendations = {
        user: {product for product, _ in ranked_by_user[user]} for user in history
    }
    for user, seen in history.items():
        assert recommendations[user] <= catalog - seen
        assert len(recommendations[user]) == min(10, len(catalog - seen))
    return history, recommendations


def test_recommendations_outperform_popularity_baseline(spark, medium_snapshot):
    history, recommendations = get_validated_recommendations(spark, medium_snapshot)
    users_per_product = pd.Series(
        [p for seen in history.values() for p in seen]
    ).value_counts()
    hits = baseline_hits = 0
    for user, future_products in get_products_by_user(medium_snapshot, ">=").items():
        if user in history:
            most_popular = [
                p for p in users_per_product.index if p not in history[user]
            ][:10]
            hits += bool(future_products & recommendations[user])
            baseline_hits += bool(future_products.intersection(most_popular))
    assert hits > 1.2 * baseline_hits


def test_recommendations_are_limited_to_unseen_catalog_products(
    spark, awkward_snapshot
):
    get_validated_recommendations(spark, awkward_snapshot)


def test_user_segments_form_compact_clusters(spark, medium_snapshot):
    users = queries.segment_users(spark, medium_snapshot).toArrow().to_pandas()
    log_features = np.log1p(
        users[["sessions", "events", "revenue", "recency_days"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert sorted(set(users.segment)) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        squared_distances[users.index, users.segment].sum()
        <= 0.42 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("metric", "counted"),
    [("total_sessions", "session_id"), ("unique_users", "user_id")],
)
def test_forecast_outperforms_recent_mean_without_data_leakage(
    spark, medium_snapshot, metric, counted
):
    sessions = snapshot.warehouse_sessions(spark, medium_snapshot)
    history = sessions.where(col("etl_date") <= WAREHOUSE_CUTOFF)
    full_forecast, history_only_forecast = (
        forecast.forecast_traffic(df, WAREHOUSE_CUTOFF) for df in (sessions, history)
    )
    assert collect_sorted_rows(full_forecast.drop("actual")) == collect_sorted_rows(
        history_only_forecast.drop("actual")
    )
    result = full_forecast.where(col("metric") == metric).toArrow().to_pandas()
    recent_sessions = history.where(col("etl_date") > WAREHOUSE_CUTOFF - timedelta(28))
    daily_counts = recent_sessions.groupBy("etl_date").agg(
        count_distinct(counted).alias("count")
    )
    recent_mean = daily_counts.select(avg("count")).first()[0]
    assert len(result) == 14
    mae, baseline_mae = (
        (prediction - result.actual).abs().mean()
        for prediction in (result.forecast, recent_mean)
    )
    assert mae < 0.6 * baseline_mae


def test_forecast_uses_full_history(spark):
    # Mondays have three times the traffic, but none was loaded in the last 150 of 300 days.
    days = [WAREHOUSE_CUTOFF - timedelta(days_ago) for days_ago in range(300)]
    rows = [
        make_stored_session(etl_date=day, session_id=f"s{n}")
        for days_ago, day in enumerate(days)
        for n in range(1 if day.weekday() else 3 * (days_ago >= 150))
    ]
    result = forecast.forecast_traffic(
        frame(spark, schemas.WAREHOUSE_SESSIONS, rows), days[0]
    )
    for row in result.where("metric = 'total_sessions'").collect():
        assert row.forecast == pytest.approx(1 if row.forecast_date.weekday() else 3)


def test_conversion_model_ignores_events_after_first_minute_of_session(
    spark, small_snapshot
):
    events = snapshot.lake_events(spark, small_snapshot)
    session_key = ["event_date", "user_session", "user_id"]
    session_end_times = (
        events.where(col("event_date") >= LAKE_SPLIT)
        .groupBy(*session_key)
        .agg(F.max("event_time"))
    )
    later_events = session_end_times.selectExpr(
        *session_key,
        "`max(event_time)` + INTERVAL 5 MINUTES AS event_time",
        "'cart' AS event_type",
    )
    original, with_later_events = (
        conversion.predict_conversion(df, LAKE_SPLIT).toArrow()
        for df in (events, events.unionByName(later_events, allowMissingColumns=True))
    )
    assert describe_table_diff(original, with_later_events) is None


def test_splitting_histories_into_blocks_preserves_recommendations(
    spark, small_snapshot, monkeypatch
):
    expected = queries.recommend_products(spark, small_snapshot).toArrow()
    monkeypatch.setattr(recommend, "PLACES_PER_BLOCK", 3)
    assert (
        describe_table_diff(
            queries.recommend_products(spark, small_snapshot).toArrow(), expected
        )
        is None
    )


def test_department_inference_is_accurate_without_label_leakage(
    spark, medium_snapshot, caplog
):
    caplog.set_level("INFO", "shoptrail")
    result = queries.infer_product_department(spark, medium_snapshot)
    labeled = result.where("known_department IS NOT NULL").toArrow().to_pandas()
    assert (labeled.known_department == labeled.predicted_department).mean() >= 0.7
    assert "held-out products are right" in caplog.text

    is_held_out = expr("right(product_id, 1) IN ('0', '1')")
    masked_code = when(~is_held_out, col("category_code"))
    events = snapshot.lake_events(spark, medium_snapshot).withColumn(
        "category_code", masked_code
    )
    masked_result = departments.infer_departments(
        events.drop("category_id"), is_held_out
    )
    assert collect_sorted_rows(
        masked_result.drop("known_department")
    ) == collect_sorted_rows(result.drop("known_department"))


def test_injected_anomalies_are_classified_correctly(spark, medium_snapshot):
    start = parse_utc("2024-05-01")
    anomalous_events = [
        *(
            make_lake_event(
                start + timedelta(seconds=n),
                product_id=f"p{n}",
                user_session="scraping",
            )
            for n in range(900)
        ),
        make_lake_event(start, event_type="purchase", price=1e14, user_session="fraud"),
        *(
            make_lake_event(
                start + timedelta(minutes=n), price=None, user_session="logging_fault"
            )
            for n in range(12)
        ),
    ]
    events = snapshot.lake_events(spark, medium_snapshot)
    scored = unusual.score_sessions(
        events.union(frame(spark, schemas.LAKE_EVENTS, anomalous_events))
    )
    assert collect_sorted_rows(
        scored.where("user_id = 'u1'"), "user_session", "suspicion"
    ) == [(name, name) for name in ("fraud", "logging_fault", "scraping")]
    assert scored.where("unusual").count() < 0.01 * scored.count()


@pytest.mark.parametrize(
    "name", ["segment_users", "forecast_daily_traffic", "unusual_sessions"]
)
def test_edge_case_data_produces_finite_results(spark, awkward_snapshot, name):
    result = (
        discover_queries(queries)[name](spark, awkward_snapshot).toArrow().to_pandas()
    )
    numeric_values = result.drop(columns="actual", errors="ignore").select_dtypes(
        "number"
    )
    assert len(numeric_values) and np.isfinite(numeric_values).all(axis=None)
