from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shoptrail import schemas
from shoptrail.errors import DropRateError
from shoptrail.operators.cleaning import clean_events, rejected_events
from shoptrail.operators.constraints import conform
from shoptrail.operators.sessions import session_facts
from shoptrail.operators.summary import daily_summary
from shoptrail.plans.transform import drop_rates
from tests.support import parse_utc, frame, may, make_raw_event, collect_sorted_rows


def feed(spark, *events):
    return frame(spark, schemas.FEED_EVENTS, list(events))


def test_clean_events_casts_renames_and_preserves_extra_columns(spark, settings):
    raw_df = feed(spark, make_raw_event(brand=" Acme", category_code="")).withColumn(
        "a.b", lit("x")
    )
    clean_df = clean_events(raw_df, settings)
    assert clean_df.columns == [*schemas.CLEAN_EVENTS.names, "a.b"]
    assert collect_sorted_rows(
        clean_df, "session_id", "event_time", "price", "brand", "category_code"
    ) == [("s1", parse_utc("2024-05-01 10:00"), 9.99, " Acme", None)]


def test_positive_price_is_required_only_for_purchase_or_null_event_type(
    spark, settings
):
    event_types = ["purchase", "Purchase", "view", None]
    prices = ["5", "NaN", "0.0", "-5", "abc", None]
    events = [
        make_raw_event(event_type=t, price=p, brand=p)
        for t in event_types
        for p in prices
    ]
    valid_rows = set(
        collect_sorted_rows(
            clean_events(feed(spark, *events), settings), "event_type", "brand"
        )
    )
    assert valid_rows == {
        (t, p)
        for t in event_types
        for p in prices
        if t in ("Purchase", "view") or p in ("5", "NaN")
    }


def test_rejection_reason_is_first_failed_rule(spark, settings):
    raw_df = feed(
        spark,
        make_raw_event(brand="a", user_session="", user_id=None),
        make_raw_event(brand="b", user_id=None, event_time="soon"),
        make_raw_event(brand="c", event_time="soon", event_type="purchase", price="0"),
        make_raw_event(
            brand="d",
            event_time="2030-01-01 00:00:00+00:00",
            event_type=None,
            price=None,
        ),
        make_raw_event(brand="e", event_time="2024-05-15 02:00:01+00:00"),
        make_raw_event(brand="f", event_time="2024-05-15 02:00:00+00:00"),
    )
    assert collect_sorted_rows(clean_events(raw_df, settings), "brand") == [("f",)]
    assert collect_sorted_rows(
        rejected_events(raw_df, settings), "brand", "reason"
    ) == [
        ("a", "no_session"),
        ("b", "no_user"),
        ("c", "bad_time"),
        ("d", "bad_price"),
        ("e", "future_time"),
    ]


def test_aggregates_session_facts_and_daily_summary(spark, settings):
    raw_df = feed(
        spark,
        make_raw_event(),
        make_raw_event(
            event_time="2024-05-01 10:05:00+00:00", event_type="purchase", price="19.99"
        ),
        make_raw_event(
            event_time="2024-04-29 11:00:00+00:00", user_id="u2", user_session="s2"
        ),
    )
    facts_df = session_facts(clean_events(raw_df, settings), settings.clock)
    s1_start = parse_utc("2024-05-01 10:00")
    s1_end = parse_utc("2024-05-01 10:05")
    s2_time = parse_utc("2024-04-29 11:00")
    assert collect_sorted_rows(facts_df) == [
        (
            may(1),
            "s1",
            "u1",
            2,
            1,
            19.99,
            s1_start,
            s1_end,
            5.0,
            True,
            None,
            settings.clock,
        ),
        (
            may(1),
            "s2",
            "u2",
            1,
            0,
            0.0,
            s2_time,
            s2_time,
            0.0,
            False,
            None,
            settings.clock,
        ),
    ]
    assert collect_sorted_rows(daily_summary(conform(facts_df))) == [
        (may(1), 2, 2, 3, 1, 20, Decimal("50.00"))
    ]


def test_revenue_is_rounded_to_cents_before_it_is_summed(spark, settings):
    purchases = [
        make_raw_event(event_type="purchase", price="0.246", user_session=s)
        for s in "ab"
    ]
    views = [make_raw_event(user_session=f"v{n}") for n in range(62)]
    facts_df = session_facts(
        clean_events(feed(spark, *purchases, *views), settings), settings.clock
    )
    summary_df = daily_summary(conform(facts_df))
    assert collect_sorted_rows(summary_df, "total_revenue", "conversion_rate_pct") == [
        (1, Decimal("3.13"))
    ]


def test_drop_rate_warns_only_above_threshold(spark, settings, caplog):
    events = [
        make_raw_event(batch_date=may(day), user_id=None if n < num_dropped else "u1")
        for day, num_dropped in ((1, 4), (2, 5), (3, 10))
        for n in range(100)
    ]
    rates_df = drop_rates(feed(spark, *events), [may(4)], settings)
    assert collect_sorted_rows(rates_df, "drop_rate", "warned") == [
        (0.0, False),
        (0.04, False),
        (0.05, False),
        (0.1, True),
    ]
    assert [r.args[0] for r in caplog.records if r.levelname == "WARNING"] == [may(3)]
    with pytest.raises(DropRateError, match="2024-05-03"):
        drop_rates(feed(spark, *events), [], replace(settings, strict=True))
