import pytest

from shoptrail import schemas
from shoptrail.audits.drift import distribution_drift
from tests.support import frame, may, make_raw_event, collect_sorted_rows


def test_drift_is_measured_against_trailing_seven_day_baseline(spark):
    rows_by_day = {
        1: [("a", "1"), ("a", "2"), ("b", "3"), (None, "-0")],
        8: [("a", " 2.0 "), ("", "0"), ("c", "NaN"), ("A", "1e999")],
        9: [("z", "n/a")],
        17: [("a", "1")],
    }
    events = [
        make_raw_event(batch_date=may(day), brand=brand, price=price)
        for day, rows in rows_by_day.items()
        for brand, price in rows
    ]
    feed_df = frame(spark, schemas.FEED_EVENTS, events)

    drift_rows = collect_sorted_rows(distribution_drift(feed_df, ["brand"]))

    assert {(row[0].day, row[1]): row[2:] for row in drift_rows} == {
        (1, "brand"): (4, 0, None),
        (1, "price"): (4, 0, None),
        (8, "brand"): (4, 4, 0.5),
        (8, "price"): (2, 4, 0.25),
        (9, "brand"): (1, 4, 1.0),
        (9, "price"): (0, 2, None),
        (17, "brand"): (1, 0, None),
        (17, "price"): (1, 0, None),
    }
    doubled_feed_drift = collect_sorted_rows(
        distribution_drift(feed_df.union(feed_df), ["brand"])
    )
    assert [row[4] for row in doubled_feed_drift] == pytest.approx(
        [row[4] for row in drift_rows]
    )
