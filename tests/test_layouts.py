"""Tests for schema evolution and special characters in CSV files."""

from shoptrail import schemas
from shoptrail.plans import transform
from shoptrail.sources.csv_days import CsvDays
from tests.support import CSV_HEADER, frame, may, make_raw_event, collect_sorted_rows

CSV_LINE = "2024-05-01 10:00:00+00:00,view,p1,c1,a.b,acme,9.99,u1,s1"


def test_new_feed_columns_appear_in_clean_events(spark, layout, settings, exports):
    files = {
        "events_2024-05-01": f"{CSV_HEADER}\n{CSV_LINE}\n",
        "events_2024-05-02": f"{CSV_HEADER},ab\n{CSV_LINE},B\n",
    }
    feed = CsvDays(spark, exports(**files))
    for day in (2, 1):
        transform.transform_feed(feed, [may(day)], layout, settings)
    assert collect_sorted_rows(layout.clean_events.read(), "etl_date", "ab") == [
        (may(1), None),
        (may(2), "B"),
    ]


def test_export_round_trips_nul_before_quote(spark, layout):
    brands = ['a\0"b', "\0", '"', '""', '"\0', "\\", 'a\\"b', '\0,"\0\0"', '"a""']
    layout.exports.write(
        frame(spark, schemas.FEED_EVENTS, [make_raw_event(brand=b) for b in brands])
    )
    assert sorted(row.brand for row in layout.exports.read().collect()) == sorted(
        brands
    )
