"""Test the duplicate event audit, which prefilters by hash to avoid grouping every event."""

import math
import struct

import pytest
from pyspark.sql.functions import length

from shoptrail import schemas
from shoptrail.audits import lake
from tests.support import frame, make_lake_event, may, collect_sorted_rows

NON_CANONICAL_NAN = struct.unpack(">d", bytes.fromhex("7ff8000000000001"))[0]
EVENTS = [
    *[make_lake_event(event_type="purchase", price=2.5)] * 3,
    *(
        make_lake_event(price=price)
        for price in (math.nan, NON_CANONICAL_NAN, 0.0, -0.0)
    ),
    # Spark skips nulls when hashing, so these two rows have the same hash.
    make_lake_event(category_code="x", brand=None),
    make_lake_event(category_code=None, brand="x"),
    make_lake_event("2024-05-02 10:00:00"),
]
EXPECTED = [(may(1), 9, 4, 2, 5.0, 3), (may(2), 1, 0, 0, 0.0, 1)]


@pytest.mark.parametrize("few_keys", [1, 100])
def test_prefilters_duplicate_candidates_by_hash(spark, monkeypatch, few_keys):
    monkeypatch.setattr(lake, "FEW_KEYS", few_keys)
    audit_df = lake.duplicate_events(frame(spark, schemas.LAKE_EVENTS, EVENTS))
    assert "LeftSemi" in audit_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(audit_df) == EXPECTED


def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        lake, "_fingerprint", lambda events_df: length(events_df["user_id"])
    )
    assert (
        collect_sorted_rows(
            lake.duplicate_events(frame(spark, schemas.LAKE_EVENTS, EVENTS))
        )
        == EXPECTED
    )
