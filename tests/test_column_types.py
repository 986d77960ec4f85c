"""Test type inference for extra columns during ingestion."""

from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql.functions import col
from shoptrail.functions.value_types import (
    TYPES,
    common_type,
    compatible_type_mask,
    narrowest_type,
)
from shoptrail.plans.export import export_days
from shoptrail.sources.scratch import create_local_df
from tests.support import parse_utc

SAMPLE_VALUES_BY_TYPE = {
    "void": [None],
    "bigint": ["0", "007", "+7", "-9223372036854775808", "9223372036854775807"],
    "double": ["9223372036854775808", "1.", ".5", "-1.50", "1e3", "2E-3"],
    "boolean": ["true", "false"],
    "date": ["2024-02-29"],
    "timestamp": ["2024-03-10 02:30:00"],
    "string": [
        " 1",
        "1\n",
        "1,5",
        "12d",
        "NaN",
        "True",
        "١",
        "2023-02-29",
        "2024-05-01 24:00:00",
    ],
}


def test_infers_narrowest_compatible_type(spark):
    rows = [
        (text, data_type)
        for data_type, texts in SAMPLE_VALUES_BY_TYPE.items()
        for text in texts
    ]
    values_df = create_local_df(spark, rows, "text string, kind string")
    type_masks = (
        compatible_type_mask(name, col("text")) for name in ("size", "Order_ID")
    )
    for text, data_type, value_mask, id_mask in values_df.select(
        "*", *type_masks
    ).collect():
        assert (text, narrowest_type([value_mask]), narrowest_type([id_mask])) == (
            text,
            data_type,
            "string",
        )


def test_common_type_is_commutative_and_associative():
    for data_types in product(TYPES, repeat=3):
        assert reduce(
            lambda acc, x: common_type([x, acc]), data_types, "void"
        ) == common_type(data_types)
    assert common_type(["bigint", "double"]) == "double"
    assert common_type(["date", "timestamp"]) == "timestamp"
    assert (
        common_type(["bigint", "boolean"])
        == common_type(["date", "double"])
        == "string"
    )
