import csv
import io
import random

from pyspark.sql.functions import col

from shoptrail.functions.money import sum_prices
from shoptrail.functions.text import csv_value, parse_price, split_csv_line
from shoptrail.functions.times import parse_export_time, parse_feed_time, utc_date
from shoptrail.sources.scratch import create_local_df
from tests.support import parse_utc, may, collect_sorted_rows


def apply_column_function(spark, column_fn, texts):
    df = create_local_df(spark, [[text] for text in texts], "text string")
    return dict(
        collect_sorted_rows(df.select("text", column_fn(col("text")).alias("value")))
    )


def test_parse_price_rejects_non_decimal_formats(spark):
    valid = {
        "9.99": 9.99,
        " +1e2 ": 100.0,
        "-.5": -0.5,
        "7.": 7.0,
        "Infinity": float("inf"),
    }
    invalid = dict.fromkeys(
        ["12,50", "n/a", "1d", "inf", "0x10", "1 0", "1\n", "", None]
    )
    assert apply_column_function(spark, parse_price, valid | invalid) == valid | invalid


def test_parse_feed_time_accepts_only_default_format(spark):
    expected = {
        "2024-05-01 03:00:00+09:00": parse_utc("2024-04-30 18:00:00"),
        "2024-05-01 03:00:00-00:30": parse_utc("2024-05-01 03:30:00"),
        "2024-05-01 03:00:00Z": None,
        "2024-05-01 03:00:00 UTC": None,
        "2024-05-01 03:00:00": None,
        "2024-05-01T03:00:00+00:00": None,
        "2024-05-01 03:00:00.5+00:00": None,
        "2024-02-30 03:00:00+00:00": None,
        "2024-05-01 03:00:00+00:00\n": None,
    }
    assert apply_column_function(spark, parse_feed_time, expected) == expected


def test_parse_feed_time_supports_custom_pattern(spark):
    pattern = "dd.MM.yyyy HH:mmX"
    parsed = apply_column_function(
        spark, lambda text: parse_feed_time(text, pattern), ["01.05.2024 03:00Z"]
    )
    assert list(parsed.values()) == [parse_utc("2024-05-01 03:00:00")]


def test_parse_export_time_defaults_to_utc(spark):
    expected = {
        "2024-03-10 02:30:00": parse_utc("2024-03-10 02:30:00"),
        "2024-05-01T03:00:00.25Z": parse_utc("2024-05-01 03:00:00.25"),
        "2024-05-01 03:00:00 UTC": parse_utc("2024-05-01 03:00:00"),
        "2024-05-01T03:00:00-05:00": parse_utc("2024-05-01 08:00:00"),
        "2024-05-01 03:00:00 CET": None,
        "2024-05-01": None,
        "pending": None,
    }
    assert apply_column_function(spark, parse_export_time, expected) == expected


def test_dates_are_extracted_in_utc(spark):
    dates = apply_column_function(
        spark, lambda t: utc_date(parse_export_time(t)), ["2024-05-02 00:00:00"]
    )
    assert list(dates.values()) == [may(2)]


def test_csv_values_round_trip(spark):
    rng = random.Random(3)
    values = ["".join(rng.choices('ab,"\\ é', k=rng.randrange(5))) for _ in range(200)]
    records = [rng.choices(values, k=3) for _ in range(200)]
    records.append(['"' * 50_000, "x" * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = create_local_df(
        spark, enumerate(buffer.getvalue().splitlines()), "no long, line string"
    )
    fields = lines.withColumn("fields", split_csv_line(col("line")))
    parsed = fields.select(
        "no", *(csv_value(f"fields[{n}]").alias(f"f{n}") for n in range(3))
    )
    assert sorted(collect_sorted_rows(parsed)) == [
        (line_no, *(value or None for value in record))
        for line_no, record in enumerate(records)
    ]


def test_sum_prices_is_order_independent(spark):
    for prices in ([0.1, 0.2, 0.705], [0.705, 0.1, 0.2], [0.2, 0.705, 0.1]):
        df = create_local_df(spark, [[price] for price in prices], "price double")
        assert df.select(sum_prices(col("price"))).first()[0] == 1.005
