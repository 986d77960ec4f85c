"""Helpers for building test data and comparing results against DuckDB."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from shoptrail import schemas
from shoptrail.sources.scratch import create_local_df
from shoptrail.sources.tables import FrameByDay

CSV_HEADER = ",".join(schemas.EVENT_COLUMNS)

TABLE_SCHEMAS = {
    "lake_events": schemas.LAKE_EVENTS,
    "feed_events": schemas.FEED_EVENTS,
    "bulk_csv_lines": schemas.BULK_LINES,
    "warehouse_sessions": schemas.WAREHOUSE_SESSIONS,
    "staged_sessions": schemas.SESSION_FACTS,
    "run_requests": schemas.RUN_REQUESTS,
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def describe_table_diff(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch, if any, ignoring row order and floating-point noise."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            exact_values = [
                _text(value) for name, value in row.items() if name not in float_columns
            ]
            return exact_values, [
                _format_rounded_float(row[name]) for name in sorted(float_columns)
            ]

        return sorted(table.to_pylist(), key=sort_key)

    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if not all(
            _values_match(row[name], expected_row[name], name in float_columns)
            for name in row
        ):
            return f"{row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    return (
        None
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    )


def _text(value: object) -> str:
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _format_rounded_float(value: float | None) -> str:
    return "" if value is None else f"{value + 0.0:.5e}"


def _values_match(actual: object, expected: object, is_float: bool) -> bool:
    if not is_float or actual is None or expected is None:
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of running ``sql`` on the snapshot in DuckDB."""
    diff = describe_table_diff(
        df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
    assert diff is None, diff


def parse_utc(text: str) -> datetime:
    """A UTC instant from ``2024-05-01 10:00:00``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def may(day: int) -> date:
    """Return the given day of May 2024 as a date."""
    return date(2024, 5, day)


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


def make_raw_event(**overrides: object) -> dict:
    """Build a valid daily feed row, with optional field overrides."""
    return {
        "batch_date": may(1),
        "event_time": "2024-05-01 10:00:00+00:00",
        "event_type": "view",
        "product_id": "p1",
        "category_id": "c1",
        "category_code": "garden.hose",
        "brand": "acme",
        "price": "9.99",
        "user_id": "u1",
        "user_session": "s1",
    } | overrides


def make_lake_event(
    time: str | datetime = "2024-05-01 10:00:00", **overrides: object
) -> dict:
    """Build a valid lake event row, with optional field overrides."""
    event_time = parse_utc(time) if isinstance(time, str) else time
    typed_fields = {
        "event_date": event_time.date(),
        "event_time": event_time,
        "price": 9.99,
    }
    return make_raw_event(**typed_fields | overrides)


def create_large_events_df(
    spark: SparkSession, start_id: int, num_rows: int
) -> DataFrame:
    """Create unordered lake events within one hour, one per user and 800 bytes each in Parquet."""
    column_exprs = {
        "event_time": "timestampadd(SECOND, int(id * 7919 % 3600), event_time)",
        "user_id": "string(id)",
        "brand": "array_join(transform(sequence(1, 6), n -> sha2(concat(id, ' ', n), 512)), '')",
    }
    template_df = frame(spark, schemas.LAKE_EVENTS, [make_lake_event()]).hint(
        "broadcast"
    )
    events_df = spark.range(start_id, start_id + num_rows, numPartitions=1).crossJoin(
        template_df
    )
    return events_df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in template_df.columns)
    )


def make_staged_session(**overrides: object) -> dict:
    """Build a valid session facts row, with optional field overrides."""
    return {
        "etl_date": may(1),
        "session_id": "s1",
        "user_id": "u1",
        "event_count": 2,
        "purchase_count": 1,
        "total_revenue": 10.0,
        "session_start": parse_utc("2024-05-01 10:00:00"),
        "session_end": parse_utc("2024-05-01 10:05:00"),
        "session_duration_min": 5.0,
        "converted": True,
        "loaded_at": parse_utc("2024-05-02 02:00:00"),
    } | overrides


def make_stored_session(**overrides: object) -> dict:
    """Build a valid warehouse session row, with optional field overrides."""
    row = make_staged_session(**overrides)
    for name in ("total_revenue", "session_duration_min"):
        row[name] = None if row[name] is None else Decimal(f"{row[name]:.2f}")
    return row


def list_parquet_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Spark uses new file names on every write."""
    return set(Path(directory).rglob("*.parquet"))


def create_daily_source(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> FrameByDay:
    """Create a daily source from rows, keyed by the first date column in the schema."""
    date_column = next(
        field.name for field in schema if isinstance(field.dataType, DateType)
    )
    return FrameByDay(frame(spark, schema, rows), date_column)
