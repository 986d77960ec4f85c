"""Dataset schemas. Ids are stored as strings to preserve leading zeros, as in ``007``."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def types_of(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, for deriving one schema from another."""
    return {field.name: field.dataType for field in schema}


# The fields of the shop's event files, in file order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

_TEXT_EVENT_FIELDS = dict.fromkeys(EVENT_COLUMNS, StringType())
_TYPED_EVENT_FIELDS = _TEXT_EVENT_FIELDS | {
    "event_time": TimestampType(),
    "price": DoubleType(),
}

FEED_EVENTS = schema_of(batch_date=DateType(), **_TEXT_EVENT_FIELDS)
REJECTED_EVENTS = schema_of(**types_of(FEED_EVENTS), reason=StringType())
LAKE_EVENTS = schema_of(event_date=DateType(), **_TYPED_EVENT_FIELDS)
CLEAN_EVENTS = schema_of(
    etl_date=DateType(),
    **{
        name: dtype
        for name, dtype in _TYPED_EVENT_FIELDS.items()
        if name != "user_session"
    },
    session_id=StringType(),
)

BULK_LINES = schema_of(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

SESSION_FACTS = schema_of(
    etl_date=DateType(),
    session_id=StringType(),
    user_id=StringType(),
    event_count=LongType(),
    purchase_count=LongType(),
    total_revenue=DoubleType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    session_duration_min=DoubleType(),
    converted=BooleanType(),
    device=StringType(),
    loaded_at=TimestampType(),
)

WAREHOUSE_SESSIONS = schema_of(
    session_id=StringType(),
    user_id=StringType(),
    device=StringType(),
    event_count=IntegerType(),
    purchase_count=IntegerType(),
    total_revenue=DecimalType(12, 2),
    session_start=TimestampType(),
    session_end=TimestampType(),
    session_duration_min=DecimalType(8, 2),
    converted=BooleanType(),
    etl_date=DateType(),
    loaded_at=TimestampType(),
)
WAREHOUSE_KEY = ["session_id", "etl_date"]
# Required in addition to etl_date, which comes from the partition path.
REQUIRED_COLUMNS = ("session_id", "user_id", "loaded_at")

DAILY_SUMMARY = schema_of(
    etl_date=DateType(),
    total_sessions=LongType(),
    unique_users=LongType(),
    total_events=LongType(),
    total_purchases=LongType(),
    total_revenue=DecimalType(20, 0),
    conversion_rate_pct=DecimalType(5, 2),
)

RUN_REQUESTS = schema_of(
    run_id=LongType(),
    run_date=DateType(),
    run_type=StringType(),
    requested_at=TimestampType(),
)
