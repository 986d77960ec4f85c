"""Warehouse type and constraint checks, run in Spark before any data is written."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shoptrail import schemas
from shoptrail.schemas import REQUIRED_COLUMNS, WAREHOUSE_KEY

SIZED_COLUMNS = (
    "event_count",
    "purchase_count",
    "total_revenue",
    "session_duration_min",
)


def warehouse_cast_sql(column: str) -> str:
    """Build a SQL cast to the warehouse type: rounded half away from zero, null on overflow."""
    return f"try_cast({column} AS {schemas.WAREHOUSE_SESSIONS[column].dataType.simpleString()})"


# Column name -> (rule name, SQL predicate that is true when a staged row violates the rule).
COLUMN_RULES = {
    **{name: ("not_null", f"{name} IS NULL") for name in REQUIRED_COLUMNS},
    **{
        name: ("fits", f"{name} IS NOT NULL AND {warehouse_cast_sql(name)} IS NULL")
        for name in SIZED_COLUMNS
    },
}


def with_load_time(staged: DataFrame, now: datetime) -> DataFrame:
    """Add a ``loaded_at`` column with the current load time, unless it already exists."""
    return (
        staged
        if "loaded_at" in staged.columns
        else staged.withColumn("loaded_at", lit(now))
    )


def conform(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast staged sessions to the warehouse schema, followed by any ``extra_columns``.

    Values that do not fit their type become null, so validate the constraints first.
    """
    columns = (
        f"{warehouse_cast_sql(name)} AS {name}"
        for name in schemas.WAREHOUSE_SESSIONS.names
    )
    return staged.selectExpr(*columns, *extra_columns)


def with_violation_reason(staged: DataFrame) -> DataFrame:
    """Add the first column rule that a row violates as ``reason``, such as ``user_id:not_null``."""
    cases = " ".join(
        f"WHEN {cond} THEN '{name}:{rule}'"
        for name, (rule, cond) in COLUMN_RULES.items()
    )
    return staged.withColumn("reason", expr(f"CASE {cases} END"))


def count_column_violations(staged: DataFrame) -> DataFrame:
    """Count rule violations in the staged rows per day and validated column."""
    per_day = staged.groupBy("etl_date").agg(
        expr("count(*) AS checked_rows"),
        *(
            expr(f"count_if({cond}) AS {name}")
            for name, (_, cond) in COLUMN_RULES.items()
        ),
    )
    stack_args = ", ".join(
        f"'{name}', '{rule}', {name}" for name, (rule, _) in COLUMN_RULES.items()
    )
    return per_day.selectExpr(
        "etl_date",
        f"stack({len(COLUMN_RULES)}, {stack_args}) AS (column_name, rule, violations)",
        "checked_rows",
    )


def find_key_violations(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Find keys that would make an append fail: duplicated in staging or already stored."""
    staged_keys = (
        staged.filter("session_id IS NOT NULL")
        .groupBy("etl_date", "session_id")
        .agg(
            expr("count(*) AS staged_rows"),
            expr("count(DISTINCT user_id) AS staged_users"),
        )
    )
    stored_keys = stored.selectExpr(*WAREHOUSE_KEY, "true AS already_stored")
    return (
        staged_keys.join(stored_keys, ["etl_date", "session_id"], "left")
        .fillna({"already_stored": False})
        .filter("staged_rows > 1 OR already_stored")
    )


def count_daily_violations(
    staged: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Compute ``rows_staged`` and counts of each violation type per staged day, in one pass.

    The result has a count per validated column, plus ``repeated_keys`` and ``stored_keys``. Omit
    ``stored`` when the staged days will overwrite existing data.
    """
    per_key = staged.groupBy(*WAREHOUSE_KEY).agg(
        expr("count(*) AS copies"),
        *(
            expr(f"count_if({cond}) AS bad_{name}")
            for name, (_, cond) in COLUMN_RULES.items()
        ),
    )
    if stored is None:
        per_key = per_key.withColumn("is_stored", lit(False))
    else:
        stored_keys = stored.selectExpr(*WAREHOUSE_KEY, "true AS is_stored")
        per_key = per_key.join(stored_keys, WAREHOUSE_KEY, "left")
    return per_key.groupBy("etl_date").agg(
        expr("sum(copies) AS rows_staged"),
        *(expr(f"sum(bad_{name}) AS {name}") for name in COLUMN_RULES),
        expr("count_if(copies > 1 AND session_id IS NOT NULL) AS repeated_keys"),
        expr("count_if(is_stored) AS stored_keys"),
    )


def reconcile(
    sent: DataFrame, stored: DataFrame, expected_days: DataFrame | None = None
) -> DataFrame:
    """Compare sent and stored row counts for each day that was sent or is in ``expected_days``.

    Only counts are compared, so a day that is empty on both sides passes.
    """
    counts = sent.selectExpr(
        "etl_date", "1 AS sent", "0 AS stored", "true AS listed"
    ).union(stored.selectExpr("etl_date", "0", "1", "false"))
    if expected_days is not None:
        counts = counts.union(expected_days.selectExpr("etl_date", "0", "0", "true"))
    return (
        counts.groupBy("etl_date")
        .agg(
            expr("sum(sent) AS rows_sent"),
            expr("sum(stored) AS rows_stored"),
            expr("bool_or(listed) AS listed"),
        )
        .filter("listed")
        .selectExpr(
            "etl_date",
            "rows_sent",
            "rows_stored",
            "rows_stored - rows_sent AS difference",
            "rows_stored = rows_sent AS ok",
        )
    )
