"""DuckDB reference queries that give the expected output of each step for the tests."""

from shoptrail.audits.duckdb_sql import CHECKED_LINES
from shoptrail.plans import duckdb_sql as jobs

NORMALIZE_UTC = f"""
    SELECT file_name, line_no, happened AS event_time FROM ({CHECKED_LINES}) WHERE reason ISNULL"""
DERIVE_EVENT_DATE = (
    f"SELECT *, {jobs.utc_day('event_time')} AS event_date FROM ({NORMALIZE_UTC})"
)
LAKE_WRITE_BY_DATE = "SELECT * FROM lake_events"
LAKE_LIST_DATES = "SELECT DISTINCT event_date FROM lake_events"
LAKE_READ_DATE = f"SELECT * FROM lake_events WHERE event_date IN ({jobs.REQUESTED})"
NEAREST_DATE = jobs.nearest_days(jobs.REQUESTED)
REBASE_EVENT_DATE = f"""
    SELECT event_time, {jobs.rebase_event_time("DATE '2024-05-15'")} AS moved_time FROM lake_events"""
SLICE_WITH_FALLBACK = f"""
    SELECT * EXCLUDE (event_date) REPLACE (
        {jobs.rebase_event_time("batch_date")} AS event_time, if(isnan(price), NULL, price) AS price)
    FROM ({NEAREST_DATE}) AS days(batch_date) JOIN lake_events ON event_date = source_date"""
CSV_EXPORT_DAY = """
    SELECT event_date AS batch_date, count(*) AS exported_rows FROM lake_events GROUP BY 1"""

RENAME_SESSION = f"SELECT * EXCLUDE (reason) FROM ({jobs.PARSED_FEED})"
CAST_PRICE = f"""
    SELECT batch_date AS etl_date, price AS text, amount AS price FROM ({jobs.CHECKED_FEED})"""
PARSE_EVENT_TIME = f"""
    SELECT batch_date AS etl_date, event_time AS text, happened AS event_time
    FROM ({jobs.CHECKED_FEED})"""
FILTER_NULL_SESSION = f"{RENAME_SESSION} WHERE session_id NOTNULL"
FILTER_NULL_USER = f"{RENAME_SESSION} WHERE user_id NOTNULL"
FILTER_BAD_TIME = f"{RENAME_SESSION} WHERE event_time NOTNULL"
FILTER_BAD_PRICE = (
    f"{RENAME_SESSION} WHERE NOT (event_type = 'purchase' AND price <= 0)"
)
FILTER_FUTURE_TIME = f"{RENAME_SESSION} WHERE event_time <= {jobs.CLOCK}"
STAGE_COUNTS = f"""
    SELECT etl_date, raw_rows, clean_rows, sessions FROM ({jobs.DROP_RATE_CHECK})
    WHERE raw_rows > 0"""
CLEAN_WRITE_BY_TYPE = jobs.CLEAN_EVENTS

SESSION_STATS = jobs.session_facts(jobs.CLEAN_EVENTS)
_PER_SESSION = "SELECT etl_date, session_id, user_id, {} FROM ({})"
SESSION_EVENT_COUNT = _PER_SESSION.format("event_count", SESSION_STATS)
SESSION_PURCHASE_COUNT = _PER_SESSION.format("purchase_count", SESSION_STATS)
SESSION_REVENUE = _PER_SESSION.format("total_revenue", SESSION_STATS)
SESSION_BOUNDS = _PER_SESSION.format("session_start, session_end", SESSION_STATS)
SESSION_DURATION = _PER_SESSION.format("session_duration_min", SESSION_STATS)
SESSION_CONVERTED = _PER_SESSION.format("converted", SESSION_STATS)
SESSION_AUDIT_COLUMNS = _PER_SESSION.format("device, loaded_at", SESSION_STATS)
SESSIONS_WRITE = SESSION_STATS

WAREHOUSE_CONFORM = (
    f"SELECT * EXCLUDE (storable) FROM ({jobs.conform_facts('FROM staged_sessions')})"
)
PRIMARY_KEY_CHECK = f"""
    SELECT etl_date, count(*) FILTER (staged_rows > 1) AS repeated_keys,
        count(*) FILTER (already_stored) AS stored_keys
    FROM (SELECT DISTINCT etl_date FROM staged_sessions)
    LEFT JOIN ({jobs.PRIMARY_KEY_VIOLATIONS}) USING (etl_date) GROUP BY etl_date"""
COLUMN_CONSTRAINT_CHECK = f"""
    SELECT * FROM (
        PIVOT ({jobs.COLUMN_CONSTRAINT_VIOLATIONS})
        ON column_name IN ('session_id', 'user_id', 'loaded_at', 'event_count', 'purchase_count',
                           'total_revenue', 'session_duration_min')
        USING max(violations) GROUP BY etl_date)"""
WAREHOUSE_LOAD = jobs.select_valid_days("FROM staged_sessions")
LOAD_RECONCILIATION = f"""
    SELECT * EXCLUDE (ok) FROM ({jobs.VALIDATE_LOAD}) WHERE rows_sent > 0 AND NOT ok"""
WAREHOUSE_SCAN = "SELECT * FROM warehouse_sessions"

DAILY_DISTINCT_COUNTS = (
    f"SELECT etl_date, total_sessions, unique_users FROM ({jobs.DAILY_SUMMARY})"
)
DAILY_TOTALS = (
    f"SELECT etl_date, total_events, total_purchases FROM ({jobs.DAILY_SUMMARY})"
)
DAILY_REVENUE = f"SELECT etl_date, total_revenue FROM ({jobs.DAILY_SUMMARY})"
DAILY_CONVERSION_RATE = (
    f"SELECT etl_date, conversion_rate_pct FROM ({jobs.DAILY_SUMMARY})"
)
SESSIONS_SERIES = f"SELECT etl_date AS time, total_sessions FROM ({jobs.DAILY_SUMMARY})"
CONVERSION_SERIES = (
    f"SELECT etl_date AS time, conversion_rate_pct FROM ({jobs.DAILY_SUMMARY})"
)
REVENUE_SERIES = f"SELECT etl_date AS time, total_revenue FROM ({jobs.DAILY_SUMMARY})"
USERS_SERIES = f"SELECT etl_date AS time, unique_users FROM ({jobs.DAILY_SUMMARY})"
