"""DuckDB SQL reference implementations of the audits, used by the tests."""

from shoptrail.plans.duckdb_sql import (
    CHECKED_FEED,
    KPIS,
    conform_facts,
    to_instant,
    minutes_between,
    utc_day,
)
from shoptrail.schemas import EVENT_COLUMNS

USABLE_PRICE = "price > 0 AND isfinite(price)"
IS_SALE = f"event_type = 'purchase' AND {USABLE_PRICE}"

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_LINE = ",".join([_FIELD] * len(EVENT_COLUMNS))
_LOCAL_TIME = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-]\d\d:\d\d"
_VALUES = ", ".join(
    f"""nullif(if(f.{name}[1] = '"', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in EVENT_COLUMNS
)

CHECKED_LINES = f"""
    WITH split AS (
        SELECT file_name, line_no, line_text, regexp_full_match(line_text, '{_LINE}') AS whole,
            regexp_extract(line_text, '^{_LINE}$', {list(EVENT_COLUMNS)}) AS f
        FROM bulk_csv_lines WHERE line_no <> 1 AND line_text <> ''),
    unquoted AS (SELECT * EXCLUDE (f), {_VALUES} FROM split),
    zoned AS (
        SELECT *, regexp_extract(event_time, '^({_LOCAL_TIME})(Z| UTC|{_OFFSET}|)$', 1) AS wall,
            coalesce(nullif(regexp_extract(event_time, '{_OFFSET}$'), ''), '+00:00') AS utc_offset
        FROM unquoted),
    timed AS (SELECT *, {to_instant("wall", "utc_offset")} AS happened FROM zoned)
    SELECT *, CASE WHEN NOT whole THEN 'malformed' WHEN event_time ISNULL THEN 'missing_time'
        WHEN happened ISNULL THEN 'bad_time' END AS reason
    FROM timed"""

BULK_BAD_LINES = f"""
    SELECT file_name, line_no, reason, line_text FROM ({CHECKED_LINES}) WHERE reason NOTNULL"""

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT batch_date, '{name}' AS column_name, count(*) AS day_rows,
        count(*) - count(v) AS missing_rows, count(DISTINCT v) AS distinct_values,
        CAST(min(length(v)) AS INT) AS min_length, CAST(max(length(v)) AS INT) AS max_length
    FROM (SELECT batch_date, nullif({name}, '') AS v FROM feed_events) GROUP BY batch_date"""
    for name in EVENT_COLUMNS
)

_FEED_VALUES = " UNION ALL ".join(
    f"SELECT batch_date, '{name}', {name}, NULL FROM feed"
    for name in ("event_type", "product_id", "category_code", "brand")
)

FEED_DISTRIBUTION_DRIFT = f"""
    WITH feed AS ({CHECKED_FEED}),
    used(day, column_name, value, price) AS ({_FEED_VALUES}
        UNION ALL SELECT batch_date, 'price', NULL, amount + 0 FROM feed WHERE isfinite(amount)),
    wanted AS (SELECT DISTINCT batch_date,
        unnest(['event_type', 'product_id', 'category_code', 'brand', 'price']) AS name FROM feed),
    sides AS (
        SELECT batch_date, name, value, price, count(*) FILTER (day = batch_date) AS own,
            count(*) FILTER (day < batch_date) AS earlier
        FROM wanted LEFT JOIN used ON name = column_name AND batch_date - day BETWEEN 0 AND 7
        GROUP BY ALL),
    gaps AS (
        SELECT *, own / sum(own) OVER whole - earlier / sum(earlier) OVER whole AS gap,
            sum(own) OVER up_to / sum(own) OVER whole
                - sum(earlier) OVER up_to / sum(earlier) OVER whole AS gap_so_far
        FROM sides WINDOW whole AS (PARTITION BY batch_date, name),
            up_to AS (PARTITION BY batch_date, name ORDER BY price))
    SELECT batch_date, name AS column_name, CAST(sum(own) AS BIGINT) AS day_rows,
        CAST(sum(earlier) AS BIGINT) AS baseline_rows,
        CASE WHEN day_rows = 0 OR baseline_rows = 0 THEN NULL
            WHEN name = 'price' THEN max(abs(gap_so_far)) ELSE sum(abs(gap)) / 2 END AS distance
    FROM gaps GROUP BY batch_date, name"""

TIME_FORMAT_AUDIT = """
    SELECT batch_date, shape, count(*) AS shape_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS share,
        shape IN ('9999-99-99 99:99:99+99:99', '9999-99-99 99:99:99-99:99') AS expected,
        min(batch_date) OVER (PARTITION BY shape) AS first_batch
    FROM (SELECT batch_date, regexp_replace(coalesce(event_time, ''), '[0-9]', '9', 'g') AS shape
          FROM feed_events)
    GROUP BY batch_date, shape"""

LATE_EVENT_AUDIT = f"""
    SELECT batch_date, days_late, count(*) AS events,
        count(*) FILTER (event_type = 'purchase') AS purchase_events,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS share
    FROM (SELECT *, CAST(batch_date - {utc_day("happened")} AS INT) AS days_late
          FROM ({CHECKED_FEED}) WHERE happened NOTNULL)
    GROUP BY batch_date, days_late"""

DUPLICATE_EVENT_AUDIT = f"""
    SELECT event_date, count(*) AS day_rows, count(*) FILTER (copy_no > 1) AS surplus_rows,
        count(*) FILTER (copy_no > 1 AND {IS_SALE}) AS surplus_purchases,
        coalesce(sum(price) FILTER (copy_no > 1 AND {IS_SALE}), 0) AS surplus_revenue,
        max(copy_no) AS max_copies
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_date, {", ".join(EVENT_COLUMNS)}) AS copy_no
        FROM lake_events)
    GROUP BY event_date"""

SHARED_SESSION_IDS = """
    SELECT event_date, user_session, user_id,
        count(*) OVER (PARTITION BY event_date, user_session) AS users, count(*) AS events,
        min(event_time) AS first_time, max(event_time) AS last_time
    FROM lake_events WHERE user_session <> '' AND user_id <> ''
    GROUP BY event_date, user_session, user_id QUALIFY users > 1"""

AUTOMATED_USERS = """
    SELECT user_id, burst AS peak_events, event_time AS peak_start, total_events,
        total_events / all_events AS traffic_share
    FROM (
        SELECT user_id, event_time, count(*) OVER () AS all_events,
            count(*) OVER (PARTITION BY user_id) AS total_events,
            count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time)
                           RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS burst
        FROM lake_events WHERE user_id NOTNULL)
    WHERE burst >= 20
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY burst DESC, event_time) = 1"""

PRICE_OUTLIERS = f"""
    WITH priced AS (FROM lake_events WHERE product_id NOTNULL AND {USABLE_PRICE})
    SELECT event_time, event_type, product_id, user_id, price, median_price,
        price / median_price AS ratio
    FROM priced JOIN (
        SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY product_id) USING (product_id)
    WHERE price > 10 * median_price OR 10 * price < median_price"""

MISSING_DAY_RUNS = """
    WITH days AS (SELECT etl_date AS day, count(*) AS sessions FROM warehouse_sessions GROUP BY 1)
    SELECT a.day + 1 AS first_missing, b.day - 1 AS last_missing,
        CAST(b.day - a.day - 1 AS INT) AS days,
        a.sessions AS sessions_before, b.sessions AS sessions_after
    FROM days a ASOF JOIN days b ON a.day < b.day WHERE b.day - a.day > 1"""

SUBSTITUTED_DAYS = """
    WITH s AS (SELECT *, count(*) OVER (PARTITION BY etl_date) AS day_rows FROM warehouse_sessions)
    SELECT a.etl_date AS earlier_date, b.etl_date AS later_date, count(*) AS matching_rows,
        a.day_rows AS earlier_rows, b.day_rows AS later_rows,
        count(*) = a.day_rows AND count(*) = b.day_rows AS identical,
        CAST(coalesce(sum(a.total_revenue), 0) AS DECIMAL(22, 2)) AS repeated_revenue
    FROM s a JOIN s b ON a.session_id = b.session_id AND a.user_id = b.user_id
        AND a.etl_date < b.etl_date AND a.event_count IS NOT DISTINCT FROM b.event_count
        AND a.purchase_count IS NOT DISTINCT FROM b.purchase_count
        AND a.total_revenue IS NOT DISTINCT FROM b.total_revenue
    GROUP BY a.etl_date, b.etl_date, a.day_rows, b.day_rows
    HAVING 2 * count(*) > a.day_rows AND 2 * count(*) > b.day_rows"""

_COMPARED = (
    "user_id device event_count purchase_count total_revenue session_start session_end"
    " session_duration_min converted"
).split()
_DIFFERING = ", ".join(
    f"if(c.{name} IS DISTINCT FROM w.{name} OR s.{name} NOTNULL AND c.{name} ISNULL,"
    f" '{name}', NULL)"
    for name in _COMPARED
)
STAGED_STORED_DIFF = f"""
    WITH once AS (
        SELECT *, count(*) OVER key AS copies FROM staged_sessions WHERE session_id NOTNULL
        WINDOW key AS (PARTITION BY etl_date, session_id) QUALIFY row_number() OVER key = 1),
    compared AS (
        SELECT etl_date, session_id, concat_ws(',', {_DIFFERING}) AS differing,
            CASE WHEN copies > 1 THEN 'repeated' WHEN w.loaded_at ISNULL THEN 'only_staged'
                WHEN copies ISNULL THEN 'only_stored' WHEN differing <> '' THEN 'changed'
            END AS change
        FROM once s JOIN ({conform_facts("FROM once")}) c USING (etl_date, session_id)
        FULL JOIN warehouse_sessions w USING (etl_date, session_id))
    SELECT etl_date, session_id, change, if(change = 'changed', differing, NULL) AS changed_columns
    FROM compared WHERE change NOTNULL AND etl_date IN (
        SELECT etl_date FROM staged_sessions INTERSECT SELECT etl_date FROM warehouse_sessions)"""

_FAULTS = {
    "missing_measure": "(total_revenue + event_count + purchase_count) ISNULL OR converted ISNULL"
    " OR (session_end - session_start) ISNULL OR session_duration_min ISNULL",
    "ends_before_start": "session_end < session_start",
    "wrong_duration": f"session_duration_min <> {minutes_between('session_start', 'session_end')}",
    "wrong_converted": "converted AND purchase_count <= 0 OR NOT converted AND purchase_count > 0",
    "more_purchases_than_events": "purchase_count > event_count",
    "negative_revenue": "total_revenue < 0",
    "revenue_without_purchase": "total_revenue <> 0 AND purchase_count = 0",
}
CONTRADICTORY_SESSIONS = " UNION ALL ".join(
    f"""SELECT etl_date, session_id, user_id, '{name}' AS fault
    FROM warehouse_sessions WHERE {condition}""" for name, condition in _FAULTS.items()
)

LOAD_DELAYS = """
    SELECT etl_date, count(*) AS session_rows, min(hours) AS first_after_hours,
        max(hours) AS last_after_hours, count(*) FILTER (hours > 6) AS overdue_rows
    FROM (SELECT etl_date, (floor(epoch(loaded_at)) - epoch(etl_date + 1)) / 3600 AS hours
          FROM warehouse_sessions)
    GROUP BY etl_date"""

HUMAN_DAILY_SUMMARY = f"""
    WITH humans AS (
        SELECT etl_date, {KPIS} FROM warehouse_sessions
        WHERE user_id NOT IN (SELECT user_id FROM ({AUTOMATED_USERS})) GROUP BY etl_date)
    SELECT * EXCLUDE (everyone) REPLACE (
            coalesce(total_sessions, 0) AS total_sessions,
            coalesce(unique_users, 0) AS unique_users),
        everyone - coalesce(total_sessions, 0) AS excluded_sessions
    FROM (SELECT etl_date, count(*) AS everyone FROM warehouse_sessions GROUP BY etl_date)
    LEFT JOIN humans USING (etl_date)"""
