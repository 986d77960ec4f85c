"""What the jobs' queries return, stated a second time as plain SQL for DuckDB.

The statements read a snapshot's tables as views. They aim to be evidently right rather than
fast, and the tests compare each query with its statement.
"""

CLOCK = "TIMESTAMPTZ '2024-05-15 02:00:00+00'"

TEXT_COLUMNS = """
    nullif(event_type, '') AS event_type, nullif(product_id, '') AS product_id,
    nullif(category_id, '') AS category_id, nullif(category_code, '') AS category_code,
    nullif(brand, '') AS brand"""
ID_COLUMNS = "nullif(user_id, '') AS user_id, nullif(user_session, '') AS user_session"


def number(text: str) -> str:
    """The number that a text denotes, or null."""
    shape = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *"
    return f"if(regexp_full_match({text}, '{shape}'), try_cast(trim({text}) AS DOUBLE), NULL)"


def to_instant(local: str, zone: str) -> str:
    """The instant of a local time at an offset such as +05:30, or null if either is impossible."""
    minutes = f"(try_cast({zone}[2:3] AS INT) * 60 + try_cast({zone}[5:6] AS INT))"
    return f"""
        CASE WHEN {local}[1:4] <> '0000' AND {local}[12:13] < '24'
              AND {zone}[5:6] < '60' AND {minutes} <= 18 * 60
        THEN timezone('UTC', try_cast({local} AS TIMESTAMP)
                             - to_minutes(if({zone}[1] = '-', -1, 1) * {minutes})) END"""


def utc_day(moment: str) -> str:
    """The UTC day of an instant."""
    return f"CAST(timezone('UTC', {moment}) AS DATE)"


def round_to_two_places(value: str, digits: int) -> str:
    """A double rounded to two places from its shortest decimal form; null if it does not fit."""
    return f"try_cast(CAST({value} AS VARCHAR) AS DECIMAL({digits}, 2))"


def price_sum(condition: str = "true") -> str:
    """The exact sum of the prices that meet a condition, as a double; 0 if there are none."""
    ordinary = "abs(price) < 1e15"
    return f"""(
        coalesce(CAST(CAST(sum(try_cast(CAST(price AS VARCHAR) AS DECIMAL(30, 9)))
            FILTER ({condition} AND {ordinary}) AS VARCHAR) AS DOUBLE), 0)
        + coalesce(sum(price) FILTER ({condition} AND NOT {ordinary}), 0))"""


def minutes_between(start: str, end: str) -> str:
    """Minutes between the whole epoch seconds of two instants, to two places."""
    return f"round((floor(epoch({end})) - floor(epoch({start}))) / 60, 2)"


_FEED_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d"

CHECKED_FEED = f"""
    SELECT *, CASE
        WHEN user_session IS NULL THEN 'no_session'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN happened IS NULL THEN 'bad_time'
        WHEN coalesce(event_type, 'purchase') = 'purchase' AND coalesce(amount, 0) <= 0
            THEN 'bad_price'
        WHEN happened > {CLOCK} THEN 'future_time' END AS reason
    FROM (
        SELECT batch_date, nullif(event_time, '') AS event_time, {TEXT_COLUMNS},
            nullif(price, '') AS price, {ID_COLUMNS}, {number("price")} AS amount,
            if(regexp_full_match(event_time, '{_FEED_TIME}'),
               {to_instant("event_time[1:19]", "event_time[20:25]")}, NULL) AS happened
        FROM feed_events)"""

PARSED_FEED = f"""
    SELECT batch_date AS etl_date, happened AS event_time, event_type, product_id, category_id,
        category_code, brand, amount AS price, user_id, user_session AS session_id, reason
    FROM ({CHECKED_FEED})"""

CLEAN_EVENTS = f"SELECT * EXCLUDE (reason) FROM ({PARSED_FEED}) WHERE reason IS NULL"

REJECTED_EVENTS = (
    f"SELECT * EXCLUDE (amount, happened) FROM ({CHECKED_FEED}) WHERE reason NOTNULL"
)


def session_facts(clean: str) -> str:
    """The session facts of a query that returns clean events."""
    return f"""
        SELECT etl_date, session_id, user_id, count(*) AS event_count,
            count(*) FILTER (event_type = 'purchase') AS purchase_count,
            {price_sum("event_type = 'purchase'")} AS total_revenue,
            min(event_time) AS session_start, max(event_time) AS session_end,
            {minutes_between("session_start", "session_end")} AS session_duration_min,
            purchase_count > 0 AS converted, CAST(NULL AS VARCHAR) AS device, {CLOCK} AS loaded_at
        FROM ({clean}) GROUP BY etl_date, session_id, user_id"""


_ANY_TIME = (
    r"^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)(?:\.\d{1,6})?(?:Z| UTC|([+-]\d\d:\d\d))?$"
)

REPLAY_REJECTED_EVENTS = f"""
    WITH split AS (
        SELECT * EXCLUDE (event_time, price), batch_date AS etl_date, user_session AS session_id,
            amount AS price, regexp_extract(event_time, '{_ANY_TIME}', 1) AS wall,
            coalesce(nullif(regexp_extract(event_time, '{_ANY_TIME}', 2), ''), '+00:00') AS shift
        FROM ({CHECKED_FEED})),
    usable AS (
        SELECT *, {to_instant("wall", "shift")} AS event_time FROM split
        WHERE session_id NOTNULL AND user_id NOTNULL AND event_time <= {CLOCK}
            AND (price > 0 OR event_type <> 'purchase'))
    SELECT * EXCLUDE (session_duration_min, converted, device, loaded_at)
    FROM (SELECT etl_date, session_id, user_id, count(*) AS recovered_events
        FROM usable WHERE reason NOTNULL GROUP BY ALL)
    JOIN ({session_facts("FROM usable")}) USING (etl_date, session_id, user_id)"""


def conform_facts(facts: str) -> str:
    """Session facts in the warehouse's types, with whether each row can be stored."""
    return f"""
        SELECT session_id, user_id, device,
            try_cast(f.event_count AS INTEGER) AS event_count,
            try_cast(f.purchase_count AS INTEGER) AS purchase_count,
            {round_to_two_places("f.total_revenue", 12)} AS total_revenue, session_start, session_end,
            {round_to_two_places("f.session_duration_min", 8)} AS session_duration_min,
            converted, etl_date, loaded_at,
            session_id NOTNULL AND user_id NOTNULL AND loaded_at NOTNULL
                AND (f.event_count ISNULL OR try_cast(f.event_count AS INTEGER) NOTNULL)
                AND (f.purchase_count ISNULL OR try_cast(f.purchase_count AS INTEGER) NOTNULL)
                AND (f.total_revenue ISNULL OR {round_to_two_places("f.total_revenue", 12)} NOTNULL)
                AND (f.session_duration_min ISNULL
                     OR {round_to_two_places("f.session_duration_min", 8)} NOTNULL)
                AS storable
        FROM ({facts}) f"""


def select_valid_days(facts: str) -> str:
    """The warehouse rows of those days on which every row can be stored and no key repeats."""
    return f"""
        SELECT * EXCLUDE (storable) FROM ({conform_facts(facts)})
        WINDOW day AS (PARTITION BY etl_date)
        QUALIFY bool_and(storable) OVER day
            AND count(DISTINCT session_id) OVER day = count(*) OVER day"""


def nearest_days(wanted: str) -> str:
    """For a query of ``run_date`` values, the lake's nearest day as ``source_date``."""
    return f"""
        SELECT run_date, (
            SELECT event_date FROM (SELECT DISTINCT event_date FROM lake_events)
            ORDER BY abs(event_date - run_date), event_date LIMIT 1) AS source_date
        FROM (SELECT DISTINCT run_date FROM ({wanted}))"""


def rebase_event_time(day: str) -> str:
    """An event's time of day, in whole seconds, on another day."""
    time_of_day = "CAST(date_trunc('second', timezone('UTC', event_time)) AS TIME)"
    return f"timezone('UTC', {day} + {time_of_day})"


def select_slices(wanted: str) -> str:
    """The lake's events moved onto each wanted day, as they come out of a CSV export."""
    return f"""
        SELECT run_date, source_date, {rebase_event_time("run_date")} AS event_time,
            {TEXT_COLUMNS}, if(isnan(price), NULL, price) AS price, {ID_COLUMNS}
        FROM ({nearest_days(wanted)}) JOIN lake_events ON event_date = source_date"""


def select_clean_slices(wanted: str) -> str:
    """The clean events among ``slices``."""
    return f"""
        SELECT *, run_date AS etl_date, user_session AS session_id FROM ({select_slices(wanted)})
        WHERE user_session NOTNULL AND user_id NOTNULL AND event_time <= {CLOCK}
            AND (price > 0 OR event_type <> 'purchase')"""


KPIS = """
    count(DISTINCT session_id) AS total_sessions, count(DISTINCT user_id) AS unique_users,
    CAST(sum(event_count) AS BIGINT) AS total_events,
    CAST(sum(purchase_count) AS BIGINT) AS total_purchases,
    CAST(sum(total_revenue) AS DECIMAL(20, 0)) AS total_revenue,
    CAST(((20000 * count(*) FILTER (converted) + count(*)) // (2 * count(*))) * 0.01
        AS DECIMAL(5, 2)) AS conversion_rate_pct"""

REQUESTED = "SELECT run_date FROM run_requests"

DROP_RATE_CHECK = f"""
    SELECT etl_date, count(batch_date) AS raw_rows,
        count(batch_date) FILTER (reason ISNULL) AS clean_rows,
        count(DISTINCT (user_session, user_id)) FILTER (batch_date NOTNULL AND reason ISNULL)
            AS sessions,
        if(raw_rows = 0, 0, (raw_rows - clean_rows) / raw_rows) AS drop_rate,
        20 * (raw_rows - clean_rows) > raw_rows AS warned
    FROM (SELECT batch_date AS etl_date FROM feed_events UNION {REQUESTED})
    LEFT JOIN ({CHECKED_FEED}) ON batch_date = etl_date
    GROUP BY etl_date"""

LAKE_PROFILE = """
    SELECT event_date, row_number() OVER (ORDER BY event_date) AS date_no, count(*) AS day_rows,
        (SELECT count(*) FROM lake_events) AS total_rows, count(*) OVER () AS total_dates
    FROM lake_events GROUP BY event_date"""

EXPORT_DAY_SLICES = f"""
    SELECT * REPLACE (
        strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S+00:00') AS event_time)
    FROM ({select_slices(REQUESTED)})"""

TRANSFORM_WHOLE_EXPORT = f"""
    SELECT * EXCLUDE (etl_date, loaded_at), etl_date, loaded_at
    FROM ({session_facts(f"SELECT * REPLACE ('2024-05' AS etl_date) FROM ({CLEAN_EVENTS})")})"""

DAILY_RUN = select_valid_days(
    session_facts(select_clean_slices("SELECT DATE '2024-05-05' AS run_date"))
)

BACKFILL_REQUESTED_DATES = f"""
    WITH facts AS ({session_facts(select_clean_slices(REQUESTED))}),
    raw AS (SELECT event_date AS source_date, count(*) AS raw_rows FROM lake_events GROUP BY 1),
    made AS (
        SELECT etl_date AS run_date, CAST(sum(event_count) AS BIGINT) AS kept, count(*) AS rolled_up
        FROM facts GROUP BY 1),
    stored AS (
        SELECT etl_date AS run_date, count(*) AS held, sum(total_revenue) AS revenue
        FROM ({select_valid_days("FROM facts")}) GROUP BY 1)
    SELECT run_date, source_date, raw_rows, coalesce(kept, 0) AS clean_rows,
        coalesce(rolled_up, 0) AS sessions, 20 * (raw_rows - clean_rows) > raw_rows AS warned,
        if(kept NOTNULL AND held ISNULL, 'refused', 'loaded') AS status,
        coalesce(held, 0) AS rows_stored,
        CAST(coalesce(revenue, 0) AS DECIMAL(22, 2)) AS revenue_stored
    FROM ({nearest_days(REQUESTED)}) JOIN raw USING (source_date)
    LEFT JOIN made USING (run_date) LEFT JOIN stored USING (run_date)"""

PRIMARY_KEY_VIOLATIONS = """
    SELECT etl_date, session_id, count(*) AS staged_rows, count(DISTINCT user_id) AS staged_users,
        EXISTS (FROM warehouse_sessions w
                WHERE w.etl_date = s.etl_date AND w.session_id = s.session_id) AS already_stored
    FROM staged_sessions s WHERE session_id NOTNULL GROUP BY etl_date, session_id
    HAVING staged_rows > 1 OR (etl_date, session_id) IN (
        SELECT (etl_date, session_id) FROM warehouse_sessions)"""

_BROKEN_RULES = {
    ("session_id", "not_null"): "session_id ISNULL",
    ("user_id", "not_null"): "user_id ISNULL",
    ("loaded_at", "not_null"): "loaded_at ISNULL",
    ("event_count", "fits"): "event_count NOT BETWEEN -2147483648 AND 2147483647",
    ("purchase_count", "fits"): "purchase_count NOT BETWEEN -2147483648 AND 2147483647",
    ("total_revenue", "fits"): "abs(total_revenue) >= CAST('9999999999.995' AS DOUBLE)",
    (
        "session_duration_min",
        "fits",
    ): "abs(session_duration_min) >= CAST('999999.995' AS DOUBLE)",
}
COLUMN_CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT etl_date, '{column}' AS column_name, '{rule}' AS rule,
        count(*) FILTER ({broken}) AS violations, count(*) AS checked_rows
    FROM staged_sessions GROUP BY etl_date"""
    for (column, rule), broken in _BROKEN_RULES.items()
)

VALIDATE_LOAD = f"""
    SELECT *, rows_stored - rows_sent AS difference, rows_stored = rows_sent AS ok
    FROM (
        SELECT etl_date,
            (SELECT count(*) FROM staged_sessions s WHERE s.etl_date = d.etl_date) AS rows_sent,
            (SELECT count(*) FROM warehouse_sessions w WHERE w.etl_date = d.etl_date) AS rows_stored
        FROM (SELECT etl_date FROM staged_sessions UNION {REQUESTED}) d)"""

LOAD_SQL_DATABASE = select_valid_days("FROM staged_sessions")

DAILY_SUMMARY = f"SELECT etl_date, {KPIS} FROM warehouse_sessions GROUP BY etl_date"

LATEST_7_DAYS = (
    f"SELECT * EXCLUDE (total_events) FROM ({DAILY_SUMMARY}) ORDER BY 1 DESC LIMIT 7"
)

LATEST_10_DAYS = f"{DAILY_SUMMARY} ORDER BY etl_date DESC LIMIT 10"

SESSIONS_ON_DATE = """
    SELECT * FROM warehouse_sessions WHERE etl_date = '2024-04-13' ORDER BY session_id LIMIT 5"""

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, etl_date AS time, CAST({metric} AS DECIMAL(22, 2)) AS value
    FROM ({DAILY_SUMMARY})"""
    for metric in (
        "total_sessions",
        "conversion_rate_pct",
        "total_revenue",
        "unique_users",
    )
)

DATABASE_SUMMARY_VIEW = f"""
    SELECT etl_date, {KPIS}, row_number() OVER (ORDER BY etl_date DESC) <= 7 AS in_latest_7
    FROM warehouse_sessions GROUP BY etl_date"""
