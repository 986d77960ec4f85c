"""DuckDB reference queries used by the tests to verify the exact (non-approximate) analyses.

These queries self-join entire groups and sort each user's full history, which the Spark
implementations avoid.
"""

from shoptrail.audits.duckdb_sql import IS_SALE, USABLE_PRICE
from shoptrail.plans.duckdb_sql import KPIS, minutes_between, price_sum, utc_day

_REVENUE = "CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(22, 2))"
_SESSION = "event_date, user_session, user_id"
_IN_SESSION = "user_session NOTNULL AND user_id NOTNULL"
_USER_WEEKS = "SELECT *, CAST(date_trunc('week', etl_date) AS DATE) AS week FROM warehouse_sessions"


def _date_series_sql(start: str, end: str, step_days: int) -> str:
    return f"CAST(unnest(generate_series({start}, {end}, INTERVAL {step_days} DAY)) AS DATE)"


PERIOD_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, CAST(min({start}) AS DATE) AS period_start,
        count(DISTINCT etl_date) AS loaded_days, {KPIS}
    FROM warehouse_sessions GROUP BY {period}"""
    for grain, start, period in (
        ("week", "date_trunc('week', etl_date)", "date_trunc('week', etl_date)"),
        ("month", "date_trunc('month', etl_date)", "date_trunc('month', etl_date)"),
        ("all", "etl_date", "etl_date NOTNULL"),
    )
)

ROLLING_ACTIVE_USERS = f"""
    SELECT report_date, count(DISTINCT user_id) FILTER (etl_date = report_date) AS users_1d,
        count(DISTINCT user_id) FILTER (etl_date > report_date - 7) AS users_7d,
        count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
    FROM (SELECT {_date_series_sql("min(etl_date)", "max(etl_date)", 1)} AS report_date
          FROM warehouse_sessions)
    LEFT JOIN warehouse_sessions ON etl_date BETWEEN report_date - 27 AND report_date
    GROUP BY report_date"""

KPI_TRENDS = f"""
    WITH days AS (SELECT etl_date, {_REVENUE} AS revenue FROM warehouse_sessions GROUP BY 1)
    SELECT d.etl_date, d.revenue, avg(e.revenue) FILTER (e.etl_date > d.etl_date - 7) AS average_7d,
        CAST(d.revenue AS DOUBLE) / nullif(max(e.revenue) FILTER (e.etl_date = d.etl_date - 7), 0)
            AS week_ratio,
        CAST(sum(e.revenue) FILTER (e.etl_date >= date_trunc('month', d.etl_date))
            AS DECIMAL(22, 2)) AS month_to_date
    FROM days d JOIN days e ON e.etl_date <= d.etl_date GROUP BY d.etl_date, d.revenue"""

DAILY_KPI_ANOMALIES = f"""
    WITH metrics AS (
        SELECT etl_date, unnest(['sessions', 'users', 'revenue']) AS metric,
            unnest(CAST([count(*), count(DISTINCT user_id), {_REVENUE}] AS DOUBLE[])) AS value
        FROM warehouse_sessions GROUP BY etl_date)
    SELECT d.etl_date, d.metric, d.value, CAST(count(e.value) AS INT) AS history_days,
        if(history_days >= 3, median(e.value), NULL) AS baseline,
        if(baseline > 0, d.value / baseline, NULL) AS ratio,
        coalesce(ratio > 1.5 OR ratio < 0.6, false) AS anomalous
    FROM metrics d LEFT JOIN metrics e
        ON e.metric = d.metric AND d.etl_date - e.etl_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY d.etl_date, d.metric, d.value"""

STITCH_MIDNIGHT_SESSIONS = f"""
    WITH firsts AS (
        SELECT session_id, user_id, etl_date AS first_date FROM warehouse_sessions
        EXCEPT SELECT session_id, user_id, etl_date + 1 FROM warehouse_sessions)
    SELECT w.session_id, w.user_id, first_date, max(etl_date) AS last_date, count(*) AS day_rows,
        CAST(coalesce(sum(event_count), 0) AS BIGINT) AS event_count,
        CAST(coalesce(sum(purchase_count), 0) AS BIGINT) AS purchase_count,
        {_REVENUE} AS total_revenue,
        min(session_start) AS session_start, max(session_end) AS session_end,
        {minutes_between("min(session_start)", "max(session_end)")} AS session_duration_min,
        coalesce(bool_or(converted), false) AS converted
    FROM warehouse_sessions w ASOF JOIN firsts f
        ON w.session_id = f.session_id AND w.user_id = f.user_id AND etl_date >= first_date
    GROUP BY w.session_id, w.user_id, first_date"""

SESSION_ENGAGEMENT = """
    SELECT etl_date, coalesce(converted, false) AS converted, count(*) AS sessions,
        avg(CAST(event_count = 1 AS INT)) AS bounce_rate, avg(event_count) AS mean_events,
        quantile_cont(CAST(session_duration_min AS DOUBLE), 0.5) AS p50_min,
        quantile_cont(CAST(session_duration_min AS DOUBLE), 0.9) AS p90_min,
        quantile_cont(CAST(session_duration_min AS DOUBLE), 0.99) AS p99_min
    FROM warehouse_sessions GROUP BY 1, 2"""

HOUR_OF_WEEK_TRAFFIC = f"""
    SELECT CAST(d AS INT) AS weekday, CAST(h AS INT) AS hour_of_day, count(session_id) AS sessions,
        count(DISTINCT user_id) AS users, {_REVENUE} AS revenue,
        count(*) FILTER (converted) / nullif(sessions, 0) AS conversion_rate
    FROM (SELECT n // 24 + 1 AS d, n % 24 AS h FROM range(168) AS hours(n))
    LEFT JOIN warehouse_sessions ON isodow(timezone('UTC', session_start)) = d
        AND hour(timezone('UTC', session_start)) = h
    GROUP BY d, h"""

PEAK_CONCURRENT_SESSIONS = f"""
    WITH spans AS (FROM warehouse_sessions WHERE session_end >= session_start),
    starts AS (SELECT session_start AS moment, count(*) AS started FROM spans GROUP BY 1),
    counted AS (
        SELECT moment, started, count(*) AS open_sessions
        FROM starts JOIN spans ON moment BETWEEN session_start AND session_end GROUP BY ALL)
    SELECT {utc_day("moment")} AS start_date, CAST(sum(started) AS BIGINT) AS sessions_started,
        max(open_sessions) AS peak_sessions,
        first(moment ORDER BY open_sessions DESC, moment) AS peak_time
    FROM counted GROUP BY 1"""

USER_GROWTH_ACCOUNTING = f"""
    WITH weeks AS (SELECT user_id, list(DISTINCT week) AS active FROM ({_USER_WEEKS}) GROUP BY 1),
    states AS (
        SELECT week_start, week_start IN active AS now, week_start - 7 IN active AS before,
            list_min(active) = week_start AS is_first
        FROM (SELECT {_date_series_sql("min(week)", "max(week)", 7)} AS week_start FROM ({_USER_WEEKS}))
        JOIN weeks ON list_min(active) <= week_start)
    SELECT week_start, count(*) FILTER (now) AS active_users,
        count(*) FILTER (is_first) AS new_users, count(*) FILTER (now AND before) AS retained_users,
        count(*) FILTER (now AND NOT before AND NOT is_first) AS returned_users,
        count(*) FILTER (before AND NOT now) AS lost_users
    FROM states GROUP BY week_start"""

RETENTION_COHORTS = f"""
    WITH s AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM ({_USER_WEEKS})),
    cells AS (
        SELECT cohort_week, {_date_series_sql("cohort_week", "(SELECT max(week) FROM s)", 7)} AS shown
        FROM (SELECT DISTINCT cohort_week FROM s))
    SELECT cohort_week, CAST((shown - cohort_week) // 7 AS INT) AS week_no,
        count(DISTINCT user_id) AS cohort_users,
        count(DISTINCT user_id) FILTER (week = shown) AS active_users,
        active_users / cohort_users AS retention,
        CAST(coalesce(sum(total_revenue) FILTER (week = shown), 0) AS DECIMAL(22, 2)) AS revenue,
        coalesce(sum(total_revenue) FILTER (week <= shown), 0) / cohort_users AS revenue_per_user
    FROM cells JOIN s USING (cohort_week) GROUP BY cohort_week, shown"""

USER_LIFETIME_PROFILE = f"""
    SELECT user_id, min(etl_date) AS first_date, max(etl_date) AS last_date,
        count(DISTINCT etl_date) AS active_days, count(*) AS session_rows,
        CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total_events,
        CAST(coalesce(sum(purchase_count), 0) AS BIGINT) AS total_purchases,
        {_REVENUE} AS total_revenue, bought AS first_purchase_date,
        if(bought ISNULL, NULL, count(*) FILTER (etl_date < bought)) AS sessions_before_purchase,
        CAST(nullif(max(gap), 0) AS INT) AS longest_gap_days
    FROM (SELECT *, min(etl_date) FILTER (converted) OVER (PARTITION BY user_id) AS bought,
              etl_date - lag(etl_date) OVER (PARTITION BY user_id ORDER BY etl_date) AS gap
          FROM warehouse_sessions)
    GROUP BY user_id, bought"""

RFM_SCORES = f"""
    SELECT *,
        CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT)
            AS r_score,
        CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INT) AS f_score,
        CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT) AS m_score
    FROM (
        SELECT user_id,
            CAST((SELECT max(etl_date) FROM warehouse_sessions) - max(etl_date) AS INT)
                AS recency_days,
            count(*) AS frequency, {_REVENUE} AS monetary
        FROM warehouse_sessions WHERE converted GROUP BY user_id)"""

REVENUE_CONCENTRATION = f"""
    SELECT user_id, revenue, revenue_rank,
        CAST(at_least AS DOUBLE) / everything AS cumulative_share,
        CASE WHEN at_least - equal < 0.8 * everything THEN 'A'
            WHEN at_least - equal < 0.95 * everything THEN 'B' ELSE 'C' END AS tier
    FROM (
        SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
            sum(revenue) OVER (ORDER BY revenue DESC) AS at_least,
            sum(revenue) OVER (PARTITION BY revenue) AS equal, sum(revenue) OVER () AS everything
        FROM (SELECT user_id, {_REVENUE} AS revenue FROM warehouse_sessions GROUP BY user_id)
        WHERE revenue > 0)"""

PURCHASE_FUNNEL = f"""
    WITH viewed AS (
        SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY {_SESSION}) AS v
        FROM lake_events WHERE {_IN_SESSION}),
    sessions AS (
        SELECT event_date, min(v) AS v,
            min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed.v) AS c,
            max(event_time) FILTER (event_type = 'purchase') AS p
        FROM viewed GROUP BY {_SESSION})
    SELECT event_date, count(*) AS sessions, count(v) AS viewed, count(c) AS carted,
        count(*) FILTER (p >= c) AS purchased, count(p) - purchased AS other_purchased
    FROM sessions GROUP BY event_date"""

ABANDONED_CARTS = """
    WITH carts AS (
        SELECT event_date, user_id, product_id, event_time AS carted_at,
            max(price) FILTER (isfinite(price)) AS price
        FROM lake_events WHERE event_type = 'cart' AND user_id NOTNULL AND product_id NOTNULL
        GROUP BY event_date, user_id, product_id, event_time
        QUALIFY carted_at = max(carted_at) OVER (PARTITION BY event_date, user_id, product_id))
    SELECT c.*, (
        SELECT min(event_time) FROM lake_events e
        WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND event_type = 'purchase'
            AND event_time > carted_at + INTERVAL 24 HOUR) AS bought_later_at
    FROM carts c WHERE NOT EXISTS (
        FROM lake_events e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
            AND event_type IN ('purchase', 'remove_from_cart')
            AND event_time BETWEEN carted_at AND carted_at + INTERVAL 24 HOUR)"""

INACTIVITY_SESSIONS = f"""
    WITH paused AS (
        SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
            OVER (PARTITION BY user_id ORDER BY event_time) AS pause
        FROM lake_events WHERE user_id NOTNULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause ISNULL OR pause > 1800000000)
            OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
        FROM paused)
    SELECT user_id, visit_no, min(event_time) AS visit_start, max(event_time) AS visit_end,
        count(*) AS events, count(*) FILTER ({IS_SALE}) AS purchases,
        {price_sum(IS_SALE)} AS revenue, count(DISTINCT user_session) AS source_sessions
    FROM numbered GROUP BY user_id, visit_no"""

PURCHASE_ATTRIBUTION = f"""
    WITH sales AS (
        SELECT user_id, product_id, event_time AS purchased_at, count(*) AS units,
            {price_sum()} AS revenue
        FROM lake_events WHERE {IS_SALE} AND user_id NOTNULL AND product_id NOTNULL
        GROUP BY user_id, product_id, event_time)
    SELECT s.*, count(event_time) AS views,
        min(event_time) AS first_view_at, max(event_time) AS last_view_at,
        first(user_session ORDER BY event_time DESC, user_session DESC NULLS LAST)
            AS last_view_session
    FROM sales s LEFT JOIN (FROM lake_events WHERE event_type = 'view') v
        ON v.user_id = s.user_id AND v.product_id = s.product_id
        AND event_time BETWEEN purchased_at - INTERVAL 168 HOUR AND purchased_at
    GROUP BY ALL"""

TOP_SESSION_PATHS = f"""
    WITH steps AS (
        SELECT *,
            list_position(['view', 'cart', 'remove_from_cart', 'purchase'], event_type) AS kind
        FROM lake_events WHERE {_IN_SESSION} AND kind NOTNULL),
    turns AS (
        FROM (SELECT DISTINCT {_SESSION}, event_time, kind, event_type FROM steps)
        QUALIFY kind IS DISTINCT FROM
            lag(kind) OVER (PARTITION BY {_SESSION} ORDER BY event_time, kind)),
    paths AS (
        SELECT string_agg(event_type, '>' ORDER BY event_time, kind) AS path
        FROM turns GROUP BY {_SESSION})
    SELECT path, CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INT) AS path_rank,
        count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
    FROM paths GROUP BY path QUALIFY path_rank <= 50"""

CATEGORY_ROLLUP = f"""
    WITH split AS (
        SELECT *, string_split(nullif(category_code, ''), '.') AS parts FROM lake_events),
    levels AS (
        SELECT *, unnest(if(parts ISNULL, [0], range(1, len(parts) + 1))) AS level FROM split)
    SELECT if(level = 0, '(none)', array_to_string(parts[1:level], '.')) AS path,
        CAST(level AS INT) AS depth, count(*) AS events,
        count(*) FILTER (event_type = 'view') AS views, count(DISTINCT user_id) AS users,
        count(*) FILTER ({IS_SALE}) AS purchases, {price_sum(IS_SALE)} AS revenue
    FROM levels GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT category_id, product_id,
        CAST(row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS INT)
            AS product_rank,
        purchases, buyers, CAST(revenue AS DOUBLE) AS revenue
    FROM (
        SELECT category_id, product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
            CAST(CAST({price_sum()} AS VARCHAR) AS DECIMAL(38, 2)) AS revenue
        FROM lake_events WHERE {IS_SALE} AND category_id NOTNULL AND product_id NOTNULL
        GROUP BY category_id, product_id)
    QUALIFY product_rank <= 5"""

BRAND_SHARE_WEEKLY = f"""
    SELECT *, revenue / sum(revenue) OVER (PARTITION BY week_start, department) AS share
    FROM (
        SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start,
            coalesce(nullif(split_part(category_code, '.', 1), ''), '(none)') AS department,
            coalesce(nullif(lower(trim(brand, ' ')), ''), '(none)') AS brand,
            count(*) AS purchases, {price_sum()} AS revenue
        FROM lake_events WHERE {IS_SALE} GROUP BY 1, 2, 3)"""

PRODUCT_CATALOG = f"""
    SELECT product_id,
        first(category_id ORDER BY event_time DESC, category_id DESC) FILTER (category_id <> '')
            AS category_id,
        first(category_code ORDER BY event_time DESC, category_code DESC)
            FILTER (category_code <> '') AS category_code,
        first(brand ORDER BY event_time DESC, brand DESC) FILTER (brand <> '') AS brand,
        first(price ORDER BY event_time DESC, price DESC) FILTER ({USABLE_PRICE}) AS price,
        min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM lake_events WHERE product_id NOTNULL GROUP BY product_id"""

PRODUCT_PRICE_HISTORY = f"""
    WITH changes AS (
        SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
        FROM (SELECT product_id, event_time AS valid_from, max(price) AS price FROM lake_events
              WHERE product_id NOTNULL AND {USABLE_PRICE} GROUP BY 1, 2)
        QUALIFY price IS DISTINCT FROM previous_price)
    SELECT product_id, valid_from,
        lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
        price, previous_price
    FROM changes"""


def _group_products_sql(
    group_key: str, event_type: str, condition: str = _IN_SESSION
) -> str:
    """Build SQL for the distinct products in each numbered group, with per-product group counts."""
    return f"""
        SELECT product_id, dense_rank() OVER (ORDER BY {group_key}) AS group_no,
            count(*) OVER (PARTITION BY product_id) AS n
        FROM (SELECT DISTINCT {group_key}, product_id FROM lake_events
              WHERE event_type = '{event_type}' AND product_id NOTNULL AND {condition})"""


BOUGHT_TOGETHER = f"""
    WITH m AS ({_group_products_sql(_SESSION, "purchase")})
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
        a.n AS baskets_a, b.n AS baskets_b,
        count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
        count(*) * (SELECT max(group_no) FROM m) / (a.n * b.n) AS lift
    FROM m a JOIN m b ON a.group_no = b.group_no AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 2"""

ALSO_VIEWED = f"""
    WITH m AS ({_group_products_sql(_SESSION, "view")})
    SELECT a.product_id, b.product_id AS other_product_id,
        CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)
            AS INT) AS other_rank,
        count(*) AS shared_sessions, count(*) / sqrt(a.n * b.n) AS similarity
    FROM m a JOIN m b ON a.group_no = b.group_no AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n QUALIFY other_rank <= 10"""

APPROX_SIMILAR_PRODUCTS = f"""
    WITH m AS (FROM ({_group_products_sql("user_id", "view", "user_id NOTNULL")}) WHERE n >= 5)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM m a JOIN m b ON a.group_no = b.group_no AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
    HAVING 10 * count(*) >= 3 * (a.n + b.n - count(*))"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE m AS ({_group_products_sql(_SESSION, "purchase")}),
    goal AS (SELECT max(group_no) AS total, greatest(3, ceil(total / 1000)) AS needed FROM m),
    sets AS (
        SELECT [product_id] AS products, list(group_no) AS holders FROM m GROUP BY product_id
        HAVING count(*) >= (SELECT needed FROM goal)
        UNION ALL
        SELECT list_append(products, product_id), list(group_no)
        FROM (SELECT products, unnest(holders) AS group_no FROM sets) JOIN m USING (group_no)
        WHERE product_id > products[-1] GROUP BY products, product_id
        HAVING count(*) >= (SELECT needed FROM goal))
    SELECT products, CAST(len(products) AS INT) AS set_size, len(holders) AS baskets,
        len(holders) / (SELECT total FROM goal) AS support
    FROM sets"""

LINKED_USER_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_session, user_id FROM lake_events WHERE user_id <> ''),
    reach AS (
        SELECT DISTINCT user_id, user_id AS other FROM uses
        UNION
        SELECT r.user_id, b.user_id FROM reach r JOIN uses a ON a.user_id = r.other
        JOIN uses b ON b.user_session = a.user_session AND a.user_session <> '')
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id"""

PRODUCT_PURCHASE_CHANCE = f"""
    WITH RECURSIVE timed AS (
        SELECT *, min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY {_SESSION})
            AS bought_at
        FROM lake_events WHERE {_IN_SESSION}),
    moves AS (
        SELECT product_id, bought_at NOTNULL AS buys,
            lead(product_id) OVER (PARTITION BY {_SESSION} ORDER BY event_time, product_id)
                AS target
        FROM timed WHERE event_type = 'view' AND product_id NOTNULL
            AND (bought_at ISNULL OR event_time <= bought_at)
        QUALIFY product_id IS DISTINCT FROM target),
    pages AS (
        SELECT product_id, count(*) AS visits,
            count(*) FILTER (buys AND target ISNULL) / count(*) AS direct_chance
        FROM moves GROUP BY product_id),
    arrivals AS (
        SELECT 1 AS move, product_id, direct_chance AS chance FROM pages
        UNION ALL
        SELECT move + 1, m.product_id, sum(chance / visits)
        FROM arrivals a JOIN moves m ON m.target = a.product_id
        JOIN pages p ON p.product_id = m.product_id
        WHERE move < 10 GROUP BY move, m.product_id)
    SELECT product_id, visits, direct_chance, sum(chance) AS chance_10
    FROM pages JOIN arrivals USING (product_id) GROUP BY ALL"""

PRICE_ELASTICITY = """
    WITH looks AS (
        SELECT category_id, product_id, max((event_type = 'cart')::INT) AS carted,
            min(price) FILTER (event_type = 'view' AND price > 0 AND isfinite(price)) AS seen
        FROM lake_events
        WHERE user_session NOTNULL AND user_id NOTNULL AND category_id NOTNULL
            AND product_id NOTNULL
        GROUP BY event_date, user_session, user_id, category_id, product_id HAVING seen NOTNULL),
    sound AS (
        SELECT *, quantile_disc(seen, 0.5) OVER (PARTITION BY category_id, product_id) AS middle
        FROM looks QUALIFY seen BETWEEN middle / 2 AND middle * 2),
    centred AS (
        SELECT *, ln(seen) - avg(ln(seen)) OVER product AS x,
            min(seen) OVER product < max(seen) OVER product AS repriced
        FROM sound WINDOW product AS (PARTITION BY category_id, product_id))
    SELECT category_id, count(*) AS looks, avg(carted) AS cart_rate,
        count(DISTINCT product_id) FILTER (repriced) AS repriced_products,
        if(repriced_products > 0 AND cart_rate > 0,
            round(sum(x * carted) / sum(x * x) / cart_rate, 6), NULL) AS elasticity
    FROM centred GROUP BY category_id"""
