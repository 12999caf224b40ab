"""What the analyses return, stated in plain DuckDB SQL over the raw tables.

The statements take the direct route, with the joins and windows that the jobs avoid for the sake
of scale. The tests run them beside the jobs and compare the rows.
"""

from tillworks.analytics.feeds import DRIFT_COLUMNS
from tillworks.functions.sql import (
    round_to_cents,
    decimal,
    double,
    sum_money,
    divide_and_round,
    time,
)
from tillworks.plans.sql import (
    CLEAN_FEEDS,
    CLEAN_REVIEWS,
    CLEAN_SOCIAL,
    CLEAN_TRANSACTIONS,
    CLEAN_WEBLOGS,
    PRODUCT_RATINGS,
    substitute_uploads,
)
from tillworks.schemas import FEEDS, Feed
from tillworks.streaming.sql import LIVE_TRANSACTIONS

_DATED_ORDERS = f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE order_date IS NOT NULL"
_TIMED_HITS = f'SELECT *, "timestamp" AS hit_time FROM ({CLEAN_WEBLOGS}) WHERE hit_time IS NOT NULL'
_AMOUNT = f"sum({decimal('total_amount')})"
_REVENUE = sum_money("total_amount")

SPEND_HISTORY = f"""
WITH orders AS (SELECT *, order_date::DATE AS order_day FROM ({_DATED_ORDERS})),
versions AS (SELECT DISTINCT customer_id, order_day AS valid_from FROM orders)
SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    count(*) AS total_orders, {_REVENUE} AS total_spent,
    count(DISTINCT category) AS categories_purchased, total_spent > 50000 AS high_value
FROM versions JOIN orders USING (customer_id) WHERE order_day <= valid_from
GROUP BY customer_id, valid_from
"""

FEED_COVERAGE = f"""
WITH sightings (customer_id, feed, total_amount) AS (
    SELECT customer_id, 'orders', total_amount FROM ({CLEAN_TRANSACTIONS})
    UNION ALL SELECT customer_id, 'web', NULL FROM ({CLEAN_WEBLOGS})
    UNION ALL SELECT customer_id, 'reviews', NULL FROM ({CLEAN_REVIEWS})
    UNION ALL SELECT customer_id, 'social', NULL FROM ({CLEAN_SOCIAL})
), flagged AS (
    SELECT *, bool_or(feed = 'web') OVER customer AS in_web,
        bool_or(feed = 'orders') OVER customer AS in_transactions,
        bool_or(feed = 'reviews') OVER customer AS in_reviews,
        bool_or(feed = 'social') OVER customer AS in_social
    FROM sightings WINDOW customer AS (PARTITION BY customer_id)
)
SELECT in_web, in_transactions, in_reviews, in_social, count(DISTINCT customer_id) AS customers,
    count(total_amount) AS total_orders, coalesce({_REVENUE}, 0) AS total_spent
FROM flagged GROUP BY ALL
"""

CUSTOMER_TIMELINE = f"""
WITH records (customer_id, event_time, feed, record_id) AS (
    SELECT customer_id, "timestamp", 'weblogs', session_id FROM ({CLEAN_WEBLOGS})
    UNION ALL
    SELECT customer_id, order_date, 'transactions', transaction_id FROM ({CLEAN_TRANSACTIONS})
    UNION ALL SELECT customer_id, {time("review_date")}, 'reviews', review_id FROM ({CLEAN_REVIEWS})
    UNION ALL SELECT customer_id, {time("posted_at")}, 'social', post_id FROM ({CLEAN_SOCIAL})
)
SELECT customer_id, row_number() OVER history AS seq, event_time, feed, record_id,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER history) AS gap_micros
FROM records WHERE event_time IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY event_time, feed, record_id)
"""

RFM_SCORES = f"""
WITH buyers AS (
    SELECT customer_id,
        (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INTEGER AS recency_days,
        count(*) AS total_orders, {_REVENUE} AS total_spent
    FROM ({_DATED_ORDERS}) GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
"""

COHORT_RETENTION = f"""
WITH orders AS (
    SELECT *, date_trunc('week', order_date)::DATE AS order_week,
        min(order_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM ({_DATED_ORDERS})
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY cohort_week
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    {divide_and_round("active_customers", "cohort_size", factor=100)} AS retention_pct,
    {_REVENUE} AS revenue
FROM orders JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_size
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE usage AS (SELECT DISTINCT customer_id, ip_address FROM ({CLEAN_WEBLOGS})),
private AS (SELECT * FROM usage QUALIFY count(*) OVER (PARTITION BY ip_address) <= 10),
links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM private AS a JOIN private AS b USING (ip_address)
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM usage
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
"""

WEB_VISITS = f"""
WITH hits AS (
    SELECT *, hit_time > lag(hit_time) OVER by_time + INTERVAL 30 MINUTE AS after_pause
    FROM ({_TIMED_HITS}) WINDOW by_time AS (PARTITION BY customer_id ORDER BY hit_time)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY hit_time) AS visit
    FROM hits
)
SELECT customer_id, min(hit_time) AS visit_start, max(hit_time) AS visit_end, count(*) AS hits,
    count(DISTINCT page) AS distinct_pages, first(page ORDER BY hit_time, page) AS entry_page,
    last(page ORDER BY hit_time, page) AS exit_page, bool_or(page = '/checkout') AS reached_checkout
FROM numbered GROUP BY customer_id, visit
"""

CONVERSION_FUNNEL = f"""
WITH viewing AS (
    SELECT *, min(hit_time) FILTER (page = '/product') OVER (PARTITION BY session_id) AS viewed_at
    FROM ({_TIMED_HITS}) WHERE session_id IS NOT NULL
), carting AS (
    SELECT *, min(hit_time) FILTER (page = '/cart' AND hit_time >= viewed_at)
        OVER (PARTITION BY session_id) AS carted_at
    FROM viewing
), outcomes AS (
    SELECT first(device ORDER BY hit_time, device) AS device, viewed_at, carted_at,
        min(hit_time) FILTER (page = '/checkout' AND hit_time >= carted_at) AS checked_out_at
    FROM carting GROUP BY session_id, viewed_at, carted_at
)
SELECT device, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(checked_out_at) AS checked_out,
    {divide_and_round("checked_out", "sessions", factor=100)} AS conversion_pct
FROM outcomes GROUP BY device
"""

PAGE_TRANSITIONS = f"""
WITH steps AS (
    SELECT page AS from_page, lead(page) OVER session AS to_page,
        epoch_us(lead(hit_time) OVER session) - epoch_us(hit_time) AS micros
    FROM ({_TIMED_HITS}) WHERE session_id IS NOT NULL
    WINDOW session AS (PARTITION BY session_id ORDER BY hit_time, page)
)
SELECT from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS "share",
    avg(micros) / 1e6 AS avg_seconds
FROM steps GROUP BY from_page, to_page
"""

PAGE_HEALTH = f"""
WITH hits AS (
    SELECT *, "timestamp"::DATE AS hit_day,
        count(*) OVER (PARTITION BY hit_day, page ORDER BY response_time_ms) AS at_or_below,
        count(*) OVER (PARTITION BY hit_day, page) AS population
    FROM ({CLEAN_WEBLOGS})
)
SELECT hit_day, page, count(*) AS hits,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    min(response_time_ms) FILTER (at_or_below * 100 >= population * 50) AS p50_ms,
    min(response_time_ms) FILTER (at_or_below * 100 >= population * 95) AS p95_ms,
    min(response_time_ms) FILTER (at_or_below * 100 >= population * 99) AS p99_ms,
    max(response_time_ms) AS max_ms
FROM hits GROUP BY hit_day, page
"""

ABANDONED_CARTS = f"""
SELECT * FROM (
    SELECT customer_id, session_id, min(hit_time) AS first_cart_at, max(hit_time) AS last_cart_at,
        count(*) AS cart_hits
    FROM ({_TIMED_HITS}) WHERE page = '/cart' AND session_id IS NOT NULL GROUP BY ALL
) AS cart
ANTI JOIN ({_DATED_ORDERS}) AS placed ON placed.customer_id = cart.customer_id
    AND order_date BETWEEN first_cart_at AND last_cart_at + INTERVAL 24 HOUR
"""

ORDER_ATTRIBUTION = f"""
SELECT transaction_id, placed.customer_id, order_date, total_amount, hit_time, session_id, device,
    page
FROM (SELECT *, row_number() OVER () AS nth FROM ({CLEAN_TRANSACTIONS})) AS placed
LEFT JOIN ({_TIMED_HITS}) AS hit ON hit.customer_id = placed.customer_id
    AND hit_time BETWEEN order_date - INTERVAL 24 HOUR AND order_date
QUALIFY row_number() OVER (PARTITION BY nth ORDER BY hit_time DESC, session_id, device, page) = 1
"""

REVIEW_CLAIMS = f"""
WITH claims AS (
    SELECT *, {time("review_date")} AS written_at, row_number() OVER () AS nth
    FROM ({CLEAN_REVIEWS})
)
SELECT review_id, claims.customer_id, claims.product_id, verified_purchase,
    count(order_date) AS prior_orders, max(order_date) AS last_order_date,
    CASE WHEN claims.product_id IS NULL OR written_at IS NULL THEN 'unknown'
        WHEN prior_orders > 0 THEN 'confirmed'
        WHEN verified_purchase THEN 'unsupported' ELSE 'unclaimed' END AS verdict
FROM claims
LEFT JOIN ({CLEAN_TRANSACTIONS}) AS placed ON placed.customer_id = claims.customer_id
    AND placed.product_id = claims.product_id AND order_date <= written_at
GROUP BY nth, review_id, claims.customer_id, claims.product_id, verified_purchase, written_at
"""

_WEEK_BEFORE = "max(earlier.amount) FILTER (earlier.order_day = today.order_day - 7)"

REVENUE_TREND = f"""
WITH days AS (
    SELECT category, order_date::DATE AS order_day, date_trunc('month', order_date) AS order_month,
        count(*) AS total_orders, {_AMOUNT} AS amount
    FROM ({_DATED_ORDERS}) GROUP BY ALL
)
SELECT today.category, today.order_day, today.total_orders, {round_to_cents("today.amount")} AS revenue,
    {round_to_cents("sum(earlier.amount) FILTER (earlier.order_day > today.order_day - 7)")} AS revenue_7d,
    {round_to_cents("sum(earlier.amount) FILTER (earlier.order_month = today.order_month)")} AS revenue_mtd,
    {divide_and_round(f"today.amount - {_WEEK_BEFORE}", _WEEK_BEFORE, factor=100)} AS week_change_pct
FROM days AS today
JOIN days AS earlier
    ON earlier.category IS NOT DISTINCT FROM today.category AND earlier.order_day <= today.order_day
GROUP BY today.category, today.order_day, today.total_orders, today.amount
"""

SALES_CUBE = f"""
SELECT grouping(order_month, category, payment_method, shipping_country)::INTEGER AS rolled_up,
    order_month, category, payment_method, shipping_country, count(*) AS total_orders,
    count(DISTINCT customer_id) AS buyers,
    count(*) FILTER (status IN ('cancelled', 'refunded')) AS lost_orders,
    {_REVENUE} AS gross_revenue,
    coalesce({sum_money("CASE WHEN status = 'completed' THEN total_amount END")}, 0)
        AS completed_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({CLEAN_TRANSACTIONS}))
GROUP BY CUBE (order_month, category, payment_method, shipping_country) HAVING count(*) > 0
"""

DELIVERY_TIMES = f"""
WITH orders AS (
    SELECT *,
        if(delivery_date >= order_date, delivery_date::DATE - order_date::DATE, NULL) AS took,
        count(took) OVER (place ORDER BY took) AS at_or_below, count(took) OVER place AS population
    FROM ({CLEAN_TRANSACTIONS}) WINDOW place AS (PARTITION BY shipping_country, shipping_city)
)
SELECT shipping_country, shipping_city, count(*) AS total_orders,
    count(*) FILTER (order_date IS NULL OR delivery_date IS NULL) AS undated_orders,
    count(*) FILTER (delivery_date < order_date) AS impossible_orders,
    {divide_and_round("sum(took)", "count(took)")} AS avg_days,
    (min(took) FILTER (at_or_below * 10 >= population * 9))::INTEGER AS p90_days
FROM orders GROUP BY shipping_country, shipping_city
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY round(amount, 2) DESC, product_id))::INTEGER
        AS place,
    product_id, {round_to_cents("amount")} AS revenue,
    {divide_and_round("amount", "sum(amount) OVER (PARTITION BY category)", factor=100)} AS category_pct,
    avg_rating
FROM (
    SELECT category, product_id, {_AMOUNT} AS amount FROM ({CLEAN_TRANSACTIONS})
    WHERE product_id IS NOT NULL GROUP BY ALL
) LEFT JOIN ({PRODUCT_RATINGS}) USING (product_id)
QUALIFY place <= 10
"""

REVENUE_CONCENTRATION = f"""
WITH products AS (
    SELECT product_id, round({_AMOUNT}, 2) AS amount FROM ({CLEAN_TRANSACTIONS})
    WHERE product_id IS NOT NULL GROUP BY product_id
), ranking AS (
    SELECT *, row_number() OVER best AS place, sum(amount) OVER best AS reached,
        sum(amount) OVER () AS whole
    FROM products WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, {double("amount")} AS total_revenue, place,
    {double("reached")} / nullif({double("whole")}, 0) AS cumulative_share,
    CASE WHEN (reached - amount) * 100 < whole * 80 THEN 'A'
        WHEN (reached - amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranking
"""

BOUGHT_TOGETHER = f"""
WITH members AS (
    SELECT customer_id, order_date, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM ({_DATED_ORDERS}) WHERE product_id IS NOT NULL GROUP BY customer_id, order_date, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
    confidence * (SELECT count(DISTINCT (customer_id, order_date)) FROM members) / b.baskets AS lift
FROM members AS a JOIN members AS b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
"""

ORDER_TOTAL_CHECK = f"""
SELECT transaction_id, total_amount, {double("expected")} AS expected_total,
    CASE WHEN expected IS NULL THEN 'unknown'
        WHEN abs({decimal("total_amount")} - expected) <= 0.01 THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM (
    SELECT *,
        round(quantity * {decimal("unit_price")} * (1 - {decimal("discount_pct")}), 2) AS expected
    FROM ({CLEAN_TRANSACTIONS})
)
"""

REPEATED_IDS = "UNION ALL".join(
    f"""
    SELECT '{feed}' AS feed, {id_column} AS record_id, count(*) AS row_count,
        count(DISTINCT clean) AS versions, count(DISTINCT customer_id) AS customers,
        if(versions = 1, 'copy', if(customers > 1, 'collision', 'edit')) AS kind
    FROM ({rows}) AS clean GROUP BY {id_column} HAVING count(*) > 1
    """
    for feed, id_column, rows in [
        ("transactions", "transaction_id", CLEAN_TRANSACTIONS),
        ("reviews", "review_id", CLEAN_REVIEWS),
        ("social", "post_id", CLEAN_SOCIAL),
    ]
)

RECONCILIATION = f"""
SELECT transaction_id, count(batch.status) AS batch_rows,
    {double(f"sum({decimal('batch.total_amount')})")} AS batch_amount,
    max(live.total_amount) AS live_amount,
    CASE WHEN batch_rows = 0 THEN 'live_only'
        WHEN count(ingested_at) = 0 THEN 'batch_only'
        WHEN batch_rows > 1 THEN 'repeated'
        WHEN live_amount IS DISTINCT FROM batch_amount THEN 'amount_differs'
        WHEN coalesce(max(live.status), 'unknown') <> max(batch.status) THEN 'status_differs'
        ELSE 'equal' END AS verdict
FROM ({CLEAN_TRANSACTIONS}) AS batch FULL JOIN ({LIVE_TRANSACTIONS}) AS live USING (transaction_id)
GROUP BY transaction_id
"""

UNIFIED_REVENUE = f"""
WITH batch AS ({CLEAN_TRANSACTIONS}), orders AS (
    SELECT category, total_amount, status, false AS is_live FROM batch
    UNION ALL
    SELECT category, total_amount, status, true
    FROM ({LIVE_TRANSACTIONS}) ANTI JOIN batch USING (transaction_id)
)
SELECT category, count(*) FILTER (NOT is_live) AS batch_orders,
    count(*) FILTER (is_live) AS live_orders, {_REVENUE} AS revenue
FROM orders WHERE status = 'completed' GROUP BY category
"""

HASHTAG_SENTIMENT = f"""
SELECT hashtag, platform, count(*) AS posts, count(DISTINCT customer_id) AS authors,
    coalesce(sum(likes), 0)::BIGINT AS total_likes,
    count(*) FILTER (sentiment = 'positive') AS positive_posts,
    count(*) FILTER (sentiment = 'negative') AS negative_posts,
    (positive_posts - negative_posts) / posts AS net_sentiment
FROM (
    SELECT *, unnest(list_distinct(list_transform(hashtags, lambda tag: lower(tag)))) AS hashtag
    FROM ({CLEAN_SOCIAL})
) GROUP BY hashtag, platform
"""

HEAVY_HITTERS = f"""
WITH members (dimension, member) AS (
    SELECT 'customer_id', customer_id FROM ({CLEAN_WEBLOGS})
    UNION ALL SELECT 'ip_address', ip_address FROM ({CLEAN_WEBLOGS})
    UNION ALL SELECT 'product_id', product_id FROM ({CLEAN_TRANSACTIONS})
)
SELECT dimension, member, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_rows
FROM members WHERE member IS NOT NULL GROUP BY dimension, member
QUALIFY estimated_rows * 200 >= total_rows
"""

PRODUCT_CATALOG = f"""
WITH orders AS (
    SELECT *, count(product_name) OVER (PARTITION BY product_id, product_name) AS name_orders,
        count(category) OVER (PARTITION BY product_id, category) AS category_orders
    FROM ({CLEAN_TRANSACTIONS}) WHERE product_id IS NOT NULL
)
SELECT product_id, sum(quantity)::BIGINT AS units_sold,
    min(order_date) AS first_sold, max(order_date) AS last_sold,
    first(product_name ORDER BY name_orders DESC, product_name) AS product_name,
    count(DISTINCT product_name) AS product_name_variants,
    first(category ORDER BY category_orders DESC, category) AS category,
    count(DISTINCT category) AS category_variants,
    quantile_disc(unit_price, 0.5) FILTER (isfinite(unit_price)) AS median_price
FROM orders GROUP BY product_id
"""

LINEAR_ATTRIBUTION = f"""
WITH hits AS MATERIALIZED (SELECT *, row_number() OVER () AS hit_no FROM ({_TIMED_HITS})),
orders AS (SELECT *, row_number() OVER () AS order_no FROM ({_DATED_ORDERS})),
credits AS (
    SELECT hit_no, total_amount / count(*) OVER (PARTITION BY order_no) AS credit
    FROM orders JOIN hits USING (customer_id)
    WHERE hit_time BETWEEN order_date - INTERVAL 24 HOUR AND order_date
)
SELECT device, page, count(DISTINCT hit_no) AS hits,
    count(DISTINCT hit_no) FILTER (credit IS NOT NULL) AS assisting_hits,
    coalesce(sum(credit), 0) AS credited_revenue
FROM hits LEFT JOIN credits USING (hit_no) GROUP BY device, page
"""

PEAK_CONCURRENCY = f"""
WITH stays AS (
    SELECT *, unnest(
        generate_series(date_trunc('hour', visit_start), visit_end, INTERVAL 1 HOUR)
    ) AS hour_start
    FROM ({WEB_VISITS})
), moments AS (SELECT DISTINCT hour_start, greatest(visit_start, hour_start) AS moment FROM stays),
crowds AS (
    SELECT hour_start, moment, count(*) AS visits,
        count(*) FILTER (moment BETWEEN visit_start AND visit_end) AS under_way
    FROM moments JOIN stays USING (hour_start) GROUP BY ALL
)
SELECT hour_start, visits, max(under_way) AS peak_visits,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM crowds GROUP BY hour_start, visits
"""

SECOND_ORDER_CURVE = f"""
WITH orders AS (
    SELECT *, order_date::DATE AS order_day, max(order_day) OVER () AS last_day,
        min(order_day) OVER (PARTITION BY customer_id) AS first_day
    FROM ({_DATED_ORDERS})
), buyers AS (
    SELECT min(category) FILTER (order_day = first_day) AS first_category,
        min(order_day) FILTER (order_day > first_day) AS second_day,
        (coalesce(second_day, last_day) - first_day)::INTEGER AS days
    FROM orders GROUP BY customer_id, first_day, last_day
), steps AS (
    SELECT first_category, days, count(second_day) AS returned, count(*) - returned AS waiting,
        (sum(count(*)) OVER (PARTITION BY first_category ORDER BY days DESC))::BIGINT AS watched
    FROM buyers GROUP BY first_category, days
)
SELECT *, 1 - product(1 - returned / watched) OVER curve AS returned_share
FROM steps WINDOW curve AS (PARTITION BY first_category ORDER BY days)
"""


def _build_column_profile_sql(feed: Feed, name: str) -> str:
    value = f'"{name}"'
    number = (f"if(isnan({value}::DOUBLE), NULL, {value})", f"isnan({value}::DOUBLE)")
    size, blank = {
        "string": (f"length({value})", f"trim({value}, ' ') = ''"),
        "array<string>": (f"length({value})", f"length({value}) = 0"),
        **dict.fromkeys(["int", "bigint", "double"], number),
    }.get(feed.columns[name], ("NULL", "false"))
    return f"""
SELECT '{feed.name}' AS feed, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({value}) AS null_rows, count(*) FILTER ({blank}) AS blank_rows,
    min({size}::DOUBLE) AS lowest, max({size}::DOUBLE) AS highest
FROM raw_{feed.name}
"""


COLUMN_PROFILES = "UNION ALL".join(
    _build_column_profile_sql(feed, name) for feed in FEEDS for name in feed.columns
)

_LABEL_VALUES = "UNION ALL".join(f"""
    SELECT '{feed.name}' AS feed, unnest({list(names)}) AS column_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in names)}]) AS label
    FROM ({CLEAN_FEEDS[feed]})
    """ for feed, names in DRIFT_COLUMNS.items())

LABEL_DRIFT = f"""
WITH counts AS (
    SELECT feed, column_name, label,
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        sum(old_rows) OVER whole AS history, sum(new_rows) OVER whole AS uploaded
    FROM (
        SELECT *, false AS is_new FROM ({_LABEL_VALUES})
        UNION ALL SELECT *, true FROM ({substitute_uploads(_LABEL_VALUES)})
    )
    GROUP BY feed, column_name, label WINDOW whole AS (PARTITION BY feed, column_name)
)
SELECT feed, column_name, history::BIGINT AS history_rows, uploaded::BIGINT AS uploaded_rows,
    count(*) FILTER (old_rows = 0) AS new_values,
    sum(abs(new_rows * history - old_rows * uploaded)) / nullif(2 * history * uploaded, 0)
        AS distance,
    first(label ORDER BY abs(new_rows * history - old_rows * uploaded) DESC, label NULLS FIRST)
        AS most_shifted
FROM counts GROUP BY feed, column_name, history, uploaded
"""
