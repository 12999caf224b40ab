"""What the batch jobs return, stated in plain DuckDB SQL over the raw tables.

The statements make no attempt to scale. The tests run them beside the jobs and compare the rows.
"""

from tillworks.functions.sql import (
    decimal,
    json_field,
    json_object,
    sum_money,
    divide_and_round,
    time,
)
from tillworks.schemas import (
    DIM_CUSTOMERS,
    DIM_PAYMENT_METHODS,
    DIM_TRAFFIC_BY_DEVICE,
    FACT_PRODUCT_PERFORMANCE,
    FACT_SALES_BY_CATEGORY,
    REVIEWS,
    SOCIAL,
    TRANSACTIONS,
    WEBLOGS,
    Feed,
    Table,
)

_UNION_ALL = "\nUNION ALL\n"

CLEAN_WEBLOGS = f"""
SELECT * REPLACE ({time('"timestamp"')} AS "timestamp", trim(customer_id, ' ') AS customer_id)
FROM raw_weblogs AS raw
WHERE raw.customer_id IS NOT NULL AND raw.timestamp IS NOT NULL AND page IS NOT NULL
  AND status_code IS NOT NULL AND response_time_ms > 0
"""

CLEAN_TRANSACTIONS = """
SELECT * REPLACE (trim(customer_id, ' ') AS customer_id, coalesce(status, 'unknown') AS status)
FROM raw_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND total_amount > 0 AND NOT isnan(total_amount) AND quantity > 0
"""

CLEAN_REVIEWS = """
SELECT * REPLACE (trim(customer_id, ' ') AS customer_id)
FROM raw_reviews
WHERE review_id IS NOT NULL AND customer_id IS NOT NULL AND review_text IS NOT NULL
  AND rating BETWEEN 1 AND 5
"""

CLEAN_SOCIAL = """
SELECT * REPLACE (trim(customer_id, ' ') AS customer_id)
FROM raw_social
WHERE post_id IS NOT NULL AND customer_id IS NOT NULL AND platform IS NOT NULL
  AND content IS NOT NULL
"""

CLEAN_FEEDS = {
    WEBLOGS: CLEAN_WEBLOGS,
    TRANSACTIONS: CLEAN_TRANSACTIONS,
    REVIEWS: CLEAN_REVIEWS,
    SOCIAL: CLEAN_SOCIAL,
}

ORDERS_BY_MONTH = f"""
SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({CLEAN_TRANSACTIONS})
"""

CLEANING_AUDIT = """
WITH outcomes (feed, outcome) AS (
    SELECT 'weblogs', CASE
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN "timestamp" IS NULL THEN 'timestamp'
        WHEN page IS NULL THEN 'page'
        WHEN status_code IS NULL THEN 'status_code'
        WHEN response_time_ms > 0 THEN 'kept' ELSE 'response_time_ms' END
    FROM raw_weblogs
    UNION ALL
    SELECT 'transactions', CASE
        WHEN transaction_id IS NULL THEN 'transaction_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN total_amount IS NULL OR total_amount <= 0 OR isnan(total_amount) THEN 'total_amount'
        WHEN quantity > 0 THEN 'kept' ELSE 'quantity' END
    FROM raw_transactions
    UNION ALL
    SELECT 'reviews', CASE
        WHEN review_id IS NULL THEN 'review_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating'
        WHEN review_text IS NULL THEN 'review_text' ELSE 'kept' END
    FROM raw_reviews
    UNION ALL
    SELECT 'social', CASE
        WHEN post_id IS NULL THEN 'post_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN platform IS NULL THEN 'platform'
        WHEN content IS NULL THEN 'content' ELSE 'kept' END
    FROM raw_social
)
SELECT feed, outcome, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS raw_rows
FROM outcomes GROUP BY feed, outcome
"""


def _uploaded_json(feed: Feed) -> str:
    values = [
        (f"(doc ->> '$.{name}')" if t == "string" else json_field("doc", name, t))
        + f' AS "{name}"'
        for name, t in feed.columns.items()
    ]
    return rf"""
SELECT file_name, {", ".join(values)}
FROM (
    SELECT file_name, {json_object("line_text")} AS doc FROM upload_lines
    WHERE feed = '{feed.name}' AND regexp_matches(line_text, '\S')
)
"""


def _csv_cell(position: int, name: str, sql_type: str) -> str:
    cell = f"nullif(cells[{position}], '')"
    if sql_type == "timestamp_ntz":
        return f"{time(cell)} AS {name}"
    if sql_type == "int":
        cell = rf"CASE WHEN regexp_full_match({cell}, '\s*[+-]?\d+\s*') THEN {cell} END"
    return f"TRY_CAST({cell} AS {sql_type}) AS {name}"


UPLOADED_WEBLOGS = _uploaded_json(WEBLOGS)
UPLOADED_REVIEWS = _uploaded_json(REVIEWS)
UPLOADED_SOCIAL = _uploaded_json(SOCIAL)

_CSV_CELLS = [
    _csv_cell(i, *column) for i, column in enumerate(TRANSACTIONS.columns.items(), 1)
]

UPLOADED_TRANSACTIONS = rf"""
SELECT file_name, {", ".join(_CSV_CELLS)}
FROM (
    SELECT file_name, list_transform(
        regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"|[^,]*)'),
        lambda cell: if(cell LIKE ',"%"', replace(cell[3:-2], '""', '"'), cell[2:])
    ) AS cells
    FROM upload_lines WHERE feed = 'transactions'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND regexp_matches(line_text, '\S')
)
"""

_UPLOADED = {
    WEBLOGS: UPLOADED_WEBLOGS,
    TRANSACTIONS: UPLOADED_TRANSACTIONS,
    REVIEWS: UPLOADED_REVIEWS,
    SOCIAL: UPLOADED_SOCIAL,
}


def substitute_uploads(statement: str, with_history: bool = False) -> str:
    """A statement with its raw tables swapped for the uploaded records, or for both together."""
    sources = []
    for feed, uploaded in _UPLOADED.items():
        table = f"raw_{feed.name}"
        if table in statement:
            history = f"UNION ALL BY NAME SELECT * FROM {table}" if with_history else ""
            records = f"SELECT * EXCLUDE (file_name) FROM ({uploaded}) {history}"
            sources.append(f"given_{feed.name} AS ({records})")
            statement = statement.replace(table, f"given_{feed.name}")
    return f"WITH {', '.join(sources)} SELECT * FROM ({statement})"


UPLOAD_CLEANING_COUNTS = substitute_uploads(_UNION_ALL.join(f"""
        SELECT '{feed.name}' AS feed, (SELECT count(*) FROM raw_{feed.name}) AS raw_rows,
            count(*) AS clean_rows, count(DISTINCT customer_id) AS customers
        FROM ({clean})
        """ for feed, clean in CLEAN_FEEDS.items()))

UPLOADED_FIELDS = f"""
WITH fields AS (
    SELECT feed, field.key AS field_name, CASE
        WHEN field.type IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(field.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
        WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
        WHEN field.type = 'OBJECT' THEN 'struct'
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type <> 'NULL' THEN lower(field.type) END AS kind
    FROM (SELECT feed, {json_object("line_text")} AS doc FROM upload_lines), json_each(doc) AS field
    WHERE feed IN ('weblogs', 'reviews', 'social')
)
SELECT feed, field_name, CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('long', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) AS present_rows, count(kind) AS filled_rows
FROM fields GROUP BY feed, field_name
"""

WEB_ACTIVITY = f"""
SELECT customer_id, count(session_id) AS total_sessions,
    count(DISTINCT page) AS unique_pages_visited, avg(response_time_ms) AS avg_response_time,
    count(DISTINCT device) AS device_count
FROM ({CLEAN_WEBLOGS}) GROUP BY customer_id
"""

_REVENUE = sum_money("total_amount")
_MEAN_ORDER = divide_and_round(f"sum({decimal('total_amount')})", "count(*)")
_MEAN_RATING = divide_and_round("sum(rating)", "count(*)")

ORDER_ACTIVITY = f"""
SELECT customer_id, count(*) AS total_orders, {_REVENUE} AS total_spent,
    {_MEAN_ORDER} AS avg_order_value, max(total_amount) AS max_order_value,
    count(DISTINCT category) AS categories_purchased
FROM ({CLEAN_TRANSACTIONS}) GROUP BY customer_id
"""

REVIEW_ACTIVITY = f"""
SELECT customer_id, count(*) AS total_reviews, {_MEAN_RATING} AS avg_rating_given,
    sum(helpful_votes)::BIGINT AS total_helpful_votes
FROM ({CLEAN_REVIEWS}) GROUP BY customer_id
"""

SOCIAL_ACTIVITY = f"""
SELECT customer_id, count(*) AS total_posts, count(DISTINCT platform) AS platforms_used,
    sum(likes)::BIGINT AS total_likes_received, sum(shares)::BIGINT AS total_shares
FROM ({CLEAN_SOCIAL}) GROUP BY customer_id
"""

CUSTOMER_PROFILES = f"""
SELECT * FROM ({WEB_ACTIVITY})
LEFT JOIN ({ORDER_ACTIVITY}) USING (customer_id)
LEFT JOIN ({REVIEW_ACTIVITY}) USING (customer_id)
LEFT JOIN ({SOCIAL_ACTIVITY}) USING (customer_id)
"""

PROFILES_WITH_UPLOADS = substitute_uploads(CUSTOMER_PROFILES, with_history=True)

_MEAN_DISCOUNT = divide_and_round(
    f"sum({decimal('discount_pct')})", "count(discount_pct)", places=4
)

SALES_BY_CATEGORY = f"""
SELECT category, count(*) AS total_orders, {_REVENUE} AS total_revenue,
    {_MEAN_ORDER} AS avg_order_value,
    CASE WHEN bool_or(isnan(discount_pct)) THEN 'nan'::DOUBLE ELSE {_MEAN_DISCOUNT} END
        AS avg_discount
FROM ({CLEAN_TRANSACTIONS}) GROUP BY category
"""

PRODUCT_SALES = f"""
SELECT product_id, count(*) AS total_sold, {_REVENUE} AS total_revenue
FROM ({CLEAN_TRANSACTIONS}) GROUP BY product_id
"""

PRODUCT_RATINGS = f"""
SELECT product_id, {_MEAN_RATING} AS avg_rating, count(*) AS review_count
FROM ({CLEAN_REVIEWS}) GROUP BY product_id
"""

PRODUCT_PERFORMANCE = f"""
SELECT * FROM ({PRODUCT_SALES}) LEFT JOIN ({PRODUCT_RATINGS}) USING (product_id)
"""

PAYMENT_METHODS = f"""
SELECT payment_method, count(*) AS total_transactions, {_REVENUE} AS total_value
FROM ({CLEAN_TRANSACTIONS}) GROUP BY payment_method
"""

TRAFFIC_BY_DEVICE = f"""
SELECT device, count(session_id) AS total_sessions, avg(response_time_ms) AS avg_response_time
FROM ({CLEAN_WEBLOGS}) GROUP BY device
"""

# Each mart's statement, its warehouse table, and the columns that hold its counts and money.
_MARTS = {
    "customer_360": (CUSTOMER_PROFILES, DIM_CUSTOMERS, None, "total_spent"),
    "sales_by_category": (
        SALES_BY_CATEGORY,
        FACT_SALES_BY_CATEGORY,
        "total_orders",
        "total_revenue",
    ),
    "product_performance": (
        PRODUCT_PERFORMANCE,
        FACT_PRODUCT_PERFORMANCE,
        "total_sold",
        "total_revenue",
    ),
    "payment_methods": (
        PAYMENT_METHODS,
        DIM_PAYMENT_METHODS,
        "total_transactions",
        "total_value",
    ),
    "traffic_by_device": (
        TRAFFIC_BY_DEVICE,
        DIM_TRAFFIC_BY_DEVICE,
        "total_sessions",
        "NULL",
    ),
}

MART_CONTROL_TOTALS = _UNION_ALL.join(f"""
    SELECT '{table.name}' AS mart, count(*) AS rows_written,
        coalesce(sum({count}), 0)::BIGINT AS source_rows, {sum_money(amount)} AS amount
    FROM ({rows})
    """ for rows, table, count, amount in _MARTS.values() if count)

_OUTPUTS = {
    f"clean_{feed.name}": (rows, "total_amount" if feed is TRANSACTIONS else "NULL")
    for feed, rows in CLEAN_FEEDS.items()
} | {name: (rows, amount) for name, (rows, _, _, amount) in _MARTS.items()}

REFRESHED_OUTPUTS = substitute_uploads(
    _UNION_ALL.join(
        f"SELECT '{name}' AS dataset, count(*) AS row_count, {sum_money(amount)} AS amount"
        f" FROM ({rows})"
        for name, (rows, amount) in _OUTPUTS.items()
    ),
    with_history=True,
)


def _violation_conditions(table: Table) -> list[tuple[str, str, str]]:
    (key,) = table.key
    integers = [name for name, sql_type in table.columns.items() if sql_type == "int"]
    return [
        (key, "null_key", f"{key} IS NULL"),
        (key, "repeated_key", f"{key} IS NOT NULL AND nth > 1"),
        *[
            (n, "too_long", f"length({n}) > {limit}")
            for n, limit in table.max_lengths.items()
        ],
        *[
            (n, "out_of_range", f"{n} NOT BETWEEN -2147483648 AND 2147483647")
            for n in integers
        ],
    ]


def _numbered_by_key(rows: str, table: Table) -> str:
    return f"SELECT *, row_number() OVER (PARTITION BY {table.key[0]}) AS nth FROM ({rows})"


def _violations_query(dataset: str, rows: str, table: Table) -> str:
    findings = [
        f"{{column_name: '{name}', rule: '{rule}', bad_rows: count(*) FILTER ({broken})}}"
        for name, rule, broken in _violation_conditions(table)
    ]
    return f"""
    SELECT * FROM (
        SELECT '{dataset}' AS dataset, unnest([{", ".join(findings)}], recursive := true)
        FROM ({_numbered_by_key(rows, table)})
    ) WHERE bad_rows > 0
    """


CONSTRAINT_VIOLATIONS = _UNION_ALL.join(
    [
        _violations_query(name, rows, table)
        for name, (rows, table, _, _) in _MARTS.items()
    ]
    + [
        _violations_query(f"clean_{feed.name}", rows, feed.live)
        for feed, rows in CLEAN_FEEDS.items()
    ]
)

WAREHOUSE_LOADS = _UNION_ALL.join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS offered_rows,
        count(*) FILTER ({" OR ".join(broken for _, _, broken in _violation_conditions(table))})
            AS bad_rows,
        bad_rows = 0 AS loaded, CASE WHEN loaded THEN offered_rows ELSE 0 END AS stored_rows
    FROM ({_numbered_by_key(rows, table)})
    """ for rows, table, _, _ in _MARTS.values())

_SPEND_REPORT = f"""
SELECT customer_id, total_spent, total_orders, avg_order_value, avg_rating_given, total_posts
FROM ({CUSTOMER_PROFILES})
"""

TOP_CUSTOMERS = (
    f"{_SPEND_REPORT} ORDER BY total_spent DESC NULLS FIRST, customer_id LIMIT 10"
)

TOP_SPENDERS = (
    f"{_SPEND_REPORT} ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10"
)

HIGH_VALUE_CUSTOMERS = f"""
SELECT customer_id, total_spent, total_orders, categories_purchased, avg_rating_given
FROM ({CUSTOMER_PROFILES}) WHERE total_spent > 50000 ORDER BY total_spent DESC, customer_id
"""

ENGAGED_CUSTOMERS = f"""
SELECT customer_id, total_reviews, avg_rating_given, total_posts, total_likes_received, total_shares
FROM ({CUSTOMER_PROFILES})
ORDER BY coalesce(total_reviews, 0) + coalesce(total_posts, 0) DESC, customer_id LIMIT 10
"""

CATEGORY_REVENUE = f"""
SELECT category, total_revenue, total_orders, avg_order_value, avg_discount
FROM ({SALES_BY_CATEGORY}) ORDER BY total_revenue DESC NULLS FIRST, category
"""

TOP_PRODUCTS = f"""
SELECT * FROM ({PRODUCT_PERFORMANCE}) ORDER BY total_revenue DESC NULLS FIRST, product_id LIMIT 10
"""

PAYMENT_SHARE = f"""
SELECT *,
    {divide_and_round("total_transactions", "sum(total_transactions) OVER ()", factor=100)} AS pct_share
FROM ({PAYMENT_METHODS}) ORDER BY total_transactions DESC, payment_method
"""

DEVICE_SHARE = f"""
SELECT device, count(session_id) AS total_sessions,
    {divide_and_round("sum(response_time_ms)", "count(*)")} AS avg_ms,
    {divide_and_round("count(session_id)", "sum(count(session_id)) OVER ()", factor=100)} AS pct_share
FROM ({CLEAN_WEBLOGS}) GROUP BY device ORDER BY total_sessions DESC, device
"""

BACKFILLED_ORDERS = f"""
SELECT * EXCLUDE (ingested_at), 'stored' AS origin FROM stored_transactions
UNION ALL BY NAME
SELECT transaction_id, customer_id, product_id, category, quantity, unit_price, discount_pct,
    total_amount, payment_method, status, order_date AS "timestamp", 'inserted' AS origin
FROM ({CLEAN_TRANSACTIONS}) ANTI JOIN stored_transactions USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY order_date, customer_id, product_id, category, quantity, unit_price, discount_pct,
        total_amount, payment_method, status
) = 1
"""


def _history_and_uploads(clean: str) -> str:
    return f"""
    SELECT *, false AS uploaded FROM ({clean})
    UNION ALL BY NAME SELECT *, true AS uploaded FROM ({substitute_uploads(clean)})
    """


RESTATED_DAILY_SALES = f"""
SELECT order_date::DATE AS order_day, category, count(*) AS total_orders,
    {_REVENUE} AS total_revenue,
    CASE WHEN bool_and(uploaded) THEN 'inserted' WHEN bool_or(uploaded) THEN 'restated'
        ELSE 'unchanged' END AS outcome
FROM ({_history_and_uploads(CLEAN_TRANSACTIONS)}) GROUP BY order_day, category
"""

WEBLOG_LAKE_DAYS = f"""
SELECT "timestamp"::DATE AS hit_day, count(*) FILTER (NOT uploaded) AS rows_before,
    count(*) FILTER (uploaded) AS rows_added, count(DISTINCT customer_id) AS customers,
    sum(bytes_transferred)::BIGINT AS total_bytes
FROM ({_history_and_uploads(CLEAN_WEBLOGS)}) GROUP BY hit_day
"""

PURGE_AUDIT = f"""
WITH held (dataset, customer, seen_at) AS (
    SELECT 'clean_weblogs', customer_id, "timestamp" FROM ({CLEAN_WEBLOGS})
    UNION ALL SELECT 'clean_transactions', customer_id, order_date FROM ({CLEAN_TRANSACTIONS})
    UNION ALL SELECT 'clean_reviews', customer_id, {time("review_date")} FROM ({CLEAN_REVIEWS})
    UNION ALL SELECT 'clean_social', customer_id, {time("posted_at")} FROM ({CLEAN_SOCIAL})
    UNION ALL SELECT DISTINCT 'customer_360', customer_id, NULL FROM ({CLEAN_WEBLOGS})
    UNION ALL
    SELECT 'stored_transactions', trim(customer_id, ' '), "timestamp" FROM stored_transactions
), judged AS (
    SELECT dataset, customer IS NOT NULL AND coalesce(
        max(seen_at) OVER (PARTITION BY customer) < TIMESTAMP '2025-03-01', true
    ) AS erased, customer
    FROM held
), datasets AS (
    SELECT unnest(['clean_weblogs', 'clean_transactions', 'clean_reviews', 'clean_social',
        'customer_360', 'stored_transactions']) AS dataset
)
SELECT dataset, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(DISTINCT customer) FILTER (erased) AS customers_erased,
    count(*) FILTER (NOT erased) AS rows_after
FROM datasets LEFT JOIN judged USING (dataset) GROUP BY dataset
"""

STAR_SCHEMA_VALUES = f"""
SELECT load_no, transaction_id, status, quantity, total_amount, customer_id, product_id,
    product_name, category, payment_method, shipping_country, shipping_city,
    order_date::DATE AS order_day
FROM (
    SELECT 1 AS load_no, * FROM ({CLEAN_TRANSACTIONS})
    UNION ALL BY NAME
    SELECT 2 AS load_no, *
    FROM (WITH raw_transactions AS ({UPLOADED_TRANSACTIONS}) {CLEAN_TRANSACTIONS})
)
"""
