"""DuckDB reference queries that compute the streaming jobs' results from the full message log.

The queries use no micro-batches or state. The tests compare the jobs' tables against them.
"""

from tillworks.functions.sql import (
    json_field,
    json_object,
    sum_money,
    divide_and_round,
    time,
)
from tillworks.plans.sql import CLEAN_FEEDS, CUSTOMER_PROFILES, UPLOAD_CLEANING_COUNTS
from tillworks.schemas import FEEDS, REVIEWS, SOCIAL, TRANSACTIONS, WEBLOGS, Feed

_ARRIVAL_ORDER = "arrived_at, partition_no, offset_no"
_TOPICS = ", ".join(f"'{feed.name}'" for feed in FEEDS)


def _decoded_messages_sql(feed: Feed) -> str:
    fields = feed.message_fields
    field_exprs = [
        f'{json_field("doc", name, sql_type)} AS "{name}"'
        for name, sql_type in fields.items()
    ]
    missing_checks = [f"json_type(doc, '$.{name}') IS NULL" for name in fields]
    type_checks = [
        f"\"{name}\" IS NULL AND json_type(doc, '$.{name}') <> 'NULL'"
        for name in fields
    ]
    length_checks = [
        f"length({name}) > {limit}" for name, limit in feed.live.max_lengths.items()
    ]
    return f"""
    SELECT *, {feed.id_column} AS record_id, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN {" OR ".join(missing_checks)} THEN 'missing_field'
        WHEN "timestamp" IS NULL THEN 'bad_time'
        WHEN {" OR ".join(type_checks)} THEN 'bad_value'
        WHEN {" OR ".join(length_checks)} THEN 'too_long'
        WHEN {feed.id_column} IS NULL THEN 'null_key' END AS reason
    FROM (
        SELECT *, {", ".join(field_exprs)}
        FROM (SELECT *, {json_object("payload")} AS doc FROM topic_messages)
        WHERE topic = '{feed.name}'
    )
    """


def _accepted_messages_sql(feed: Feed) -> str:
    return f"SELECT * FROM ({_decoded_messages_sql(feed)}) WHERE reason IS NULL"


def _first_accepted_messages_sql(feed: Feed) -> str:
    is_first = (
        f"row_number() OVER (PARTITION BY record_id ORDER BY {_ARRIVAL_ORDER}) = 1"
    )
    return f"{_accepted_messages_sql(feed)} QUALIFY {is_first}"


def _field_list_sql(feed: Feed) -> str:
    return ", ".join(f'"{name}"' for name in feed.message_fields)


def _live_table_sql(feed: Feed) -> str:
    return f"SELECT {_field_list_sql(feed)}, arrived_at AS ingested_at FROM ({_first_accepted_messages_sql(feed)})"


LIVE_TRANSACTIONS = _live_table_sql(TRANSACTIONS)
LIVE_WEBLOGS = _live_table_sql(WEBLOGS)
LIVE_REVIEWS = _live_table_sql(REVIEWS)
LIVE_SOCIAL = _live_table_sql(SOCIAL)

_MESSAGES = " UNION ALL BY NAME ".join(
    f"SELECT * FROM ({_decoded_messages_sql(feed)})" for feed in FEEDS
)
_DISTINCT_HITS = f"SELECT DISTINCT {_field_list_sql(WEBLOGS)} FROM ({_accepted_messages_sql(WEBLOGS)})"

REJECTED_MESSAGES = f"""
SELECT topic, partition_no, offset_no, reason, payload FROM ({_MESSAGES}) WHERE reason IS NOT NULL
"""

INGEST_TOTALS = f"""
SELECT topic, count(offset_no) AS received, count(offset_no) - count(reason) AS accepted,
    count(reason) AS rejected, count(DISTINCT record_id) FILTER (reason IS NULL) AS stored_rows
FROM (SELECT unnest([{_TOPICS}]) AS topic) LEFT JOIN ({_MESSAGES}) USING (topic)
GROUP BY topic
"""

LIVE_TABLE_SUMMARY = "UNION ALL".join(f"""
    SELECT '{feed.name}' AS topic, count(*) AS stored_rows,
        count(DISTINCT customer_id) AS customers, max(ingested_at) AS last_ingested_at
    FROM ({_live_table_sql(feed)})
    """ for feed in FEEDS)

ROUTE_COUNTS = f"""
SELECT topic, CASE WHEN reason IS NULL THEN 'live_' || topic ELSE 'quarantine' END AS destination,
    reason, count(*) AS messages
FROM ({_MESSAGES}) GROUP BY ALL
UNION ALL
SELECT topic, NULL, NULL, count(*) FROM topic_messages WHERE topic NOT IN ({_TOPICS}) GROUP BY topic
"""

HOURLY_INTAKE = f"""
SELECT topic, date_trunc('hour', arrived_at) AS hour_start, count(*) AS received,
    count(*) FILTER (reason IS NULL) AS accepted,
    max(epoch_us(arrived_at) - epoch_us("timestamp")) FILTER (reason IS NULL) / 1e6
        AS max_delay_seconds
FROM ({_MESSAGES}) GROUP BY ALL
"""

LIVE_TRANSACTION_FEED = f"""
SELECT transaction_id, customer_id, category, total_amount, payment_method, status, ingested_at
FROM ({LIVE_TRANSACTIONS}) ORDER BY ingested_at DESC, transaction_id LIMIT 10
"""

LIVE_CATEGORY_REVENUE = f"""
SELECT category, count(*) AS live_orders, {sum_money("total_amount")} AS live_revenue
FROM ({LIVE_TRANSACTIONS}) WHERE status = 'completed'
GROUP BY category ORDER BY live_revenue DESC NULLS FIRST, category
"""

LIVE_SENTIMENT_SHARE = f"""
SELECT sentiment, count(*) AS post_count,
    {divide_and_round("count(*)", "sum(count(*)) OVER ()", factor=100)} AS pct
FROM ({LIVE_SOCIAL}) GROUP BY sentiment ORDER BY post_count DESC, sentiment
"""

CONSUMER_OFFSETS = f"""
SELECT topic, partition_no, count(*) FILTER (backlog) AS skipped,
    count(*) FILTER (NOT backlog) AS consumed, min(offset_no) FILTER (NOT backlog) AS first_offset,
    max(offset_no) + 1 AS next_offset
FROM (SELECT *, arrived_at < TIMESTAMP '2025-04-03' AS backlog FROM topic_messages)
WHERE topic IN ({_TOPICS}) GROUP BY topic, partition_no
"""

ARCHIVE_INVENTORY = """
SELECT topic, arrived_at::DATE AS arrival_day, partition_no, count(*) AS messages,
    count(*) - count(payload) AS null_payloads, min(offset_no) AS first_offset,
    max(offset_no) AS last_offset, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM topic_messages GROUP BY ALL
"""

GLOBAL_DEDUP_MESSAGES = f"""
SELECT topic, partition_no, offset_no, record_id, arrived_at FROM ({_MESSAGES})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, record_id ORDER BY {_ARRIVAL_ORDER}) = 1
"""

WINDOWED_DEDUP_MESSAGES = f"""
WITH RECURSIVE messages AS MATERIALIZED (
    SELECT topic, partition_no, offset_no, record_id, arrived_at,
        row_number() OVER (PARTITION BY topic, record_id ORDER BY {_ARRIVAL_ORDER}) AS nth
    FROM ({_MESSAGES}) WHERE reason IS NULL
), walk AS (
    SELECT *, true AS kept, arrived_at AS kept_at FROM messages WHERE nth = 1
    UNION ALL
    SELECT m.*, m.arrived_at > w.kept_at + INTERVAL 1 HOUR AS passes,
        CASE WHEN passes THEN m.arrived_at ELSE w.kept_at END
    FROM walk AS w
    JOIN messages AS m ON m.topic = w.topic AND m.record_id = w.record_id AND m.nth = w.nth + 1
)
SELECT topic, partition_no, offset_no, record_id, arrived_at FROM walk WHERE kept
"""

HOURLY_REVENUE = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, category,
    count(*) FILTER (NOT late) AS on_time_orders, count(*) FILTER (late) AS late_orders,
    coalesce({sum_money("CASE WHEN NOT late THEN total_amount END")}, 0) AS revenue
FROM (SELECT *, ingested_at > "timestamp" + INTERVAL 2 HOUR AS late FROM ({LIVE_TRANSACTIONS}))
WHERE status = 'completed' GROUP BY ALL
"""

LATEST_ORDER_STATUS = f"""
SELECT transaction_id, last(status ORDER BY nth) AS status,
    last(total_amount ORDER BY nth) AS total_amount, first(status ORDER BY nth) AS first_status,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(*) AS messages,
    count(*) FILTER (nth > 1 AND status IS DISTINCT FROM status_before) AS status_changes
FROM (
    SELECT *, row_number() OVER arrival AS nth, lag(status) OVER arrival AS status_before
    FROM ({_accepted_messages_sql(TRANSACTIONS)})
    WINDOW arrival AS (PARTITION BY transaction_id ORDER BY {_ARRIVAL_ORDER})
) GROUP BY transaction_id
"""

ENRICHED_ORDERS = f"""
SELECT transaction_id, trim(live.customer_id, ' ') AS customer_id, total_amount,
    profile.customer_id IS NOT NULL AS has_profile, total_spent, max_order_value,
    coalesce(total_spent > 50000, false) AS high_value,
    coalesce(total_amount > max_order_value, false) AS record_order
FROM ({LIVE_TRANSACTIONS}) AS live
LEFT JOIN ({CUSTOMER_PROFILES}) AS profile ON profile.customer_id = trim(live.customer_id, ' ')
"""

SESSION_WINDOWS = f"""
WITH hits AS (
    SELECT *, "timestamp" > lag("timestamp") OVER by_time + INTERVAL 30 MINUTE AS after_pause
    FROM ({_DISTINCT_HITS}) WINDOW by_time AS (PARTITION BY session_id ORDER BY "timestamp")
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY "timestamp") AS stretch
    FROM hits
)
SELECT session_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS hits,
    count(DISTINCT page) AS distinct_pages,
    coalesce(bool_or(page = '/checkout'), false) AS reached_checkout
FROM numbered GROUP BY session_id, stretch
"""

ERROR_ALERTS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") - back * INTERVAL 15 MINUTE AS period_start,
    count(*) AS hits, count(*) FILTER (failed) AS server_errors,
    server_errors / hits AS error_share,
    count(DISTINCT customer_id) FILTER (failed) AS customers_affected
FROM (
    SELECT *, status_code BETWEEN 500 AND 599 AS failed, unnest([0, 1, 2, 3]) AS back
    FROM ({_DISTINCT_HITS})
) GROUP BY period_start HAVING server_errors >= 3 AND server_errors * 10 >= hits
"""

CHECKOUT_MATCHES = f"""
SELECT session_id, checkout.customer_id, checkout_at, count(transaction_id) AS matched_orders,
    min(live.timestamp) AS first_order_at
FROM (
    SELECT DISTINCT session_id, trim(customer_id, ' ') AS customer_id, "timestamp" AS checkout_at
    FROM ({_accepted_messages_sql(WEBLOGS)}) WHERE page = '/checkout' AND customer_id IS NOT NULL
) AS checkout
LEFT JOIN ({LIVE_TRANSACTIONS}) AS live ON trim(live.customer_id, ' ') = checkout.customer_id
    AND live.timestamp BETWEEN checkout_at AND checkout_at + INTERVAL 15 MINUTE
GROUP BY ALL
"""

TRENDING_HASHTAGS = f"""
WITH elements AS (
    SELECT post_id, "timestamp"::DATE AS post_day, unnest(doc -> '$.hashtags[*]') AS tag
    FROM ({_first_accepted_messages_sql(SOCIAL)})
), counts AS (
    SELECT post_day, lower(tag ->> '$') AS hashtag, count(DISTINCT post_id) AS posts
    FROM elements WHERE json_type(tag) = 'VARCHAR' GROUP BY ALL
)
SELECT today.post_day, (row_number() OVER ranking)::INTEGER AS place, today.hashtag, today.posts,
    coalesce(yesterday.posts, 0) AS previous_posts
FROM counts AS today
LEFT JOIN counts AS yesterday
    ON yesterday.hashtag = today.hashtag AND yesterday.post_day = today.post_day - 1
WINDOW ranking AS (PARTITION BY today.post_day ORDER BY today.posts DESC, today.hashtag)
QUALIFY place <= 10
"""

LIVE_PROFILES = f"""
SELECT trim(customer_id, ' ') AS customer_id, count(session_id) AS sessions,
    count(transaction_id) AS total_orders, {sum_money("total_amount")} AS total_spent,
    count(review_id) AS total_reviews,
    {divide_and_round("sum(rating)", "count(rating)")} AS avg_rating_given,
    count(post_id) AS total_posts, max("timestamp") AS last_seen
FROM ({" UNION ALL BY NAME ".join(_live_table_sql(feed) for feed in FEEDS)})
WHERE customer_id IS NOT NULL GROUP BY 1
"""

LANDED_UPLOADS = f"SELECT feed, clean_rows, customers FROM ({UPLOAD_CLEANING_COUNTS})"


def _feed_after_replay_sql(feed: Feed, valid_predicate: str) -> str:
    event_key = (
        '(customer_id, session_id, "timestamp", page)'
        if feed is WEBLOGS
        else feed.id_column
    )
    stored_time = time(f'"{feed.time_column}"::VARCHAR')
    return f"""(
    WITH stored AS (
        SELECT to_json({event_key}) AS event, customer_id, {stored_time} AS moment, false AS added
        FROM ({CLEAN_FEEDS[feed]})
    ), offered AS (
        SELECT to_json({event_key}) AS event, customer_id, "timestamp", true
        FROM (SELECT * REPLACE (trim(customer_id, ' ') AS customer_id) FROM ({_accepted_messages_sql(feed)}))
        WHERE customer_id IS NOT NULL AND {valid_predicate}
        QUALIFY row_number() OVER (PARTITION BY event ORDER BY {_ARRIVAL_ORDER}) = 1
    )
    SELECT '{feed.name}' AS feed, moment::DATE AS event_day,
        count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
        count(DISTINCT customer_id) AS customers
    FROM (FROM stored UNION ALL FROM offered ANTI JOIN stored USING (event)) GROUP BY event_day
    )"""


FEEDS_AFTER_REPLAY = " UNION ALL ".join(
    [
        _feed_after_replay_sql(
            WEBLOGS,
            "page IS NOT NULL AND status_code IS NOT NULL AND response_time_ms > 0",
        ),
        _feed_after_replay_sql(TRANSACTIONS, "total_amount > 0 AND quantity > 0"),
        _feed_after_replay_sql(
            REVIEWS, "rating BETWEEN 1 AND 5 AND review_text IS NOT NULL"
        ),
        _feed_after_replay_sql(SOCIAL, "platform IS NOT NULL AND content IS NOT NULL"),
    ]
)
