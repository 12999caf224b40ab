"""The shop's data model: four feeds, five marts and four live tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

# Order statuses and page paths used in business logic.
COMPLETED = "completed"
LOST_STATUSES = ("cancelled", "refunded")
PRODUCT_PAGE = "/product"
CART_PAGE = "/cart"
CHECKOUT_PAGE = "/checkout"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, key and partitioning.

    If ``by_day`` is set, a store partitions the table by that column's date to allow partition
    pruning. All versions of a key must then fall in partitions that are read together.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    by_day: str | None = None

    @property
    def max_lengths(self) -> dict[str, int]:
        """The length limit, in code points, of each ``varchar`` column."""
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", t)
            for name, t in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def types(self) -> dict[str, str]:
        """The DataFrame column types, with ``varchar`` mapped to ``string``."""
        return {**self.columns, **dict.fromkeys(self.max_lengths, "string")}


@dataclass(frozen=True, eq=False)
class Feed:
    """An event type that is ingested from both uploaded files and a live topic."""

    name: str
    file_format: str
    time_column: str
    columns: Mapping[str, str]
    live: Table

    @property
    def id_column(self) -> str:
        return self.live.key[0]

    @property
    def message_fields(self) -> dict[str, str]:
        """The required fields of a live message, with their types."""
        return {name: t for name, t in self.live.types.items() if name != "ingested_at"}


# Schemas of the uploaded files, and the types and length limits of the live tables.

WEBLOGS = Feed(
    name="weblogs",
    file_format="json",
    time_column="timestamp",
    columns={
        "timestamp": "string",
        "customer_id": "string",
        "session_id": "string",
        "ip_address": "string",
        "method": "string",
        "page": "string",
        "status_code": "bigint",
        "response_time_ms": "bigint",
        "device": "string",
        "browser": "string",
        "country": "string",
        "bytes_transferred": "bigint",
    },
    live=Table(
        "live_weblogs",
        {
            "session_id": "varchar(100)",
            "customer_id": "varchar(20)",
            "ip_address": "varchar(20)",
            "method": "varchar(10)",
            "page": "varchar(100)",
            "status_code": "int",
            "response_time_ms": "int",
            "device": "varchar(20)",
            "country": "varchar(10)",
            "timestamp": "timestamp_ntz",
            "ingested_at": "timestamp_ntz",
        },
        key=("session_id",),
    ),
)

TRANSACTIONS = Feed(
    name="transactions",
    file_format="csv",
    time_column="order_date",
    columns={
        "transaction_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "quantity": "int",
        "unit_price": "double",
        "discount_pct": "double",
        "total_amount": "double",
        "payment_method": "string",
        "status": "string",
        "order_date": "timestamp_ntz",
        "delivery_date": "timestamp_ntz",
        "shipping_country": "string",
        "shipping_city": "string",
    },
    live=Table(
        "live_transactions",
        {
            "transaction_id": "varchar(50)",
            "customer_id": "varchar(20)",
            "product_id": "varchar(20)",
            "category": "varchar(50)",
            "quantity": "int",
            "unit_price": "double",
            "discount_pct": "double",
            "total_amount": "double",
            "payment_method": "varchar(50)",
            "status": "varchar(20)",
            "timestamp": "timestamp_ntz",
            "ingested_at": "timestamp_ntz",
        },
        key=("transaction_id",),
    ),
)

REVIEWS = Feed(
    name="reviews",
    file_format="json",
    time_column="review_date",
    columns={
        "review_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "rating": "bigint",
        "review_text": "string",
        "helpful_votes": "bigint",
        "verified_purchase": "boolean",
        "review_date": "string",
        "language": "string",
    },
    live=Table(
        "live_reviews",
        {
            "review_id": "varchar(50)",
            "customer_id": "varchar(20)",
            "product_id": "varchar(20)",
            "rating": "int",
            "review_text": "string",
            "verified_purchase": "boolean",
            "timestamp": "timestamp_ntz",
            "ingested_at": "timestamp_ntz",
        },
        key=("review_id",),
    ),
)

SOCIAL = Feed(
    name="social",
    file_format="json",
    time_column="posted_at",
    columns={
        "post_id": "string",
        "customer_id": "string",
        "platform": "string",
        "content": "string",
        "sentiment": "string",
        "hashtags": "array<string>",
        "likes": "bigint",
        "shares": "bigint",
        "comments": "bigint",
        "posted_at": "string",
        "country": "string",
        "is_mention": "boolean",
    },
    live=Table(
        "live_social",
        {
            "post_id": "varchar(50)",
            "customer_id": "varchar(20)",
            "platform": "varchar(20)",
            "content": "string",
            "sentiment": "varchar(20)",
            "likes": "int",
            "timestamp": "timestamp_ntz",
            "ingested_at": "timestamp_ntz",
        },
        key=("post_id",),
    ),
)

FEEDS = (WEBLOGS, TRANSACTIONS, REVIEWS, SOCIAL)

# Types, length limits and primary keys of the warehouse's mart tables.

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": "varchar(20)",
        "total_sessions": "int",
        "unique_pages_visited": "int",
        "avg_response_time": "double",
        "device_count": "int",
        "total_orders": "int",
        "total_spent": "double",
        "avg_order_value": "double",
        "max_order_value": "double",
        "categories_purchased": "int",
        "total_reviews": "int",
        "avg_rating_given": "double",
        "total_helpful_votes": "int",
        "total_posts": "int",
        "platforms_used": "int",
        "total_likes_received": "bigint",
        "total_shares": "bigint",
    },
    key=("customer_id",),
)

FACT_SALES_BY_CATEGORY = Table(
    "fact_sales_by_category",
    {
        "category": "varchar(50)",
        "total_orders": "int",
        "total_revenue": "double",
        "avg_order_value": "double",
        "avg_discount": "double",
    },
    key=("category",),
)

FACT_PRODUCT_PERFORMANCE = Table(
    "fact_product_performance",
    {
        "product_id": "varchar(20)",
        "total_sold": "int",
        "total_revenue": "double",
        "avg_rating": "double",
        "review_count": "int",
    },
    key=("product_id",),
)

DIM_PAYMENT_METHODS = Table(
    "dim_payment_methods",
    {
        "payment_method": "varchar(50)",
        "total_transactions": "int",
        "total_value": "double",
    },
    key=("payment_method",),
)

DIM_TRAFFIC_BY_DEVICE = Table(
    "dim_traffic_by_device",
    {"device": "varchar(20)", "total_sessions": "int", "avg_response_time": "double"},
    key=("device",),
)

MART_TABLES = (
    DIM_CUSTOMERS,
    FACT_SALES_BY_CATEGORY,
    FACT_PRODUCT_PERFORMANCE,
    DIM_PAYMENT_METHODS,
    DIM_TRAFFIC_BY_DEVICE,
)
