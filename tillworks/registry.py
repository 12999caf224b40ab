"""Registry mapping CLI names to reports, jobs and their stored results."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks import analytics, models, plans, schemas, streaming
from tillworks.plans import reports
from tillworks.plans.daily_sales import DAILY_SALES_JOB, daily_sales
from tillworks.plans.incremental_profiles import (
    INCREMENTAL_PROFILES_JOB,
    current_profiles,
)
from tillworks.plans.weblog_lake import WEBLOG_LAKE_JOB, lake_days
from tillworks.sources.store import Store
from tillworks.streaming import (
    checkouts,
    dedup,
    hashtags,
    ingest,
    live_profiles,
    live_reports,
    monitoring,
    orders,
    subscription,
    traffic,
)

MART_REPORTS = {
    "top-customers": (reports.top_customers, schemas.DIM_CUSTOMERS),
    "top-spenders": (reports.top_spenders, schemas.DIM_CUSTOMERS),
    "high-value-customers": (reports.high_value_customers, schemas.DIM_CUSTOMERS),
    "engaged-customers": (reports.engaged_customers, schemas.DIM_CUSTOMERS),
    "category-revenue": (reports.category_revenue, schemas.FACT_SALES_BY_CATEGORY),
    "top-products": (reports.top_products, schemas.FACT_PRODUCT_PERFORMANCE),
    "payment-share": (reports.payment_share, schemas.DIM_PAYMENT_METHODS),
    "device-share": (reports.device_share, schemas.DIM_TRAFFIC_BY_DEVICE),
}

LIVE_REPORTS = {
    "transaction-feed": (live_reports.live_transaction_feed, schemas.TRANSACTIONS.live),
    "category-revenue": (live_reports.live_category_revenue, schemas.TRANSACTIONS.live),
    "sentiment-share": (live_reports.live_sentiment_share, schemas.SOCIAL.live),
}

INCREMENTAL_JOBS = {
    "profiles": INCREMENTAL_PROFILES_JOB,
    "daily-sales": DAILY_SALES_JOB,
    "weblog-lake": WEBLOG_LAKE_JOB,
}

LIVE_JOBS = {
    "positions": subscription.OFFSET_TRACKING_JOB,
    "routes": monitoring.ROUTE_COUNTS_JOB,
    "intake": monitoring.HOURLY_INTAKE_JOB,
    "dedup": dedup.GLOBAL_DEDUP_JOB,
    "dedup-hourly": dedup.WINDOWED_DEDUP_JOB,
    "live-profiles": live_profiles.LIVE_PROFILES_JOB,
    "order-status": orders.LATEST_ORDER_STATUS_JOB,
    "hourly-revenue": orders.HOURLY_REVENUE_JOB,
    "sessions": traffic.LIVE_SESSIONS_JOB,
    "error-alerts": traffic.ERROR_ALERTS_JOB,
    "checkouts": checkouts.CHECKOUT_MATCHING_JOB,
    "hashtags": hashtags.TRENDING_HASHTAGS_JOB,
}

STORED_RESULTS: dict[str, Callable[[Store], DataFrame]] = {
    "profiles": current_profiles,
    "daily-sales": daily_sales,
    "weblog-lake": lake_days,
    "live-profiles": live_profiles.live_profiles,
    "hourly-revenue": orders.hourly_revenue,
    "quarantine": partial(Store.read, table=ingest.QUARANTINE),
    "positions": partial(Store.read, table=subscription.CONSUMER_OFFSETS),
    "routes": partial(Store.read, table=monitoring.ROUTE_COUNTS),
    "intake": partial(Store.read, table=monitoring.HOURLY_INTAKE),
    "dedup": partial(Store.read, table=dedup.DEDUPLICATED_MESSAGES),
    "order-status": partial(Store.read, table=orders.ORDER_STATUS),
    "enriched-orders": partial(Store.read, table=orders.ENRICHED_ORDERS),
    "sessions": partial(Store.read, table=traffic.SESSION_WINDOWS),
    "error-alerts": traffic.raised_alerts,
    "checkouts": partial(Store.read, table=checkouts.CHECKOUT_MATCHES),
    "hashtags": partial(Store.read, table=hashtags.TAG_RANKING),
}


def data_folder_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the ``run_<name>(spark, data_dir)`` entry points and return them keyed by name."""
    return {
        name.removeprefix("run_"): function
        for package in (analytics, models, plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(importlib.import_module(module.name))
        if name.startswith("run_")
    }
