"""Registry of all jobs that run on a data directory, with their reference SQL where available."""

from tillworks.analytics import (
    catalog,
    customers,
    feeds,
    households,
    journeys,
    products,
    quality,
    sales,
    sketches,
    social,
    web,
)
from tillworks.analytics import sql as analytics_sql
from tillworks.models import (
    forecast,
    loss_risk,
    propensity,
    recommendations,
    segments,
    sentiment,
    topics,
)
from tillworks.plans import (
    archive_replay,
    backfill,
    cleaning,
    daily_sales,
    files,
    incremental_profiles,
    marts,
    profiles,
    refresh,
    reports,
    retention,
    warehouse,
    weblog_lake,
)
from tillworks.plans import sql as plans_sql
from tillworks.streaming import (
    archive,
    checkouts,
    dedup,
    hashtags,
    ingest,
    landing,
    live_profiles,
    live_reports,
    monitoring,
    orders,
    publish,
    screening,
    subscription,
    traffic,
)
from tillworks.streaming import sql as streaming_sql

SQL_REFERENCES = {
    cleaning.run_clean_feeds_from_files: plans_sql.UPLOAD_CLEANING_COUNTS,
    cleaning.run_clean_weblogs: plans_sql.CLEAN_WEBLOGS,
    cleaning.run_clean_transactions: plans_sql.CLEAN_TRANSACTIONS,
    cleaning.run_clean_reviews: plans_sql.CLEAN_REVIEWS,
    cleaning.run_clean_social: plans_sql.CLEAN_SOCIAL,
    cleaning.run_cleaning_audit: plans_sql.CLEANING_AUDIT,
    files.run_scan_weblog_files: plans_sql.UPLOADED_WEBLOGS,
    files.run_scan_social_files: plans_sql.UPLOADED_SOCIAL,
    files.run_scan_transaction_files: plans_sql.UPLOADED_TRANSACTIONS,
    files.run_scan_review_files: plans_sql.UPLOADED_REVIEWS,
    files.run_infer_feed_schemas: plans_sql.UPLOADED_FIELDS,
    files.run_store_orders_by_month: plans_sql.ORDERS_BY_MONTH,
    files.run_export_orders: plans_sql.CLEAN_TRANSACTIONS,
    files.run_merge_csv_parts: plans_sql.CLEAN_REVIEWS,
    profiles.run_customer_360: plans_sql.CUSTOMER_PROFILES,
    profiles.run_web_activity: plans_sql.WEB_ACTIVITY,
    profiles.run_order_activity: plans_sql.ORDER_ACTIVITY,
    profiles.run_review_activity: plans_sql.REVIEW_ACTIVITY,
    profiles.run_social_activity: plans_sql.SOCIAL_ACTIVITY,
    marts.run_build_marts: plans_sql.MART_CONTROL_TOTALS,
    marts.run_sales_by_category: plans_sql.SALES_BY_CATEGORY,
    marts.run_product_performance: plans_sql.PRODUCT_PERFORMANCE,
    marts.run_payment_methods: plans_sql.PAYMENT_METHODS,
    marts.run_traffic_by_device: plans_sql.TRAFFIC_BY_DEVICE,
    marts.run_product_sales: plans_sql.PRODUCT_SALES,
    marts.run_product_ratings: plans_sql.PRODUCT_RATINGS,
    reports.run_top_customers: plans_sql.TOP_CUSTOMERS,
    reports.run_top_spenders: plans_sql.TOP_SPENDERS,
    reports.run_category_revenue: plans_sql.CATEGORY_REVENUE,
    reports.run_top_products: plans_sql.TOP_PRODUCTS,
    reports.run_payment_share: plans_sql.PAYMENT_SHARE,
    reports.run_device_share: plans_sql.DEVICE_SHARE,
    reports.run_high_value_customers: plans_sql.HIGH_VALUE_CUSTOMERS,
    reports.run_engaged_customers: plans_sql.ENGAGED_CUSTOMERS,
    warehouse.run_load_warehouse: plans_sql.WAREHOUSE_LOADS,
    warehouse.run_constraint_violations: plans_sql.CONSTRAINT_VIOLATIONS,
    refresh.run_batch_refresh: plans_sql.REFRESHED_OUTPUTS,
    backfill.run_insert_if_absent: plans_sql.BACKFILLED_ORDERS,
    incremental_profiles.run_customer_360_incremental: plans_sql.PROFILES_WITH_UPLOADS,
    daily_sales.run_daily_sales_restatement: plans_sql.RESTATED_DAILY_SALES,
    weblog_lake.run_weblog_lake_append: plans_sql.WEBLOG_LAKE_DAYS,
    retention.run_purge_inactive_customers: plans_sql.PURGE_AUDIT,
    archive_replay.run_replay_archive: streaming_sql.FEEDS_AFTER_REPLAY,
    ingest.run_ingest_all_topics: streaming_sql.INGEST_TOTALS,
    ingest.run_ingest_transactions: streaming_sql.LIVE_TRANSACTIONS,
    ingest.run_ingest_weblogs: streaming_sql.LIVE_WEBLOGS,
    ingest.run_ingest_reviews: streaming_sql.LIVE_REVIEWS,
    ingest.run_ingest_social: streaming_sql.LIVE_SOCIAL,
    ingest.run_ingest_with_state: streaming_sql.LIVE_TABLE_SUMMARY,
    screening.run_rejected_events: streaming_sql.REJECTED_MESSAGES,
    live_reports.run_live_transaction_feed: streaming_sql.LIVE_TRANSACTION_FEED,
    live_reports.run_live_category_revenue: streaming_sql.LIVE_CATEGORY_REVENUE,
    live_reports.run_live_sentiment_share: streaming_sql.LIVE_SENTIMENT_SHARE,
    subscription.run_subscribe_from_latest: streaming_sql.CONSUMER_OFFSETS,
    monitoring.run_route_topics: streaming_sql.ROUTE_COUNTS,
    monitoring.run_ingest_counts: streaming_sql.HOURLY_INTAKE,
    archive.run_stream_archive_to_lake: streaming_sql.ARCHIVE_INVENTORY,
    dedup.run_stream_dedup: streaming_sql.GLOBAL_DEDUP_MESSAGES,
    dedup.run_stream_dedup_horizon: streaming_sql.WINDOWED_DEDUP_MESSAGES,
    live_profiles.run_stream_customer_profile: streaming_sql.LIVE_PROFILES,
    orders.run_stream_order_upsert: streaming_sql.LATEST_ORDER_STATUS,
    orders.run_stream_hourly_revenue: streaming_sql.HOURLY_REVENUE,
    orders.run_stream_enrich_orders: streaming_sql.ENRICHED_ORDERS,
    traffic.run_stream_error_alerts: streaming_sql.ERROR_ALERTS,
    traffic.run_stream_sessions: streaming_sql.SESSION_WINDOWS,
    checkouts.run_stream_checkout_to_order: streaming_sql.CHECKOUT_MATCHES,
    hashtags.run_stream_trending_hashtags: streaming_sql.TRENDING_HASHTAGS,
    landing.run_stream_clean_uploads: streaming_sql.LANDED_UPLOADS,
    quality.run_order_total: analytics_sql.ORDER_TOTAL_CHECK,
    quality.run_repeated_ids: analytics_sql.REPEATED_IDS,
    quality.run_batch_live_reconciliation: analytics_sql.RECONCILIATION,
    quality.run_unified_category_revenue: analytics_sql.UNIFIED_REVENUE,
    feeds.run_feed_column_profile: analytics_sql.COLUMN_PROFILES,
    feeds.run_upload_drift: analytics_sql.LABEL_DRIFT,
    customers.run_customer_spend_history: analytics_sql.SPEND_HISTORY,
    customers.run_customer_feed_coverage: analytics_sql.FEED_COVERAGE,
    customers.run_customer_timeline: analytics_sql.CUSTOMER_TIMELINE,
    customers.run_rfm_scores: analytics_sql.RFM_SCORES,
    customers.run_weekly_cohort_retention: analytics_sql.COHORT_RETENTION,
    customers.run_second_order_curve: analytics_sql.SECOND_ORDER_CURVE,
    households.run_identity_clusters: analytics_sql.IDENTITY_CLUSTERS,
    web.run_web_visits: analytics_sql.WEB_VISITS,
    web.run_peak_concurrent_visits: analytics_sql.PEAK_CONCURRENCY,
    web.run_conversion_funnel: analytics_sql.CONVERSION_FUNNEL,
    web.run_page_transitions: analytics_sql.PAGE_TRANSITIONS,
    web.run_page_health_daily: analytics_sql.PAGE_HEALTH,
    journeys.run_abandoned_carts: analytics_sql.ABANDONED_CARTS,
    journeys.run_order_attribution: analytics_sql.ORDER_ATTRIBUTION,
    journeys.run_multi_touch_attribution: analytics_sql.LINEAR_ATTRIBUTION,
    journeys.run_review_purchase_check: analytics_sql.REVIEW_CLAIMS,
    sales.run_category_revenue_trend: analytics_sql.REVENUE_TREND,
    sales.run_sales_cube: analytics_sql.SALES_CUBE,
    sales.run_delivery_times: analytics_sql.DELIVERY_TIMES,
    catalog.run_product_catalog: analytics_sql.PRODUCT_CATALOG,
    products.run_top_products_per_category: analytics_sql.TOP_PRODUCTS_PER_CATEGORY,
    products.run_product_revenue_concentration: analytics_sql.REVENUE_CONCENTRATION,
    products.run_products_bought_together: analytics_sql.BOUGHT_TOGETHER,
    social.run_hashtag_sentiment: analytics_sql.HASHTAG_SENTIMENT,
    sketches.run_approx_heavy_hitters: analytics_sql.HEAVY_HITTERS,
}

JOBS_WITHOUT_SQL_REFERENCE = (
    files.run_scan_transactions_inferred,
    publish.run_publish_events,
    products.run_product_rank,
    products.run_adjusted_product_ratings,
    sketches.run_approx_rolling_visitors,
    sketches.run_approx_latency_percentiles,
    segments.run_customer_segments,
    recommendations.run_product_recommendations,
    propensity.run_repeat_purchase_propensity,
    loss_risk.run_order_loss_risk,
    sentiment.run_review_polarity_model,
    sentiment.run_post_sentiment_model,
    forecast.run_category_demand_forecast,
    topics.run_review_topics,
)
