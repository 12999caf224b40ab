"""Customer journey analytics: cart abandonment, revenue attribution and review verification.

Each customer's records are unioned and scanned in time order. This avoids a range join, which
would pair every order of the guest account with all of its hits.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.columns import first_matching_label
from tillworks.functions.money import (
    TOTAL_PART_TYPES,
    as_double,
    exact_sum,
    split_amount,
    build_total,
)
from tillworks.functions.times import parse_timestamp
from tillworks.operators.cleaning import with_event_time
from tillworks.operators.keyed import union_by_name
from tillworks.operators.ordered import asof_join, with_running_measures_for_hot_keys
from tillworks.operators.skew import find_hot_keys
from tillworks.plans.cleaning import read_all_clean_history
from tillworks.schemas import CART_PAGE, REVIEWS, TRANSACTIONS, WEBLOGS
from tillworks.sources.workspace import materialize

CART_GRACE_PERIOD = timedelta(hours=24)
ATTRIBUTION_WINDOW = timedelta(hours=24)


def find_abandoned_carts(
    hits: DataFrame, orders: DataFrame, grace_period: timedelta = CART_GRACE_PERIOD
) -> DataFrame:
    """Return the carts whose customer did not go on to place an order in time.

    A cart is a session's hits on the cart page. It is abandoned if there is no order between
    its first hit and ``grace_period`` after its last.
    """
    cart_hits = with_event_time(
        hits.filter(col("page") == CART_PAGE).dropna(subset="session_id"), WEBLOGS
    )
    carts = materialize(
        cart_hits.groupBy("customer_id", "session_id").agg(
            F.min("event_time").alias("first_cart_at"),
            F.max("event_time").alias("last_cart_at"),
            count("*").alias("cart_hits"),
        )
    )
    deadline = col("last_cart_at") + lit(grace_period)
    order_dates = orders.select("customer_id", "order_date")
    joined = asof_join(carts, order_dates, ["customer_id"], deadline, "order_date")
    return joined.filter("match IS NULL OR match.order_date < first_cart_at").drop(
        "match"
    )


def attribute_orders(
    hits: DataFrame, orders: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each order to its customer's last hit within ``lookback``, if any (last touch)."""
    hit_cols = ["session_id", "device", "page"]
    hits = with_event_time(hits, WEBLOGS).select(
        "customer_id", col("event_time").alias("hit_time"), *hit_cols
    )
    orders = orders.select(
        "transaction_id", "customer_id", "order_date", "total_amount"
    )
    joined = asof_join(
        orders, hits, ["customer_id"], "order_date", "hit_time", prefer=hit_cols
    )
    in_window = col("match.hit_time") >= col("order_date") - lit(lookback)
    joined = joined.withColumn("match", when(in_window, col("match")))
    return joined.select(*orders.columns, "match.*")


def attribute_revenue_linearly(
    hits: DataFrame, orders: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute revenue per device and page using linear multi-touch attribution.

    Each purchase is split evenly across its customer's hits from ``lookback`` before it up to
    the purchase time. The first pass counts those hits as the running count at the window end
    minus the running count at the window start. The second pass adds the per-hit share at the
    window start and subtracts it at the end, so the running sum at a hit is its total credit.
    Purchases with no hits in their window are left unattributed.
    """
    purchase_keys = ["customer_id", "order_date"]
    touchpoint_exprs = [
        "customer_id",
        "event_time AS at",
        "0 AS edge",
        "device",
        "page",
    ]
    touchpoints = materialize(
        with_event_time(hits, WEBLOGS).selectExpr(*touchpoint_exprs)
    )
    purchases = materialize(
        orders.dropna(subset="order_date")
        .groupBy(*purchase_keys)
        .agg(as_double(exact_sum("total_amount")).alias("amount"))
    )
    hot_keys = find_hot_keys(
        union_by_name([touchpoints, purchases, purchases]), ["customer_id"]
    )
    edge = col("edge")
    window_end = col("order_date")
    window_edges = array(
        struct((window_end - lit(lookback)).alias("at"), lit(-1).alias("edge")),
        struct(window_end.alias("at"), lit(1).alias("edge")),
    )

    def compute_running_sums(windows: DataFrame, **measures: Column) -> DataFrame:
        events = union_by_name([touchpoints, windows.select("*", inline(window_edges))])
        return with_running_measures_for_hot_keys(
            events, ["customer_id"], ["at", "edge"], hot_keys, so_far=measures
        )

    shares = materialize(
        compute_running_sums(purchases, seen=(edge == 0).cast("bigint"))
        .filter(edge != 0)
        .groupBy(*purchase_keys)
        .agg(try_divide(F.max("amount"), F.sum(edge * col("seen"))).alias("share"))
        .dropna()
    )
    hit_credit = when(
        col("open_windows") > 0, as_double(build_total(*TOTAL_PART_TYPES))
    )
    return (
        compute_running_sums(
            shares, open_windows=-edge, **split_amount(-edge * col("share"))
        )
        .filter(edge == 0)
        .groupBy("device", "page")
        .agg(
            count("*").alias("hits"),
            count_if(col("open_windows") > 0).alias("assisting_hits"),
            zeroifnull(F.sum(hit_credit)).alias("credited_revenue"),
        )
    )


def check_review_claims(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Check each review's verified-purchase flag against its author's prior product orders."""
    join_keys = ["customer_id", "product_id"]
    claims = reviews.select(
        "review_id",
        *join_keys,
        "verified_purchase",
        parse_timestamp("review_date").alias("written_at"),
    )
    order_dates = orders.select(*join_keys, "order_date")
    joined = asof_join(
        claims,
        order_dates,
        join_keys,
        "written_at",
        "order_date",
        count_as="prior_orders",
    )
    verdict_rules = {
        "unknown": isnull("product_id") | isnull("written_at"),
        "confirmed": col("prior_orders") > 0,
        "unsupported": col("verified_purchase"),
    }
    return joined.select(
        "review_id",
        *join_keys,
        "verified_purchase",
        "prior_orders",
        col("match.order_date").alias("last_order_date"),
        first_matching_label(verdict_rules, "unclaimed").alias("verdict"),
    )


def run_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions in which a customer used the cart but ordered nothing within a day."""
    clean_feeds = read_all_clean_history(spark, data_dir)
    return find_abandoned_carts(clean_feeds[WEBLOGS], clean_feeds[TRANSACTIONS])


def run_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order's revenue to the session and device of the last web hit before it."""
    clean_feeds = read_all_clean_history(spark, data_dir)
    return attribute_orders(clean_feeds[WEBLOGS], clean_feeds[TRANSACTIONS])


def run_multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split revenue across all hits in the 24 hours before a purchase, so browsing gets credit."""
    clean_feeds = read_all_clean_history(spark, data_dir)
    return attribute_revenue_linearly(clean_feeds[WEBLOGS], clean_feeds[TRANSACTIONS])


def run_review_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each review's verified-purchase claim against its author's orders."""
    clean_feeds = read_all_clean_history(spark, data_dir)
    return check_review_claims(clean_feeds[REVIEWS], clean_feeds[TRANSACTIONS])
