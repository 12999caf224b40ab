"""Web analytics: visits, peak concurrency, conversion funnel, page transitions and page health."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.columns import nulls_last_sort_key
from tillworks.functions.money import percent
from tillworks.functions.times import day_of, period_start, seconds_between
from tillworks.operators.cleaning import with_event_time
from tillworks.operators.keyed import union_by_name
from tillworks.operators.ordered import with_running_measures
from tillworks.operators.percentiles import with_cumulative_counts, percentile
from tillworks.operators.sessions import hits_to_spans, sessionize
from tillworks.operators.skew import salted_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import CART_PAGE, CHECKOUT_PAGE, PRODUCT_PAGE, WEBLOGS
from tillworks.sources.workspace import materialize


def visits(hits: DataFrame) -> DataFrame:
    """Sessionize each customer's hits, starting a new visit after a gap of over 30 minutes."""
    spans = materialize(
        hits_to_spans(with_event_time(hits, WEBLOGS), "customer_id", "event_time")
    )
    return sessionize(spans, "customer_id").withColumnsRenamed(
        {"started_at": "visit_start", "ended_at": "visit_end"}
    )


def compute_peak_concurrency(web_visits: DataFrame) -> DataFrame:
    """Compute each hour's visit count, peak concurrency and the time the peak was first reached.

    A visit is active from its first hit to its last, inclusive. It is exploded into one row per
    hour it overlaps, so the sweep line runs independently for each hour.
    """
    hour = timedelta(hours=1)
    visit_hours = web_visits.withColumn(
        "first_hour", period_start("visit_start", hour)
    ).withColumn("hour_start", explode(sequence("first_hour", "visit_end", lit(hour))))
    boundary_events = array(
        struct(
            greatest("visit_start", "hour_start").alias("at"), lit(1).alias("change")
        ),
        struct(col("visit_end").alias("at"), lit(-1).alias("change")),
    )
    deltas = materialize(visit_hours.select("hour_start", inline(boundary_events)))
    concurrency = with_running_measures(
        deltas, ["hour_start"], ["at", desc("change")], so_far={"open": "change"}
    )
    return concurrency.groupBy("hour_start").agg(
        count_if(col("change") > 0).alias("visits"),
        F.max("open").alias("peak_visits"),
        min_by("at", struct(-col("open"), "at")).alias("peak_at"),
    )


def compute_conversion_funnel(hits: DataFrame) -> DataFrame:
    """Count sessions reaching product, cart and checkout in order, by device of the first hit.

    Each page's first and last timestamps are enough to classify most sessions. Individual cart
    hits are rechecked only for sessions with cart hits both before the first product view and
    after the last checkout.
    """
    hits = with_event_time(hits.dropna(subset="session_id"), WEBLOGS)

    def page_hit_time(page: str) -> Column:
        return when(col("page") == page, col("event_time"))

    def is_in_funnel_order(cart_time_col: str) -> Column:
        return col(cart_time_col).between(col("first_product"), col("last_checkout"))

    sessions = materialize(
        hits.groupBy("session_id").agg(
            min_by("device", nulls_last_sort_key("event_time", "device")).alias(
                "device"
            ),
            F.min(page_hit_time(PRODUCT_PAGE)).alias("first_product"),
            F.min(page_hit_time(CART_PAGE)).alias("first_cart"),
            F.max(page_hit_time(CART_PAGE)).alias("last_cart"),
            F.max(page_hit_time(CHECKOUT_PAGE)).alias("last_checkout"),
        )
    )
    ambiguous_sessions = sessions.filter(
        "first_cart < first_product AND last_cart > last_checkout"
    )
    cart_hits = hits.filter(col("page") == CART_PAGE).select("session_id", "event_time")
    resolved_conversions = (
        salted_join(cart_hits, ambiguous_sessions, ["session_id"])
        .filter(is_in_funnel_order("event_time"))
        .select("session_id", "device", lit(True).alias("checked_out"))
        .distinct()
    )
    funnel_steps = {
        "sessions": lit(True),
        "viewed": isnotnull("first_product"),
        "carted": col("last_cart") >= col("first_product"),
        "checked_out": is_in_funnel_order("first_cart")
        | is_in_funnel_order("last_cart"),
    }
    return (
        union_by_name([sessions.withColumns(funnel_steps), resolved_conversions])
        .groupBy("device")
        .agg(*[count_if(step).alias(step) for step in funnel_steps])
        .withColumn("conversion_pct", percent("checked_out", "sessions"))
    )


def compute_page_transitions(hits: DataFrame) -> DataFrame:
    """Compute the count, share and average duration of page-to-page transitions within sessions.

    Exits have a null ``to_page`` and are counted as a page's hits minus its outgoing transitions.
    """
    hits = with_event_time(hits.dropna(subset="session_id"), WEBLOGS)
    lagged_hits = with_running_measures(
        materialize(hits.select("session_id", "event_time", "page")),
        ["session_id"],
        ["event_time", "page"],
        previous={"from_page": "page", "left_at": "event_time"},
    )
    page_pairs = materialize(
        lagged_hits.groupBy("from_page", col("page").alias("to_page")).agg(
            count("*").alias("moves"),
            F.sum(seconds_between("left_at", "event_time")).alias("seconds"),
        )
    )
    transitions = page_pairs.dropna(subset="from_page")
    page_totals = (
        union_by_name(
            [
                transitions,
                page_pairs.selectExpr("to_page AS from_page", "moves AS hits"),
            ]
        )
        .groupBy("from_page")
        .agg(F.sum("hits").alias("hits"), zeroifnull(F.sum("moves")).alias("moves"))
    )
    exits = page_totals.withColumn("moves", col("hits") - col("moves")).filter(
        "moves > 0"
    )
    return union_by_name(
        [salted_join(transitions, page_totals.drop("moves"), ["from_page"]), exits]
    ).select(
        "from_page",
        "to_page",
        "moves",
        (col("moves") / col("hits")).alias("share"),
        (col("seconds").cast("double") / col("moves")).alias("avg_seconds"),
    )


def compute_page_health(hits: DataFrame) -> DataFrame:
    """Compute hit counts, error counts and exact response-time percentiles per day and page."""
    group_keys = ["hit_day", "page"]
    latency_col = "response_time_ms"
    count_exprs = {
        "hits": count("*"),
        "client_errors": count_if(col("status_code").between(400, 499)),
        "server_errors": count_if(col("status_code").between(500, 599)),
    }
    histogram = (
        hits.withColumn("hit_day", day_of("timestamp"))
        .groupBy(*group_keys, latency_col)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return (
        with_cumulative_counts(histogram, group_keys, latency_col, "hits")
        .groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            *[percentile(latency_col, pct).alias(f"p{pct}_ms") for pct in (50, 95, 99)],
            F.max(latency_col).alias("max_ms"),
        )
    )


def run_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's hits into visits using an inactivity timeout."""
    return visits(read_clean_history(spark, data_dir, WEBLOGS))


def run_peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent visits per hour for capacity planning."""
    return compute_peak_concurrency(
        visits(read_clean_history(spark, data_dir, WEBLOGS))
    )


def run_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step (product, cart, checkout) per device."""
    return compute_conversion_funnel(read_clean_history(spark, data_dir, WEBLOGS))


def run_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outgoing transitions and exits for each page."""
    return compute_page_transitions(read_clean_history(spark, data_dir, WEBLOGS))


def run_page_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, errors and response times per page and day."""
    return compute_page_health(read_clean_history(spark, data_dir, WEBLOGS))
