"""E-commerce reports: transactions, buyers and the purchase funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    get,
    lit,
    posexplode,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from footfall.functions import measures
from footfall.functions.events import (
    SESSION_KEY,
    VISITOR_KEY,
    all_not_null,
    has_event_name,
    is_sale,
    moment,
    page,
)
from footfall.functions.numbers import to_money, ratio, total
from footfall.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, period_number
from footfall.operators.funnels import count_steps_reached
from footfall.operators.lookups import Lookup
from footfall.operators.relational import scalar_aggregate
from footfall.operators.sessions import converted_sessions, sessions
from footfall.operators.timeline import asof_join, running_sum
from footfall.sources import dataset
from footfall.sources.scratch import materialize_with_metrics

FUNNEL = ("view_item", "add_to_cart", "begin_checkout", "purchase")
SCORE_LEVELS = 5


def transaction_ledger(events: DataFrame) -> DataFrame:
    """Return one row per transaction, with refunds and revenue overcounted by duplicate purchases.

    The transaction value is the maximum amount sent; ``booked_usd`` is the amount the marts count.
    """
    amount = to_money("purchase_revenue_usd")
    order_value = F.max(when(is_sale(), amount))
    booked_revenue = F.sum(when(is_sale(), amount))
    return (
        events.where(
            all_not_null("transaction_id") & (col("purchase_revenue_usd") != 0)
        )
        .groupBy("transaction_id")
        .agg(
            count_if(is_sale()).alias("sale_rows"),
            count_distinct(when(is_sale(), col(VISITOR_KEY))).alias("visitors"),
            F.min(when(is_sale(), col("event_timestamp"))).alias("first_sale_at"),
            order_value.cast("double").alias("amount_usd"),
            booked_revenue.cast("double").alias("booked_usd"),
            (booked_revenue - order_value).cast("double").alias("overcount_usd"),
            total(when(~is_sale(), -amount)).cast("double").alias("refunded_usd"),
        )
        .where(col("sale_rows") > 0)
    )


def rfm_scores(events: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are based on the share of buyers who rank strictly lower, so ties get the same score.
    """
    buyers, stats = materialize_with_metrics(
        events.where(all_not_null(VISITOR_KEY, "purchase_revenue_usd"))
        .groupBy(VISITOR_KEY)
        .agg(
            F.max(when(is_sale(), col("event_date"))).alias("last_sale"),
            measures.transactions().alias("transactions"),
            measures.revenue().alias("revenue"),
        )
        .where(all_not_null("last_sale")),
        buyers=count("*"),
    )
    rfm_metrics = {
        "recency_score": unix_date("last_sale"),
        "frequency_score": col("transactions"),
        "money_score": col("revenue"),
    }
    bounds = _compute_quintile_bounds(buyers, rfm_metrics, stats["buyers"])

    def compute_score(name: str) -> Column:
        points = [
            (rfm_metrics[name] > bound).cast("int") for bound in bounds.get(name, [])
        ]
        return sum(points, lit(1)).alias(name)

    return buyers.select(
        VISITOR_KEY,
        datediff(scalar_aggregate(events, F.max("event_date")), "last_sale").alias(
            "recency_days"
        ),
        "transactions",
        col("revenue").cast("double").alias("revenue_usd"),
        *map(compute_score, rfm_metrics),
    )


def _compute_quintile_bounds(
    buyers: DataFrame, metrics: dict[str, Column], buyer_count: int
) -> dict[str, list]:
    """Return the four exact quintile bounds per metric. Each bound exceeded adds one to the score.

    Ranks use a bucketed running sum over the distinct values to avoid a single-partition sort.
    """
    value_counts = (
        buyers.select(*[metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    # Log-scale buckets with a relative width of 0.1% work for days, counts and amounts.
    bucket = floor(asinh("value") * 1000)
    ranked = running_sum(
        value_counts, ["merit"], "value", {"rank": col("count")}, bucket
    )
    quintiles = [
        F.min(when(col("rank") * SCORE_LEVELS >= level * buyer_count, col("value")))
        for level in range(1, SCORE_LEVELS)
    ]
    return dict(ranked.groupBy("merit").agg(array(*quintiles)).collect())


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Return each buyer's elapsed time, sessions, page views and sources up to first purchase."""
    valid_events = events.where(all_not_null(VISITOR_KEY, "event_timestamp"))
    first_purchase_at = F.min("event_timestamp").alias("bought_at")
    buyers = Lookup(
        valid_events.where(is_sale()).groupBy(VISITOR_KEY).agg(first_purchase_at),
        [VISITOR_KEY],
    )
    elapsed_micros = unix_micros("first_purchase_at") - unix_micros("first_event_at")
    return (
        buyers.join(valid_events)
        .where(col("event_timestamp") <= col("bought_at"))
        .groupBy(VISITOR_KEY)
        .agg(
            F.min("event_timestamp").alias("first_event_at"),
            F.min("bought_at").alias("first_purchase_at"),
            count_distinct("session_id").alias("sessions"),
            measures.pageviews().alias("pageviews"),
            count_distinct("traffic_source").alias("sources"),
        )
        .select(
            VISITOR_KEY,
            "first_event_at",
            "first_purchase_at",
            period_number(elapsed_micros, MICROS_PER_SECOND).alias(
                "seconds_to_purchase"
            ),
            "sessions",
            "pageviews",
            "sources",
        )
    )


def purchase_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Count sessions per device that reach each of ``steps`` in order, allowing equal timestamps."""
    valid_events = events.where(all_not_null(*SESSION_KEY, "event_timestamp"))
    conditions = [has_event_name(name) for name in steps]
    step_counts = [count_if(col("reached") > index) for index in range(len(steps))]
    index, reached = col("index"), col("reached")
    return (
        count_steps_reached(
            valid_events,
            SESSION_KEY,
            moment(),
            conditions,
            attributes=["device_category"],
        )
        .groupBy("device_category")
        .agg(array(*step_counts).alias("reached"))
        .select("*", posexplode(lit(list(steps))).alias("index", "event_name"))
        .select(
            "device_category",
            (index + 1).alias("step"),
            "event_name",
            get(reached, index).alias("sessions"),
            ratio(get(reached, index), get(reached, index - 1)).alias(
                "share_of_previous"
            ),
        )
    )


def abandoned_carts(events: DataFrame, patience_hours: int = 24) -> DataFrame:
    """Return sessions whose visitor did not buy within ``patience_hours`` of the last add-to-cart.

    ``still_open`` marks carts whose deadline falls after the latest event in the data.
    """
    valid_events = events.where(all_not_null(VISITOR_KEY, "event_timestamp"))
    carts = sessions(
        valid_events.where(has_event_name("add_to_cart")),
        F.max(moment()).alias("moment"),
        total(to_money("event_value_in_usd")).cast("double").alias("cart_value_usd"),
    )
    purchases = valid_events.where(is_sale()).select(VISITOR_KEY, moment()).distinct()
    deadline = col("moment") + patience_hours * MICROS_PER_HOUR
    next_purchase = col("match.moment")
    return (
        asof_join(carts, purchases, [VISITOR_KEY], "moment", forward=True)
        .where(next_purchase.isNull() | (next_purchase > deadline))
        .select(
            *SESSION_KEY,
            timestamp_micros("moment").alias("last_add_at"),
            timestamp_micros(next_purchase).alias("next_purchase_at"),
            col("events").alias("additions"),
            "cart_value_usd",
            (scalar_aggregate(events, F.max(moment())) < deadline).alias("still_open"),
        )
    )


def product_performance(events: DataFrame) -> DataFrame:
    """Count sessions with a view, an add-to-cart and a conversion for each product page.

    Orders have no line items, so a conversion is attributed to every product added in the session.
    """
    is_view = has_event_name("view_item")
    is_add_to_cart = has_event_name("add_to_cart")
    interactions = (
        events.where(
            (is_view | is_add_to_cart) & all_not_null(*SESSION_KEY, "page_location")
        )
        .groupBy(*SESSION_KEY, page())
        .agg(
            bool_or(is_view).alias("viewed"),
            bool_or(is_add_to_cart).alias("added"),
            total(when(is_add_to_cart, to_money("event_value_in_usd"))).alias(
                "cart_value"
            ),
        )
    )
    return (
        Lookup(converted_sessions(events), SESSION_KEY)
        .join(interactions, "left")
        .groupBy("page")
        .agg(
            count("*").alias("sessions"),
            count_if("viewed").alias("viewing_sessions"),
            count_if("added").alias("adding_sessions"),
            count_if(col("added") & col("converted")).alias("converting_sessions"),
            F.sum("cart_value").cast("double").alias("cart_value_usd"),
        )
        .withColumn("add_rate", ratio("adding_sessions", "sessions"))
        .withColumn(
            "cart_conversion_rate", ratio("converting_sessions", "adding_sessions")
        )
    )


def query_transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplicated transactions with their refunds and overcounted revenue."""
    return transaction_ledger(dataset.events(spark, data_dir))


def query_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary scores for all buyers."""
    return rfm_scores(dataset.events(spark, data_dir))


def query_time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report elapsed time and activity up to each buyer's first purchase."""
    return time_to_first_purchase(dataset.events(spark, data_dir))


def query_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions per device at each step: product view, cart, checkout and purchase."""
    return purchase_funnel(dataset.events(spark, data_dir))


def query_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carts without a purchase within 24 hours, for follow-up campaigns."""
    return abandoned_carts(dataset.events(spark, data_dir))


def query_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view, add-to-cart and conversion metrics per product."""
    return product_performance(dataset.events(spark, data_dir))
