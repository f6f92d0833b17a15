"""Which new orders will probably arrive late, learned from how long past deliveries took.

An order is late if its delivery takes longer than the time between purchase
and estimate.  Past deliveries give the share that took longer than any time,
for all customers and for each customer state; a state with few deliveries
leans on the overall share.  Nothing of the order itself is used but its
purchase, its estimate and its customer's state.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_code
from ..operators.relational import first_row_per_key
from ..sources.feeds import Feeds

log = logging.getLogger(__name__)

# Of orders purchased later before the cut, only the fast deliveries are known yet.
SETTLED_DAYS = 60
# The overall share counts as much as this many deliveries of a state.
OVERALL_WEIGHT = 500
# Deliveries that took longer count as this many hours.
MOST_HOURS = 24 * 365


def _orders(feeds: Feeds) -> DataFrame:
    """Orders with their customer's state and their promised and actual hours from the purchase."""
    customers = feeds.raw("shoppers").select("customer_id", "customer_state", "line_no")
    states = first_row_per_key(customers, ["customer_id"], [F.col("line_no")]).select(
        "customer_id", F.coalesce(normalize_code(F.col("customer_state")), F.lit("")).alias("state")
    )

    def hours(until: str) -> F.Column:
        taken = F.timestamp_diff("HOUR", F.col("order_purchase_timestamp"), F.col(until))
        return F.least(F.greatest(taken, F.lit(0)), F.lit(MOST_HOURS)).cast("int")

    orders = feeds.typed("order_headers").where(F.col("order_purchase_timestamp").isNotNull())
    return orders.join(states, "customer_id", "left").select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        F.coalesce("state", F.lit("")).alias("state"), hours("order_estimated_delivery_date").alias("promised"),
        hours("order_delivered_customer_date").alias("taken"),
    )


def longer_shares(past: DataFrame) -> DataFrame:
    """For each state and number of hours: how many of its deliveries took longer, and all of them."""
    counts = past.groupBy("state", "taken").agg(F.count("*").alias("n"))
    # At most one row per hour of a year and state, so a state's rows fit one task.
    hours = past.select("state").distinct().select("state", F.explode(F.sequence(F.lit(0), F.lit(MOST_HOURS))).alias("taken"))
    filled = hours.join(counts, ["state", "taken"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    later = Window.partitionBy("state").orderBy("taken").rowsBetween(1, Window.unboundedFollowing)
    return filled.select(
        "state", F.col("taken").alias("promised"), F.coalesce(F.sum("n").over(later), F.lit(0)).alias("longer"),
        F.sum("n").over(Window.partitionBy("state")).alias("deliveries"),
    )


def late_delivery_forecast(feeds: Feeds, cut: dt.datetime) -> DataFrame:
    """``late_probability`` of every order purchased from ``cut`` on that has an estimate.

    Learns only from deliveries before ``cut``.  Without any, every probability is a half.
    """
    orders, at = _orders(feeds), F.lit(cut).cast("timestamp_ntz")
    settled = F.lit(cut - dt.timedelta(days=SETTLED_DAYS)).cast("timestamp_ntz")
    past = orders.where((F.col("order_delivered_customer_date") < at) & (F.col("order_purchase_timestamp") < settled))
    past = past.select("state", "taken")
    by_state = longer_shares(past)
    overall = longer_shares(past.withColumn("state", F.lit("all"))).select(
        "promised", ((F.col("longer") + 1) / (F.col("deliveries") + 2)).alias("overall")
    )
    new = orders.where((F.col("order_purchase_timestamp") >= at) & F.col("order_estimated_delivery_date").isNotNull())
    known = new.select("order_id", "state", "promised").join(by_state, ["state", "promised"], "left").join(overall, "promised", "left")
    longer, deliveries = (F.coalesce(c, F.lit(0)) for c in ("longer", "deliveries"))
    share = (longer + OVERALL_WEIGHT * F.coalesce("overall", F.lit(0.5))) / (deliveries + OVERALL_WEIGHT)
    return known.select("order_id", share.cast("double").alias("late_probability"))


def forecast_quality(forecast: DataFrame, feeds: Feeds) -> DataFrame:
    """One row on the orders delivered since: counts, late share, mean probability, and ``ranked_right``.

    ``ranked_right`` is the share of pairs of a late and a punctual order in
    which the late one has the higher probability; ties count half.
    """
    orders = feeds.typed("order_headers").select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    # A row per different probability; there are at most as many as hours and states.
    levels = forecast.join(delivered, "order_id").groupBy("late_probability").agg(
        F.count_if(late).alias("late"), F.count_if(~late).alias("punctual")
    )
    below = F.sum("punctual").over(Window.orderBy("late_probability").rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.withColumn("below", F.coalesce(below, F.lit(0)))
    n = F.sum("late") + F.sum("punctual")
    right = F.sum(F.col("late") * (F.col("below") + F.col("punctual") / 2))
    return levels.agg(
        n.alias("orders"),
        F.sum("late").alias("late_orders"),
        F.try_divide(F.sum("late"), n).alias("late_share"),
        F.try_divide(F.sum(F.col("late_probability") * (F.col("late") + F.col("punctual"))), n).alias("mean_probability"),
        F.try_divide(right, F.sum("late") * F.sum("punctual")).alias("ranked_right"),
    )


def reported_forecast(feeds: Feeds, cut: dt.datetime) -> DataFrame:
    """The forecast, after logging its quality on the orders that were delivered since."""
    forecast = late_delivery_forecast(feeds, cut).checkpoint()
    log.info("late delivery forecast from %s: %s", cut, forecast_quality(forecast, feeds).first())
    return forecast
