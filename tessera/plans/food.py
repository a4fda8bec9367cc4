"""Food delivery: how reliable each merchant has been lately."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import between_days
from tessera.operators.joins import flag_exists

CANCELLED, COMPLETED = -2, 8
#: Text of the order log where the merchant, not the customer, gave the order up.
MERCHANT_CANCELS = "Merchant cancelling order"
LOW_SCORE = 2
SLOW_MINUTES = 90


def merchant_scorecard(orders: DataFrame, order_log: DataFrame, reviews: DataFrame, as_of: dt.date) -> DataFrame:
    """Merchants with orders in the seven days up to ``as_of``: what went wrong then, and completions over 30 days.

    ``orders`` has order_id, shop_id, order_status, and created_at, paid_at and completed_at in
    epoch seconds; ``order_log`` has order_id and log; ``reviews`` has order_id and delivery_score.
    Repeated orders, log lines and reviews count once.  A delivery is slow if more than
    90 minutes lie between the minutes of payment and completion.
    """
    week, month = (between_days("created_at", as_of - dt.timedelta(days=n - 1), as_of) for n in (7, 30))
    recent = orders.where(month & F.col("shop_id").isNotNull()).dropDuplicates(["order_id"])
    given_up = order_log.where(F.col("log").contains(MERCHANT_CANCELS))
    marked = flag_exists(recent, given_up, ["order_id"], "given_up")
    marked = flag_exists(marked, reviews.where(F.col("delivery_score") <= LOW_SCORE), ["order_id"], "low_score")
    minute = lambda c: F.floor(F.col(c) / 60)
    done = F.col("order_status") == COMPLETED
    return marked.groupBy("shop_id").agg(
        F.count_if(week).alias("orders_7d"),
        F.count_if(week & (F.col("order_status") == CANCELLED) & F.col("given_up")).alias("merchant_cancellations_7d"),
        F.count_if(week & done & F.col("low_score")).alias("low_scores_7d"),
        F.count_if(week & done & (minute("completed_at") - minute("paid_at") > SLOW_MINUTES)).alias("slow_deliveries_7d"),
        F.count_if(done).alias("completed_30d")).where("orders_7d > 0")
