"""Phone-loan repayment plans: instalment status and delinquency vintages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import minor_to_major, percent_text, safe_ratio
from tessera.functions.time import month_start, utc_day, week_start
from tessera.operators.relational import latest_per_key
from tessera.sources.tables import Tables

AS_OF = dt.date(2026, 3, 31)
OVERDUE_THRESHOLDS = (0, 3, 5, 7, 15, 30)
#: States of applications that passed pre-approval, that passed the review, and that were lent.
PRE_APPROVED, REVIEWED, LENT = (11, 30, 32, 60, 81), (60, 81), 81


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instalments; rows equal in (order_id, current_period) are copies."""
    return Tables(spark, data_dir).loan_instalments.dropDuplicates(["order_id", "current_period"])


def instalment_status(plans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Cleared, cleared late or overdue, with days past due, for instalments due by ``as_of``."""
    a = F.lit(as_of)
    due = utc_day("repayment_time")
    paid = utc_day("real_repayment_time")
    repaid = (F.col("current_repayment_status") == 3) & F.col("real_repayment_time").isNotNull()
    p = plans.withColumn("due_day", due).where(F.col("due_day") <= a).withColumn("paid_day", paid)
    status = (F.when(repaid & (F.col("paid_day") <= F.col("due_day")), "CLEARED")
              .when(repaid, "OVERDUE_CLEARED").otherwise("OVERDUE"))
    days = (F.when(status == "CLEARED", 0)
            .when(status == "OVERDUE_CLEARED", F.datediff("paid_day", "due_day"))
            .otherwise(F.datediff(a, F.col("due_day"))))
    return p.select(
        "order_id", F.col("current_period").alias("period_no"), "user_id", utc_day("loan_time").alias("loan_day"),
        "due_day", minor_to_major("month_total_amount").alias("due_amount"), status.alias("plan_status"),
        days.cast("int").alias("overdue_days"))


def installment_status(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Status of each due phone-loan instalment as of a day."""
    return instalment_status(_plans(spark, data_dir), as_of)


def application_steps(applications: DataFrame) -> DataFrame:
    """Applications per entry day and number of terms through pre-approval, review and lending.

    A step that was taken up again lasts from its first start to its last end; lending
    runs from the end of the review.  Steps without an end have no minutes.
    """
    a = latest_per_key(applications, ["application_id"], [F.col("create_time")])
    def bound(kind: int, pick, field: str):
        return pick(F.transform(F.filter("audits", lambda x: x["audit_type"] == kind), lambda x: x[field]))
    def minutes(start, end):
        return F.avg((F.unix_seconds(end) - F.unix_seconds(start)) / 60)
    a = a.select("*", *(bound(kind, pick, field).alias(name) for name, kind, pick, field in (
        ("pre_start", 1, F.array_min, "create_time"), ("pre_end", 1, F.array_max, "update_time"),
        ("review_start", 2, F.array_min, "create_time"), ("review_end", 2, F.array_max, "update_time"))))
    status = F.col("order_status")
    return a.groupBy(utc_day("create_time").alias("entry_day"), "terms").agg(
        F.count("*").alias("applied"), F.count_if(status.isin(*PRE_APPROVED)).alias("pre_approved"),
        F.count_if(status.isin(*REVIEWED)).alias("reviewed"), F.count_if(status == LENT).alias("lent"),
        minutes(F.col("pre_start"), F.col("pre_end")).alias("pre_approval_minutes"),
        minutes(F.col("review_start"), F.col("review_end")).alias("review_minutes"),
        minutes(F.col("review_end"), F.when(status == LENT, F.col("loan_time"))).alias("lending_minutes"))


def approval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications through pre-approval, review and lending, with minutes per step."""
    return application_steps(Tables(spark, data_dir).loan_applications)


def delinquency_vintage(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per loan day: matured loans and loans overdue beyond 0, 3, 5, 7, 15 and 30 days.

    A loan counts once per cell however many of its instalments qualify, so instalments
    are first reduced to one row per loan with the greatest age of an open one.
    """
    p = _plans(spark, data_dir).select(
        "order_id", "current_period", "current_repayment_status", utc_day("loan_time").alias("loan_day"),
        F.datediff(F.lit(as_of), utc_day("repayment_time")).alias("age")).where("age >= 0")
    is_open, first = F.col("current_repayment_status") != 3, F.col("current_period") == 1
    loans = p.where("order_id IS NOT NULL").groupBy("loan_day", "order_id").agg(
        F.max(F.when(is_open, F.col("age"))).alias("open_age"), F.coalesce(F.bool_or(first), F.lit(False)).alias("first"),
        F.max(F.when(is_open & first, F.col("age"))).alias("first_open_age"))
    return loans.groupBy("loan_day").agg(
        F.count("*").alias("matured_loans"), *(F.count_if(F.col("open_age") > n).alias(f"overdue_{n}") for n in OVERDUE_THRESHOLDS),
        F.count_if("first").alias("first_matured"), *(F.count_if(F.col("first_open_age") > n).alias(f"first_overdue_{n}") for n in OVERDUE_THRESHOLDS))


def vintages_by_period(daily: DataFrame) -> DataFrame:
    """Daily vintages added up by loan week (from Monday) and loan month, with overdue loans as a share of matured ones.

    Every loan has one loan day, so its counts add up; shares are percent text for the printed report.
    """
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start("loan_day").alias("period_start")) for name, start in (("week", week_start), ("month", month_start))))
    counts = [c for c in daily.columns if c != "loan_day"]
    total = daily.select(F.inline(periods), *counts).groupBy("period", "period_start").agg(*(F.sum(c).alias(c) for c in counts))
    return total.select("*", *(percent_text(safe_ratio(f"{first}overdue_{n}", f"{first}matured{loans}")).alias(f"{first}share_{n}")
                               for first, loans in (("", "_loans"), ("first_", "")) for n in OVERDUE_THRESHOLDS))


def delinquency_vintage_periods(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Loan vintages by week and month of lending, with the shares of overdue loans."""
    return vintages_by_period(delinquency_vintage(spark, data_dir, as_of))
