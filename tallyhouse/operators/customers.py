"""Customer spend, VIP status, loyalty tiers and yearly summaries.

A ``customer_ids`` argument is any table of distinct ``customer_id`` values: the customers table for
all customers, or a single row for one. A ``customer_spend`` argument is the output of
:func:`spend`, which is the expensive step and can be reused across reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    equal_null,
    isnull,
    lit,
    lower,
    struct,
    trim,
    trunc,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions import dates, money, rules
from tallyhouse.functions.ladder import BandLookup, Number
from tallyhouse.operators import feeds, keys, sales

YEAR_KEY = ["customer_id", "year"]


def spend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the total ``spend`` per customer id with order lines, regardless of order status."""
    return (
        sales.with_order_totals(orders, lines)
        .groupBy("customer_id")
        .agg(money.total("order_total").alias("spend"))
    )


def with_spend(customers: DataFrame, customer_spend: DataFrame) -> DataFrame:
    """Add each customer's ``spend``, defaulting to 0.00."""
    return customers.join(customer_spend, "customer_id", "left").withColumn(
        "spend", money.zero_if_null("spend")
    )


def get_vip_status(
    customer_ids: DataFrame,
    customer_spend: DataFrame,
    threshold: Number = rules.VIP_SPEND_THRESHOLD,
) -> DataFrame:
    """Return each customer's total spend (null if they have none) and VIP status."""
    status = rules.vip_status("spend", threshold)
    return customer_ids.join(customer_spend, "customer_id", "left").select(
        "customer_id",
        col("spend").alias("total_spent"),
        status.alias("status"),
        concat(lit("Customer "), "customer_id", lit(" is "), status).alias("message"),
    )


def count_orders(
    customers: DataFrame, orders: DataFrame, customer_id: int | None = None
) -> DataFrame:
    """Return the order count for each known customer, and a message for each unknown id.

    If ``customer_id`` is omitted, the result covers every id found in either table.
    """
    counts = keys.count_rows_by_key("customer_id", known=customers, orders=orders)
    if customer_id is not None:
        customer_ids = keys.resolve_report_keys(customers, customer_id=customer_id)
        counts = customer_ids.join(counts, "customer_id", "left").fillna(0, ["known"])
    is_known = col("known") > 0
    return counts.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        when(is_known, col("orders")).alias("order_count"),
        when(~is_known, "Customer does not exist").alias("message"),
    )


def aggregate_yearly_sums(orders_with_totals: DataFrame) -> DataFrame:
    """Aggregate orders into the additive measures used by :func:`yearly_summary`."""
    return (
        _to_yearly_rows(orders_with_totals)
        .groupBy(YEAR_KEY)
        .agg(*_yearly_aggregations())
    )


def find_unsummarised_orders(
    orders_with_totals: DataFrame, summarised_orders: DataFrame
) -> DataFrame:
    """Return orders that are new or whose totals changed, with their previously ``merged`` totals."""
    totals = struct("order_total", "priced_lines")
    merged_totals = summarised_orders.select("order_id", totals.alias("merged"))
    joined = orders_with_totals.join(
        feeds.prune_history(merged_totals, orders_with_totals, "order_id"),
        "order_id",
        "left",
    )
    return joined.filter(~totals.eqNullSafe(col("merged")))


def merge_yearly_sums(stored: DataFrame, changed_orders: DataFrame) -> DataFrame:
    """Return the :func:`aggregate_yearly_sums` rows to upsert into ``stored`` for a ``batch``.

    ``changed_orders`` comes from :func:`find_unsummarised_orders`; only each order's delta is added.
    """
    increments = _to_yearly_rows(changed_orders).withColumns(
        {
            "total_orders": isnull("merged").cast("int"),
            "total_spent": col("total_spent") - zeroifnull("merged.order_total"),
            "priced_lines": col("priced_lines") - zeroifnull("merged.priced_lines"),
            "last_batch": col("batch"),
        }
    )
    return (
        feeds.union_with_stored(increments.select(stored.columns), stored, YEAR_KEY)
        .groupBy(YEAR_KEY)
        .agg(*_yearly_aggregations(), F.max("last_batch").alias("last_batch"))
    )


def yearly_summary(yearly_sums: DataFrame) -> DataFrame:
    """Build the report from :func:`aggregate_yearly_sums`. ``avg_order_value`` is the mean per line."""
    averaged = yearly_sums.withColumn(
        "priced_lines", money.mean("total_spent", "priced_lines")
    )
    return averaged.withColumnRenamed("priced_lines", "avg_order_value")


def build_tier_report(
    customer_ids: DataFrame,
    customer_spend: DataFrame,
    tiers: BandLookup = rules.REPORTED_TIER,
) -> DataFrame:
    """Return each customer's spend, computed from their orders, and the resulting loyalty tier."""
    return with_spend(customer_ids, customer_spend).select(
        "customer_id",
        col("spend").alias("total_spent"),
        tiers("spend").alias("loyalty_tier"),
    )


def assign_tiers(
    customers: DataFrame, tiers: BandLookup = rules.STORED_TIER
) -> DataFrame:
    """Overwrite each customer's ``loyalty_tier`` based on their stored ``total_spent``."""
    return customers.withColumn("loyalty_tier", tiers("total_spent"))


def refresh_spend(
    customers: DataFrame,
    customer_spend: DataFrame,
    tiers: BandLookup = rules.STORED_TIER,
) -> DataFrame:
    """Recompute spend and tier, keeping the previous values as ``old_total`` and ``old_tier``."""
    previous = customers.withColumnsRenamed(
        {"total_spent": "old_total", "loyalty_tier": "old_tier"}
    )
    current = with_spend(previous, customer_spend).withColumnRenamed(
        "spend", "total_spent"
    )
    return assign_tiers(current, tiers).withColumn(
        "tier_changed", ~equal_null("old_tier", "loyalty_tier")
    )


def increment_spend(
    customers: DataFrame,
    customer_spend: DataFrame,
    tiers: BandLookup = rules.STORED_TIER,
) -> DataFrame:
    """Add ``customer_spend`` to stored totals and reassign tiers; return only matched customers."""
    updated = customers.join(customer_spend, "customer_id").withColumn(
        "total_spent", money.zero_if_null("total_spent") + money.zero_if_null("spend")
    )
    return assign_tiers(updated.drop("spend"), tiers)


def compare_tier_rules(customers: DataFrame, customer_spend: DataFrame) -> DataFrame:
    """Return the customer count and total spend for each pair of reported and stored tier."""
    return (
        with_spend(customers, customer_spend)
        .groupBy(
            rules.REPORTED_TIER("spend").alias("report_tier"),
            rules.STORED_TIER("total_spent").alias("assigned_tier"),
        )
        .agg(
            count("*").alias("customer_count"),
            money.total("spend").alias("computed_spend"),
        )
    )


def find_tier_changes(
    customer_ids: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    tiers: BandLookup = rules.REPORTED_TIER,
) -> DataFrame:
    """Return the days on which a customer's end-of-day running spend moved to a different tier."""
    daily_spend = (
        sales.with_order_totals(orders.filter(col("order_date").isNotNull()), lines)
        .groupBy("customer_id", "order_date")
        .agg(money.zero_if_null(F.sum("order_total")).alias("day_spend"))
        .join(customer_ids, "customer_id", "left_semi")
    )
    # One row per day keeps the window partition bounded, even for the busiest account.
    running_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        daily_spend.withColumn(
            "running_spend", money.zero_if_null(F.sum("day_spend").over(running_window))
        )
        .withColumn("old_tier", tiers(col("running_spend") - col("day_spend")))
        .withColumn("new_tier", tiers("running_spend"))
        .filter(col("old_tier") != col("new_tier"))
        .drop("day_spend")
    )


def find_duplicate_emails(
    customers: DataFrame,
    customer_spend: DataFrame,
    threshold: Number = rules.VIP_SPEND_THRESHOLD,
) -> DataFrame:
    """Return trimmed, lowercased emails shared by multiple accounts, with their combined spend."""
    accounts = customers.select("customer_id", lower(trim("email")).alias("email_key"))
    return (
        with_spend(accounts.filter(col("email_key") != ""), customer_spend)
        .groupBy("email_key")
        .agg(
            count("*").alias("account_count"),
            F.min("customer_id").alias("first_customer_id"),
            money.total("spend").alias("combined_spend"),
        )
        .filter(col("account_count") > 1)
        .withColumn("status", rules.vip_status("combined_spend", threshold))
    )


def compute_cohort_retention(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the share of customers who ordered, and their spend, by signup month and month offset.

    Orders from before the customer's signup month have a negative ``month_offset``.
    """
    cohort_month = trunc(col("created_at").cast("date"), "month").alias("cohort_month")
    cohort_members = customers.select("customer_id", cohort_month)
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    month_offset = dates.calendar_months_between("cohort_month", "month").alias(
        "month_offset"
    )
    monthly_activity = (
        orders.dropna(subset=["customer_id", "order_date"])
        .join(sales.compute_order_totals(lines), "order_id", "left")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(money.total("order_total").alias("spend"))
        .join(cohort_members, "customer_id")
        .groupBy("cohort_month", month_offset)
        .agg(
            count("*").alias("active_customers"),
            money.zero_if_null(F.sum("spend")).alias("spend"),
        )
    )
    # One row per month keeps the window partition bounded.
    running_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return monthly_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        col("spend").alias("total_spent"),
        money.zero_if_null(F.sum("spend").over(running_window)).alias(
            "cumulative_spent"
        ),
    )


def _to_yearly_rows(orders_with_totals: DataFrame) -> DataFrame:
    """Convert each order that has a customer id into a single-order yearly summary row."""
    return (
        orders_with_totals.filter(col("customer_id").isNotNull())
        .withColumns({"year": year("order_date"), "total_orders": lit(1)})
        .withColumnRenamed("order_total", "total_spent")
    )


def _yearly_aggregations() -> list[Column]:
    return [
        F.sum("total_orders").alias("total_orders"),
        money.total("total_spent").alias("total_spent"),
        F.sum("priced_lines").alias("priced_lines"),
    ]
