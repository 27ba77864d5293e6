"""Customer jobs: spend, order counts, yearly summaries and loyalty tiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import rules
from tallyhouse.operators import customers, estimates, sales
from tallyhouse.operators.keys import resolve_report_keys
from tallyhouse.plans import defaults
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.warehouse import Replace, Tables, open_tables, open_warehouse
from tallyhouse.steps import backfill, procedures, summaries
from tallyhouse.steps.intake import open_synced_warehouse


def customer_spend_status(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    threshold: Decimal = rules.VIP_SPEND_THRESHOLD,
) -> DataFrame:
    """Compute total spend for one or all customers, and flag those above the threshold as VIP."""
    tables = open_tables(spark, data_dir)
    report_keys = resolve_report_keys(tables["customers"], customer_id=customer_id)
    return customers.get_vip_status(
        report_keys, _compute_customer_spend(tables, customer_id), threshold
    )


def customer_order_count(
    spark: SparkSession, data_dir: str, *, customer_id: int | None = None
) -> DataFrame:
    """Count orders for one or all customers, and flag ids that have no account."""
    tables = open_tables(spark, data_dir)
    return customers.count_orders(
        tables["customers"], tables["sales_orders"], customer_id
    )


def customer_yearly_summary(
    spark: SparkSession, data_dir: str, *, customer_id: int | None = None
) -> DataFrame:
    """Compute the order count, spend and mean line amount per year for one or all customers."""
    tables = open_tables(spark, data_dir)
    orders, lines = sales.filter_by_customer(
        tables["sales_orders"], tables["order_items"], customer_id
    )
    yearly_sums = customers.aggregate_yearly_sums(
        sales.with_order_totals(orders, lines)
    )
    return customers.yearly_summary(yearly_sums)


def incremental_yearly_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_starts: Sequence[date] = (
        defaults.LATEST_YEAR_START,
        defaults.LATEST_HALF_YEAR_START,
    ),
) -> DataFrame:
    """Incrementally update the yearly summary table, merging orders in batches by creation time.

    A late-arriving order updates the year it belongs to. A resent order must include all its lines,
    and only its delta is applied. ``last_batch`` identifies the batch that last updated a row.
    Writes ``yearly_summary``.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    source_tables = ["sales_orders", "order_items"]
    orders, lines = (warehouse.inputs[table] for table in source_tables)
    # Lines have no timestamp, so join them to their headers once, before batching.
    order_totals = pin(
        sales.with_order_totals(orders, lines).drop(
            "store_id", "staff_id", "order_status"
        )
    )
    pending_orders = customers.find_unsummarised_orders(
        order_totals, warehouse["summarised_orders"]
    )
    backfill.run_in_time_batches(
        warehouse,
        summaries.merge_yearly_summary,
        pending_orders,
        "created_at",
        batch_starts,
        *source_tables,
    )
    return customers.yearly_summary(warehouse["yearly_summary"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and spend per month for each monthly cohort of new customers."""
    tables = open_tables(spark, data_dir)
    return customers.compute_cohort_retention(
        tables["customers"], tables["sales_orders"], tables["order_items"]
    )


def loyalty_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's total order spend and the resulting loyalty tier."""
    tables = open_tables(spark, data_dir)
    return customers.build_tier_report(
        tables["customers"], _compute_customer_spend(tables)
    )


def loyalty_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by reported and stored tier to compare the two tier schemes."""
    tables = open_tables(spark, data_dir)
    return customers.compare_tier_rules(
        tables["customers"], _compute_customer_spend(tables)
    )


def loyalty_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a customer's cumulative spend moved them up or down a tier."""
    tables = open_tables(spark, data_dir)
    return customers.find_tier_changes(
        tables["customers"], tables["sales_orders"], tables["order_items"]
    )


def assign_loyalty_tier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set each account's tier from its stored spend. Writes ``customers``."""
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    warehouse.publish(procedures.assign_tiers(warehouse))
    return warehouse["customers"]


def refresh_spend_and_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute each account's stored spend from its orders, and update its tier to match.

    Writes ``customers``, and returns the old and new values.
    """
    warehouse = open_synced_warehouse(spark, data_dir, out_dir)
    refreshed_customers = customers.refresh_spend(
        warehouse["customers"], _compute_customer_spend(warehouse)
    )
    warehouse.publish(
        [Replace("customers", refreshed_customers, report="spend_refresh")]
    )
    return warehouse["spend_refresh"].select(
        "customer_id",
        "old_total",
        "total_spent",
        "old_tier",
        "loyalty_tier",
        "tier_changed",
    )


def duplicate_customer_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Decimal = rules.VIP_SPEND_THRESHOLD,
) -> DataFrame:
    """Find emails shared by multiple accounts, and whether merging them would create a VIP."""
    tables = open_tables(spark, data_dir)
    return customers.find_duplicate_emails(
        tables["customers"], _compute_customer_spend(tables), threshold
    )


def approx_spend_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every percentile of customer spend, as a guide for setting tier thresholds."""
    tables = open_tables(spark, data_dir)
    spend = customers.with_spend(tables["customers"], _compute_customer_spend(tables))
    cutoffs = estimates.approx_percentiles(
        spend, [], "spend", range(1, 100), count_as="customer_count"
    )
    return cutoffs.withColumnRenamed("spend", "cutoff")


def _compute_customer_spend(
    tables: Tables, customer_id: int | None = None
) -> DataFrame:
    orders, lines = sales.filter_by_customer(
        tables["sales_orders"], tables["order_items"], customer_id
    )
    return customers.spend(orders, lines)
