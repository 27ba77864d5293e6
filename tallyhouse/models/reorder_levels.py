"""Estimate a reorder level and amount for each stock row from historical demand.

Demand is modelled as order lines that arrive independently and vary in size. The reorder level
covers demand over the delivery interval and lead time, plus safety stock for the chosen service
level, plus the expected undershoot when a sale takes stock below the level. The reorder amount is
the economic order quantity (EOQ), which balances ordering cost against holding cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.operators import keys, sales
from tallyhouse.operators.inventory import STOCK_KEY
from tallyhouse.sources.scratch import stage_as_parquet

# Prior strengths in order lines, as most rows have too few sales for a reliable estimate. A row's
# sales rate shrinks towards its product's store average, and line sizes towards the chain's mean.
RATE_PRIOR_LINES = 2
SIZE_PRIOR_LINES = 20
# Assumed number of days a product was available before its first sale.
DAYS_BEFORE_FIRST_SALE = 2


@dataclass(frozen=True)
class ReorderPolicy:
    """Business assumptions that cannot be derived from the data."""

    service_level: float = 0.95
    lead_days: int = 7
    half_life_days: float = 365.0
    cost_per_order: float = 5.0
    yearly_holding_rate: float = 0.25

    def __post_init__(self) -> None:
        if not 0 < self.service_level < 1:
            raise InvalidOption("A service level lies between 0 and 1.")
        if self.half_life_days <= 0 or self.yearly_holding_rate <= 0:
            raise InvalidOption("The half-life and the holding rate must be positive.")


def compute_reorder_levels(
    stocks: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
    as_of_date: date,
    policy: ReorderPolicy,
) -> DataFrame:
    """Return ``daily_demand``, ``cover_days``, reorder level and amount, and ``reorder_now`` per stock row.

    Demand is estimated from all sales before ``as_of_date``, weighted by exponential decay with the
    policy's half-life. Products with no sales get a reorder level and amount of 0.
    """
    stock_stats = _with_delivery_intervals(
        _with_demand(stocks, orders, lines, as_of_date, policy), deliveries
    )
    demand = col("daily_demand")
    delivery_interval = col("delivery_gap")
    cover_days = delivery_interval + policy.lead_days
    variance = demand * cover_days * col("lumpiness")
    safety_stock = NormalDist().inv_cdf(policy.service_level) * sqrt(variance)
    undershoot = when(demand > 0, (col("lumpiness") - 1) / 2).otherwise(0)
    reorder_level = greatest(
        ceil(demand * cover_days + safety_stock + undershoot), lit(0)
    )

    yearly_demand = demand * 365
    holding_cost = when(
        col("list_price") > 0, col("list_price") * policy.yearly_holding_rate
    )
    eoq = zeroifnull(sqrt(2 * yearly_demand * policy.cost_per_order / holding_cost))
    reorder_amount = ceil(
        greatest(least(eoq, yearly_demand), demand * delivery_interval)
    )
    return stock_stats.join(products, "product_id", "left").select(
        *STOCK_KEY,
        "quantity",
        "daily_demand",
        cover_days.cast("int").alias("cover_days"),
        reorder_level.alias("reorder_level"),
        reorder_amount.alias("reorder_amount"),
        ((reorder_amount > 0) & (zeroifnull("quantity") <= reorder_level)).alias(
            "reorder_now"
        ),
    )


def _with_demand(
    stocks: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of_date: date,
    policy: ReorderPolicy,
) -> DataFrame:
    """Add ``daily_demand`` and ``lumpiness``, the quantity-weighted mean order line size."""
    past_orders = orders.filter(col("order_date") < as_of_date)
    decay = lit(0.5 ** (1 / policy.half_life_days))
    age = datediff(lit(as_of_date), "order_date")
    weight = F.pow(decay, age - 1)
    quantity = col("quantity")
    weighted_sales = stage_as_parquet(
        sales.join_order_headers(lines.filter(quantity > 0), past_orders, "order_date")
        .groupBy(STOCK_KEY)
        .agg(
            F.sum(weight).alias("lines"),
            F.sum(weight * quantity).alias("units"),
            F.sum(weight * quantity * quantity).alias("squares"),
            F.max(age).alias("age"),
        )
    )
    # A row's exposure period starts once both its product and its store have sales. Exposure days
    # decay like the sales do, so a new product's rate is not diluted by the years before its launch.
    stock_stats = stocks.join(weighted_sales, STOCK_KEY, "left")
    for key in STOCK_KEY:
        stock_stats = keys.lookup(
            stock_stats,
            weighted_sales.groupBy(key).agg(F.max("age").alias(f"{key}_age")),
            key,
        )
    exposure_days = (
        zeroifnull(least("store_id_age", "product_id_age")) + DAYS_BEFORE_FIRST_SALE
    )
    metric_cols = ["lines", "units", "squares", "days"]
    stock_stats = stage_as_parquet(
        stock_stats.withColumn(
            "days", (1 - F.pow(decay, exposure_days)) / (1 - decay)
        ).fillna(0, metric_cols)
    )

    def smoothed_line_mean(metric_col: str) -> Column:
        chain_mean = stock_stats.agg(
            try_divide(F.sum(metric_col), F.sum("lines"))
        ).scalar()
        prior = SIZE_PRIOR_LINES * coalesce(chain_mean, lit(1))
        return (col(metric_col) + prior) / (col("lines") + SIZE_PRIOR_LINES)

    rate = col("lines") / col("days")
    product_stats = (
        stock_stats.groupBy("product_id")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
        .select(
            "product_id",
            rate.alias("typical_rate"),
            smoothed_line_mean("units").alias("line_size"),
            (smoothed_line_mean("squares") / smoothed_line_mean("units")).alias(
                "lumpiness"
            ),
        )
    )
    rate_weight = (col("lines") + 1) / (col("lines") + 1 + RATE_PRIOR_LINES)
    daily_lines = rate_weight * rate + (1 - rate_weight) * col("typical_rate")
    return keys.lookup(stock_stats, product_stats, "product_id").withColumn(
        "daily_demand", daily_lines * col("line_size")
    )


def _with_delivery_intervals(stocks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the mean days between deliveries, using the feed's full date span for rows with none."""
    delivery_dates = deliveries.filter(col("restock_qty") > 0).select(
        *STOCK_KEY, col("requested_at").cast("date").alias("day")
    )
    span_days = delivery_dates.agg(
        zeroifnull(datediff(F.max("day"), F.min("day"))) + 1
    ).scalar()
    delivery_counts = delivery_dates.groupBy(STOCK_KEY).agg(
        count_distinct("day").alias("delivery_days")
    )
    return stocks.join(delivery_counts, STOCK_KEY, "left").withColumn(
        "delivery_gap", ceil(span_days / coalesce("delivery_days", lit(1)))
    )
