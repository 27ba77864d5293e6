"""The retail chain's business rules: every threshold, rate and label in one place.

Several lookups have gaps between their bands: a price of 800.50 is "Luxury", and an order of
99.50 pays the highest shipping charge. That is how the rules are defined, so the gaps are kept.
Operators take their lookup as an argument so that callers can override it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, greatest, lit, when

from tallyhouse.errors import InvalidOption
from tallyhouse.functions.ladder import Band, BandLookup, Number
from tallyhouse.sources.schemas import BONUS, COUNT, INT, PRICE, RATE

# Spend above which a customer is a VIP, and price above which a product counts as expensive.
VIP_SPEND_THRESHOLD = Decimal(5000)
HIGH_PRICE_THRESHOLD = Decimal(1500)

# Loyalty tier shown in reports, based on the spend computed from a customer's orders.
REPORTED_TIER = BandLookup(
    Band("Platinum", above=5000),
    Band("Gold", at_least=3000, at_most=5000),
    Band("Silver", at_least=1000, at_most=2999),
    otherwise="Bronze",
)

# Loyalty tier stored on the account, based on the account's stored spend.
STORED_TIER = BandLookup(
    Band("Platinum", at_least=10000),
    Band("Gold", at_least=5000),
    Band("Silver", at_least=1000),
    otherwise="Bronze",
)

# Price band of a product, by list price.
PRICE_CATEGORY = BandLookup(
    Band("Budget", under=300),
    Band("Mid-Range", at_least=300, at_most=800),
    Band("Premium", at_least=801, at_most=2000),
    otherwise="Luxury",
)

# Shipping charge, by order total.
SHIPPING = BandLookup(
    Band(0, above=100),
    Band(Decimal("5.99"), at_least=50, at_most=99),
    otherwise=Decimal("12.99"),
    returns=PRICE,
)

# Discount percentage, by order line quantity.
BULK_DISCOUNT = BandLookup(
    Band(0, at_least=1, at_most=2),
    Band(5, at_least=3, at_most=5),
    Band(10, at_least=6, at_most=9),
    otherwise=15,
    returns=INT,
)

# Bonus rates by a seller's sales: one scheme for arbitrary periods, one for the current quarter.
PERIOD_BONUS_RATE = BandLookup(
    Band(Decimal("0.10"), at_least=5000),
    Band(Decimal("0.05"), at_least=3000, at_most=4999),
    otherwise=Decimal("0.02"),
    returns=RATE,
)
QUARTER_BONUS_RATE = BandLookup(
    Band(Decimal("0.10"), at_least=10000),
    Band(Decimal("0.05"), at_least=5000),
    otherwise=Decimal("0.02"),
    returns=RATE,
)

# Stock level label, by units on hand.
STOCK_LEVEL = BandLookup(
    Band("Well stocked", above=20),
    Band("Moderate stock", at_least=10, at_most=20),
    otherwise="Low stock - reorder needed",
)

# Statuses of open orders, and their aging buckets in days.
OPEN_STATUSES = ("pending", "processing")
ORDER_AGE_BANDS = BandLookup(
    Band("week", at_most=7),
    Band("month", at_most=30),
    Band("older", above=30),
    otherwise="undated",
)

# Replenishment: order LARGE_ORDER units if stock is below SCARCE, else SMALL_ORDER if below AMPLE.
SCARCE, LARGE_ORDER = 10, 50
AMPLE, SMALL_ORDER = 50, 20
REPLENISH_UNITS = BandLookup(
    Band(LARGE_ORDER, under=SCARCE),
    Band(SMALL_ORDER, under=AMPLE),
    otherwise=0,
    returns=COUNT,
)

# Top-up: stock below the floor is increased in fixed steps until it is at or above the floor.
TOP_UP_FLOOR = 5
TOP_UP_STEP = 10

# Reorder recommendations: every category reorders a small quantity while stock is within the low
# range. Below that range, only the categories listed here reorder.
LOW_STOCK_RANGE = (5, 10)
LOW_STOCK_REORDER_UNITS = 5
URGENT_REORDER_BY_CATEGORY = {1: 20, 2: 10}


def vip_status(spend: Column | str, threshold: Number = VIP_SPEND_THRESHOLD) -> Column:
    """Return ``VIP`` if spend exceeds the threshold, else ``Regular`` (including for null)."""
    return BandLookup(Band("VIP", above=threshold), otherwise="Regular")(spend)


def bonus(sales_col: str, rate_lookup: BandLookup) -> Column:
    """Multiply sales by the applicable bonus rate, rounded to four decimal places."""
    return (col(sales_col) * rate_lookup(sales_col)).cast(BONUS)


def top_ups_needed(
    quantity: str, floor: int = TOP_UP_FLOOR, step: int = TOP_UP_STEP
) -> Column:
    """Return the number of steps needed to reach the floor; 0 if already reached or null."""
    if step <= 0:
        raise InvalidOption("A top-up step must be positive.")
    shortfall = greatest(floor - col(quantity).cast(COUNT), lit(0))
    return call_function("div", shortfall + (step - 1), lit(step))


def reorder_units(quantity: str, category_id: str) -> Column:
    """Return the recommended reorder quantity, or 0 if no reorder rule applies."""
    units = when(col(quantity).between(*LOW_STOCK_RANGE), LOW_STOCK_REORDER_UNITS)
    is_urgent = col(quantity) < LOW_STOCK_RANGE[0]
    for category, urgent_units in URGENT_REORDER_BY_CATEGORY.items():
        units = units.when(is_urgent & (col(category_id) == category), urgent_units)
    return units.otherwise(0)
