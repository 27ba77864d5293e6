"""Exact money arithmetic. Amounts are never floats, and half cents round away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tallyhouse.sources.schemas import TOTAL

CENT = Decimal("0.01")
MAX_PRICE = Decimal("99999999.99")


def line_amount() -> Column:
    """Return the amount of an order line, or null if its quantity or price is null."""
    return col("quantity") * col("unit_price")


def has_amount() -> Column:
    """Check that :func:`line_amount` is not null, in a form that allows Parquet filter pushdown."""
    return col("quantity").isNotNull() & col("unit_price").isNotNull()


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_line_amounts(price_col: str = "unit_price") -> Column:
    """Return the :func:`total` of ``quantity`` times ``price_col`` over a group of order lines.

    This runs on the largest table, so it sums cents as 64-bit integers, which is equally exact and
    avoids a high-precision decimal per row. A line or partial sum above 92 quadrillion, nine times
    the maximum total, raises an overflow error even if other lines would offset it.
    """
    cents = F.sum(col("quantity") * (col(price_col) * 100).cast("bigint"))
    return (cents * CENT).cast(TOTAL)


def zero_if_null(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL``, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def mean(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded to the cent, or null if ``count`` is 0."""
    return try_divide(amount, count).cast(TOTAL)


def price_bucket_sql(price: str) -> str:
    """Return SQL for the log2 bucket of a price. There are at most 27 buckets."""
    return f"floor(log2(greatest({price}, 1)))"


def price_buckets_sql(min_price: str, max_price: str) -> str:
    """Return SQL for all buckets that overlap a price range; a null bound means unbounded.

    Using the bucket as a join key turns a range join on price into an equi-join.
    """
    max_bucket = price_bucket_sql(f"coalesce({max_price}, {MAX_PRICE})")
    return f"sequence({price_bucket_sql(min_price)}, {max_bucket})"
