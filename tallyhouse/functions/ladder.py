"""Threshold-based lookups that can be rendered as Column expressions or as SQL."""

from __future__ import annotations

import operator
from dataclasses import KW_ONLY, dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, StringType

Number = int | Decimal

_COMPARISON_OPERATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<=": operator.le,
    "<": operator.lt,
}


@dataclass(frozen=True)
class Band:
    """A numeric range whose ``value`` applies to numbers that satisfy all of the given bounds."""

    value: Number | str
    _: KW_ONLY
    above: Number | None = None
    at_least: Number | None = None
    at_most: Number | None = None
    under: Number | None = None

    def bounds(self) -> dict[str, Number]:
        """Return the bounds that are set, keyed by comparison operator."""
        bounds_by_op = {
            ">": self.above,
            ">=": self.at_least,
            "<=": self.at_most,
            "<": self.under,
        }
        return {op: bound for op, bound in bounds_by_op.items() if bound is not None}


class BandLookup:
    """Maps a number to the value of the first matching band.

    Nulls and numbers that match no band map to ``otherwise``.
    """

    def __init__(
        self, *bands: Band, otherwise: Number | str, returns: DataType | None = None
    ):
        self.bands = bands
        self.otherwise = otherwise
        self.returns = (returns or StringType()).simpleString()

    def __call__(self, column: Column | str) -> Column:
        """Apply the lookup to a column."""
        column = col(column) if isinstance(column, str) else column
        result = lit(self.otherwise)
        for band in reversed(self.bands):
            conditions = [
                _COMPARISON_OPERATORS[op](column, bound)
                for op, bound in band.bounds().items()
            ]
            result = when(reduce(operator.and_, conditions), band.value).otherwise(
                result
            )
        return result.cast(self.returns)

    def sql(self, column: str) -> str:
        """Return the lookup as a SQL expression over the column or parameter named ``column``."""
        branches = []
        for band in self.bands:
            conditions = [
                f"{column} {op} {bound}" for op, bound in band.bounds().items()
            ]
            branches.append(
                f"WHEN {' AND '.join(conditions)} THEN {_to_sql_literal(band.value)}"
            )
        case_expr = (
            f"CASE {' '.join(branches)} ELSE {_to_sql_literal(self.otherwise)} END"
        )
        return f"CAST({case_expr} AS {self.returns})"


def _to_sql_literal(value: Number | str) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
