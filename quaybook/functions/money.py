"""Exact decimal arithmetic and amount formatting.

Spark rounds any product or quotient that needs more than 38 digits, and rounding that result again can change the last
digit by one. These functions avoid double rounding.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quaybook.functions.columns import ColumnOrName, as_column
from quaybook.sources.schemas import RATE

TOTAL_TYPE = DecimalType(38, 4)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum the amounts, optionally filtered by ``where``, returning 0 if there are no values."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def safe_divide(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def differs_materially(actual: Column, expected: Column) -> Column:
    """Check whether ``actual`` differs from ``expected`` by more than both one currency unit and one percent."""
    difference = F.abs(actual - expected)
    return (difference > 1) & (difference * 100 > F.abs(expected))


def divide_truncated(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the exact quotient truncated toward zero to ``places`` decimals."""
    step = divisor * F.lit(Decimal(1).scaleb(-places))
    return (dividend - dividend % step) / divisor


def divide_rounded(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the exact quotient rounded half away from zero to ``places`` decimals."""
    return F.round(divide_truncated(dividend, divisor, places + 1), places)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer part of the exact quotient as a bigint."""
    return F.call_function("div", dividend, divisor)


def apply_exchange_rate(
    amount: Column, rate: Column, places: int, rate_type: DecimalType = RATE
) -> Column:
    """Multiply an amount by an exchange rate, rounding the exact product half away from zero to ``places`` decimals."""
    scale_factor = F.lit(Decimal(10**rate_type.scale))
    integer_rate = (rate * scale_factor).cast(DecimalType(rate_type.precision, 0))
    return F.round(amount * integer_rate, places - RATE.scale) / scale_factor


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount like ``-1,234.57``, rounding first because ``format_number`` rounds half to even."""
    return F.format_number(F.round(amount, 2), 2)
