"""Exact money arithmetic.

Prices are decimal values stored as doubles. Floating-point sums depend on row order, so amounts
are computed as decimals and cast to doubles only for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(38,12)"

# Prices use seven decimal places, since a price capped at an interpolated Tukey fence has three
# more than a list price; discounts use five. Casting a double to a decimal goes through a string,
# which costs more than the rest of a revenue query. Typical values are therefore scaled to 64-bit
# integers, and only those too large for that fall back to the cast. From 1e14 up, a double no
# longer has cent precision. These templates are shared with the SQL reports.
TO_DECIMAL_SQL = """if(
    abs({number}) < 1e8,
    cast(bigint(rint({number} * 1e7)) * 1e-7BD AS DECIMAL(21, 7)),
    cast({number} AS DECIMAL(21, 7))
)"""
LINE_AMOUNT_SQL = """coalesce(
    1e-12BD * try_multiply(
        try_cast(rint({price} * 1e7) AS BIGINT), quantity * bigint(rint((1 - {discount}) * 1e5))
    ),
    quantity * try_cast(
        try_cast({price} AS DECIMAL(21, 7)) * (1 - cast({discount} AS DECIMAL(9, 5)))
        AS DECIMAL(27, 12)
    ),
    cast(quantity * {price} * (1 - {discount}) AS DECIMAL(38, 12))
)"""


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_decimal(column: str) -> Column:
    """Convert a double column to a decimal with seven decimal places."""
    return F.expr(TO_DECIMAL_SQL.format(number=column))


def line_revenue(price_col: str = "unit_price") -> Column:
    """Compute ``quantity * price * (1 - discount)`` per order line; null if any operand is null."""
    return F.expr(LINE_AMOUNT_SQL.format(price=price_col, discount="discount"))


def gross_amount(price_col: str) -> Column:
    """Compute ``quantity * price`` per order line. ``price_col`` may also be a cost column."""
    return F.expr(LINE_AMOUNT_SQL.format(price=price_col, discount="0"))


def total(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the final step of a monetary query."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
