"""Safe arithmetic that returns null for undefined results, and numerically stable sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A power of two, so splitting a double into a multiple and a remainder is lossless.
_SUM_GRAIN = 1024.0


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if an operand is null or the denominator is zero."""
    return F.try_divide(numerator, denominator)


def growth_rate(current: Column | str, prior: Column | str) -> Column:
    """Return the change from `prior` as a fraction, e.g. 0.013 for 1.3%."""
    return safe_divide(current, prior) - 1


def safe_subtract(new: Column | str, old: Column | str) -> Column:
    """Return `new - old` in the operands' type, or null if an operand is null or the result overflows."""
    return F.try_subtract(new, old)


def to_decimal(column: Column | str) -> Column:
    """Cast an integer to decimal to avoid overflow and rounding in later arithmetic."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def round_half_up(column: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero, then cast to double. Rounding a double would get some ties wrong."""
    return F.round(column, scale).cast("double")


def rounded_change(new: Column | str, old: Column | str, scale: int) -> Column:
    """Return the rounded relative change between two integers, or null if an operand is null or `old` is zero."""
    return round_half_up(
        F.try_divide(to_decimal(new) - to_decimal(old), to_decimal(old)), scale
    )


def stable_sum(amount: Column) -> Column:
    """Sum doubles to near machine precision, regardless of row order and row count.

    A plain sum over a large portfolio accumulates more than a penny of floating-point error. Here, multiples of 1024
    sum exactly up to 2**63, and the remainders add negligible error. Returns null if there are no non-null values.
    """
    high_part = F.rint(amount / _SUM_GRAIN) * _SUM_GRAIN
    return F.sum(high_part) + F.sum(amount - high_part)


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls with zero."""
    return F.coalesce(column, F.lit(0))
