"""Division helpers with defined behaviour for division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, try_divide, when


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is zero or either input is null."""
    return try_divide(numerator, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage. Multiplying first keeps integer percentages exact."""
    return ratio(100 * numerator, denominator)


def relative_change(current: Column, previous: Column) -> Column:
    """Compute the relative change of a non-negative value.

    Growth from zero is positive infinity. Returns null if both values are zero or either is null.
    """
    return when((previous == 0) & (current > 0), math.inf).otherwise(
        ratio(current, previous) - 1
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))
