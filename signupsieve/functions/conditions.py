"""Helpers for boolean conditions and 0/1 flags."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Convert the condition to a 0/1 flag, treating null as 0."""
    return holds(condition).cast("int")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. At least one condition is required."""
    return reduce(or_, conditions)
