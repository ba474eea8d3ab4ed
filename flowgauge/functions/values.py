"""Column expressions for counts, percentages and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or 0 on division by zero."""
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def folded(column: str) -> Column:
    """Trim and lowercase a string column."""
    return F.lower(F.trim(column))


def label(column: str) -> Column:
    """Trim and lowercase a category label, mapping null or blank values to "unknown"."""
    return F.coalesce(F.nullif(folded(column), F.lit("")), F.lit(UNKNOWN))
