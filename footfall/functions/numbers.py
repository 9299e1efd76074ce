"""Numeric expressions for exact monetary amounts, ratios and checked casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

MONEY_TYPE = "decimal(24,6)"


def to_money(column: str) -> Column:
    """Cast to a decimal with scale 6, so sums are exact regardless of row order."""
    return col(column).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    numerator_col, denominator_col = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator_col.cast("double"), denominator_col.cast("double"))


def rounded_ratio(numerator: Column, count: Column, scale: int) -> Column:
    """Return ``numerator / count`` rounded half away from zero, or null if the count is 0.

    With these operand types Spark keeps 19 decimal places of the quotient. That is enough to avoid
    double rounding of values just below a tie, so the result matches exact arithmetic.
    """
    return F.round(
        try_divide(numerator.cast(MONEY_TYPE), count.cast("decimal(12,0)")), scale
    )


def checked_cast(name: str, data_type: str) -> Column:
    """Cast a column, failing the job on overflow regardless of ANSI mode."""
    overflow_expr = (
        f"raise_error('{name} is too large for its declared type {data_type}')"
    )
    cast_expr = f"coalesce(try_cast({name} AS {data_type}), {overflow_expr})"
    return expr(f"if({name} IS NULL, NULL, {cast_expr}) AS {name}")
