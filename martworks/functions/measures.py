"""Business measures defined on the staging columns.

Row-level measures are null if any input is null, and aggregates ignore nulls. Amounts stay decimal
through intermediate aggregations to keep sums exact at any scale, and are cast to double on output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RETURNED_FLAG = "R"
# Prices and rates each have two decimal places, so net amounts need four.
NET_AMOUNT_TYPE = "DECIMAL(28,4)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def net_revenue() -> Column:
    """Return the line item price after discount."""
    return F.expr("extended_price * (1 - discount)")


def total_with_tax() -> Column:
    """Return the line item total after discount and tax."""
    return net_revenue() * F.expr("1 + tax")


def margin() -> Column:
    """Return the unit margin: retail price minus supply cost."""
    return F.expr("retail_price - supply_cost")


def days_between(start: str, end: str) -> Column:
    """Return the signed number of days from date column `start` to `end`."""
    return F.datediff(end, start)


def is_late() -> Column:
    """Check whether a line item was received strictly after its commit date."""
    return F.expr("receipt_date > commit_date")


def is_returned() -> Column:
    return F.col("return_flag") == RETURNED_FLAG


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null for a zero denominator."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sum_net_amounts(amount: str) -> Column:
    """Sum a mart's double-typed net amounts as decimals so the result is order-independent."""
    return F.sum(F.col(amount).cast(NET_AMOUNT_TYPE)).cast("double")


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean of `amount` per group."""
    return safe_divide(F.sum(amount), F.count(amount))


def weighted_sum(amount: Column | str, weight: Column | str) -> Column:
    """Return the sum of `amount * weight` per group."""
    return F.sum(_to_column(amount) * _to_column(weight))


def sum_non_null_weights(value: Column | str, weight: Column | str) -> Column:
    """Sum `weight` over the rows in a group where `value` is not null."""
    return F.sum(F.when(_to_column(value).isNotNull(), _to_column(weight)))


def weighted_mean(amount: Column | str, weight: Column | str) -> Column:
    """Return the mean of `amount` per group, weighted by `weight`."""
    return safe_divide(
        weighted_sum(amount, weight), sum_non_null_weights(amount, weight)
    )


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum partial counts, durations or amounts, preserving their column names."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]
