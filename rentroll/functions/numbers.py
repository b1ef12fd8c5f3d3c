"""Column expressions for monetary amounts and ratios.

Amounts stay decimal until the final division, so totals do not depend on partitioning.
All ratios return null when the denominator is null or zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentroll.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
ONE_CENT = Decimal("0.01")


def to_money(amount: ColumnOrName) -> Column:
    """Cast the amount to the warehouse's money type."""
    return as_column(amount).cast(MONEY_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Return an aggregate expression that sums `amount` over rows matching `condition`, defaulting to zero."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return zero_if_null(to_money(F.sum(filtered_amount)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return ratio(as_column(part) * 100, total)


def money_per(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the unrounded amount per item. Dividing in whole cents makes equal ratios tie exactly when ranked."""
    return ratio(as_column(amount) * 100, as_column(count) * 100)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: str = RATE_TYPE
) -> Column:
    """Divide using decimal arithmetic, rounding half away from zero."""
    return F.try_divide(to_money(numerator), to_money(denominator)).cast(result_type)


def shortfall(value: ColumnOrName) -> Column:
    """Return the absolute value if negative, or zero if non-negative or null."""
    return F.greatest(-as_column(value), F.lit(0))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the range [`lower_bound`, `upper_bound`]."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
