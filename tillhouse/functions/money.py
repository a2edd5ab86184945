"""Column expressions for prices and revenue.

Source feeds store prices as doubles. Values are cast to decimal before they are summed or
compared, so results don't depend on task completion order.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.policy import Bounds

MONEY_TYPE = "decimal(38,2)"


def round_price(price: Column) -> Column:
    """Round a price half-up to cents, keeping the double type that the tables store."""
    return F.round(price, 2)


def to_decimal_amount(amount: Column) -> Column:
    """Cast an amount to decimal, rounding half-up to cents. Non-finite values become null.

    A finite amount of 1e36 or more raises an error, since it can't be summed exactly.
    """
    overflow_error = F.raise_error(
        F.concat(F.lit("An amount is too large to sum exactly: "), amount)
    )
    return F.coalesce(
        amount.try_cast(MONEY_TYPE),
        F.when(F.abs(amount) < float("inf"), overflow_error),
    )


def exact_revenue(price: Column, quantity: Column) -> Column:
    """Return price (rounded to cents) times quantity as a decimal, or zero if either is missing."""
    return F.coalesce(to_decimal_amount(price) * quantity, F.lit(Decimal("0.00")))


def total(amount: Column | str) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def category_bounds(
    category: Column,
    bounds_by_category: Mapping[str, Bounds],
    default: Bounds | None = None,
) -> Column:
    """Look up a category's ``low`` and ``high`` as a struct, falling back to ``default`` or null."""

    def to_struct(bounds: Bounds) -> Column:
        return F.struct(
            *[
                F.lit(float(value)).alias(name)
                for name, value in bounds._asdict().items()
            ]
        )

    cases = [
        F.when(category == name, to_struct(bounds))
        for name, bounds in bounds_by_category.items()
    ]
    return F.coalesce(*cases, to_struct(default) if default else F.lit(None))


def price_change_bounds(category: Column) -> Column:
    """Return the allowed range for a single price change in the given category."""
    return category_bounds(
        category, policy.PRICE_CHANGE_RANGES, policy.DEFAULT_PRICE_CHANGE_RANGE
    )


def clamp(value: Column, bounds: Column) -> Column:
    """Clamp a value to the bounds. Null bounds are ignored, and a null value stays null."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, bounds["low"]), bounds["high"])
    )


def price_point(price: Column) -> Column:
    """Round a price half-even to the nearest ten (nearest hundred above 1000), then subtract 1."""
    return F.when(price > 1000, F.bround(price, -2)).otherwise(F.bround(price, -1)) - 1


def moved_price(price: Column, rate: Column) -> Column:
    """Compute ``price * (1 + rate)`` in decimal, rounded half-even to cents with a minimum of 1."""
    factor = rate.cast("decimal(20,19)") + F.lit(Decimal(1))
    adjusted_price = F.bround(price.try_cast("decimal(34,17)") * factor, 2).cast(
        "double"
    )
    overflow_fallback = price * (rate + 1)
    return F.when(
        price.isNotNull(),
        F.greatest(F.coalesce(adjusted_price, overflow_fallback), F.lit(1.0)),
    )
