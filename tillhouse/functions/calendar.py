"""Business calendar expressions: seasons, sale days and the weekly catalog update schedule."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse import policy


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode an inclusive date range into one row per day."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def is_month_end(day: Column) -> Column:
    """Return whether a date falls in the month-end period, after salaries are paid."""
    return F.dayofmonth(day) >= policy.MONTH_END_FROM_DAY


def is_holiday_season(day: Column) -> Column:
    """Return whether a date falls in a holiday month."""
    return F.month(day).isin(*policy.HOLIDAY_MONTHS)


def is_sale_day(
    day: Column, sale_days: Mapping[str, float] = policy.SALE_DAYS
) -> Column:
    """Return whether a date is an annual sale day."""
    return _month_and_day(day).isin(*sale_days)


def sale_factor(
    day: Column, sale_days: Mapping[str, float] = policy.SALE_DAYS
) -> Column:
    """Return the demand multiplier for a sale day, 1 for other dates and null for a null date."""
    factors = F.create_map(
        *[F.lit(part) for entry in sale_days.items() for part in entry]
    )
    matched_factor = F.try_element_at(factors, _month_and_day(day))
    return F.when(day.isNotNull(), F.coalesce(matched_factor, F.lit(1.0)))


def calendar_columns(
    day: Column,
    launch_date: date = policy.LAUNCH_DATE,
    sale_days: Mapping[str, float] = policy.SALE_DAYS,
) -> dict[str, Column]:
    """Return all calendar attributes of a date as a mapping for ``withColumns``.

    Dates on or before ``launch_date`` have a ``day_number`` of 1.
    """
    day_number = F.when(
        day.isNotNull(), F.greatest(F.datediff(day, F.lit(launch_date)), F.lit(1))
    )
    return {
        "day_number": day_number,
        "is_weekend": is_weekend(day),
        "is_month_end": is_month_end(day),
        "is_holiday_season": is_holiday_season(day),
        "sale_factor": sale_factor(day, sale_days),
        "is_new_product_day": day_number % 7 == policy.NEW_PRODUCT_DAY,
        "is_repricing_day": day_number % 7 == policy.REPRICING_DAY,
    }


def _month_and_day(day: Column) -> Column:
    return F.substring(day.cast("string"), -5, 5)
