"""The shop's business rules. Jobs use these as default arguments, which callers can override."""

from datetime import date, time
from typing import NamedTuple

# Initial load date (the epoch for day numbers) and the scheduled time of each load.
LAUNCH_DATE = date(2025, 1, 1)
LOAD_TIME = time(2, 0)

# Reports cover orders from HISTORY_START (inclusive) to REPORT_DATE (exclusive).
HISTORY_START = date(2024, 1, 1)
REPORT_DATE = date(2025, 1, 25)
PLANNING_END = date(2025, 12, 31)

# Minimum cumulative customer signups for a date to be included in demand planning.
MIN_CUSTOMER_BASE = 100

# Weekly catalog changes occur when the day number modulo 7 equals these values.
NEW_PRODUCT_DAY = 0
REPRICING_DAY = 3

# Baseline daily orders per customer, and seasonality multipliers.
DAILY_ORDER_RATE = 0.003
WEEKEND_FACTOR = 1.5
MONTH_END_FACTOR = 1.3
HOLIDAY_FACTOR = 1.8
MONTH_END_FROM_DAY = 25
HOLIDAY_MONTHS = (10, 11, 12)

# Demand multiplier for each annual sale day, keyed by MM-DD.
SALE_DAYS = {
    "01-01": 2.0,
    "02-14": 1.8,
    "03-08": 1.5,
    "05-01": 1.4,
    "07-15": 1.9,
    "08-15": 1.6,
    "10-02": 1.5,
    "11-11": 2.5,
    "11-29": 2.2,
    "12-25": 1.7,
}

# Planned order distribution by platform and by payment method.
PLATFORM_SHARES = {
    "Mobile App": 0.55,
    "Website": 0.28,
    "Mobile Web": 0.12,
    "Partner API": 0.05,
}
PAYMENT_SHARES = {
    "Credit Card": 0.35,
    "Debit Card": 0.25,
    "UPI": 0.22,
    "Net Banking": 0.10,
    "Cash on Delivery": 0.06,
    "Wallet": 0.02,
}
# Planned weights for order hour (0-23), basket size (1-5 lines) and quantity (1-10).
HOUR_WEIGHTS = (
    1,
    1,
    1,
    1,
    1,
    2,
    4,
    7,
    9,
    8,
    7,
    10,
    12,
    11,
    9,
    8,
    9,
    10,
    13,
    15,
    14,
    12,
    8,
    4,
)
BASKET_SIZE_WEIGHTS = (35, 30, 20, 10, 5)
QUANTITY_WEIGHTS = (40, 25, 15, 8, 5, 3, 2, 1, 0.5, 0.5)


class Bounds(NamedTuple):
    """An inclusive numeric range."""

    low: float
    high: float


# Minimum and maximum price for each category.
PRICE_BANDS = {
    "Electronics": Bounds(500, 100_000),
    "Clothing": Bounds(200, 15_000),
    "Home & Kitchen": Bounds(300, 50_000),
    "Books": Bounds(50, 5_000),
    "Sports & Fitness": Bounds(300, 30_000),
    "Toys & Games": Bounds(100, 10_000),
    "Beauty & Personal Care": Bounds(50, 10_000),
    "Automotive": Bounds(200, 50_000),
    "Food & Grocery": Bounds(10, 5_000),
    "Office Supplies": Bounds(50, 20_000),
}

# Allowed range of a single price change, as a fraction of the previous price.
PRICE_CHANGE_RANGES = {
    "Electronics": Bounds(-0.10, 0.10),
    "Clothing": Bounds(-0.30, 0.05),
    "Beauty & Personal Care": Bounds(-0.30, 0.05),
}
DEFAULT_PRICE_CHANGE_RANGE = Bounds(-0.05, 0.05)


class TenureBand(NamedTuple):
    """A customer lifecycle segment with an inclusive range of days since signup and an order weight."""

    segment: str
    first_day: int
    last_day: int
    weight: float


TENURE_BANDS = (
    TenureBand("New", 0, 30, 0.15),
    TenureBand("Active", 31, 180, 0.08),
    TenureBand("Loyal", 181, 365, 0.12),
    TenureBand("At Risk", 366, 730, 0.03),
    TenureBand("Dormant", 731, 9999, 0.01),
)
UNSEGMENTED_WEIGHT = 0.05

DEFAULT_SEED = 42
