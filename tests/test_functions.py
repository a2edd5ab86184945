"""Check column expressions against known examples and Python reference implementations."""

import csv
import io
import uuid
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.rows import table
from tillhouse.functions import calendar, clock, hashing, money, parsing, text
from tillhouse.policy import PRICE_BANDS
from tillhouse.sales.demand import baseline_orders


@pytest.fixture(scope="module")
def evaluate(spread_spark):
    """Apply a function of one or two columns to each input, and return the results in order."""

    def apply(function, types, inputs):
        names = ["x", "y"][: len(types.split())]
        schema = ", ".join(map(" ".join, zip(names, types.split())))
        df = table(
            spread_spark, schema, [v if isinstance(v, tuple) else (v,) for v in inputs]
        )
        return [row[0] for row in df.select(function(*map(F.col, names))).collect()]

    return apply


def test_last_name_is_second_token(evaluate):
    names = ["Ada Example", "Dr. Ada Example", "Ada", "Ada  Example", None]
    last_names = evaluate(lambda name: text.name_part(name, 2), "string", names)
    assert last_names == ["Example", "Ada", None, "", None]


def test_contact_keys_normalize_formatting_and_ignore_placeholders(evaluate):
    # Synthetic contact details.
    assert evaluate(text.email_key, "string", [" A@Example.com ", "n/a"]) == [
        "a@example.com",
        None,
    ]
    assert evaluate(text.phone_key, "string", ["(000) 12-3", "0-00", ""]) == [
        "000123",
        None,
        None,
    ]


def test_row_hash_has_no_separator_and_skips_nulls(evaluate):
    pairs = [("ab", "c"), ("a", "bc"), (None, "abc"), ("abd", None)]
    first, second, third, other = evaluate(hashing.row_hash, "string string", pairs)
    assert first == second == third != other


def test_uuid5_matches_python_stdlib(evaluate):
    names = ["a", "", "é|\U0001f600", *map(str, range(200))]
    expected = [str(uuid.uuid5(uuid.NAMESPACE_OID, name)) for name in names]
    assert evaluate(hashing.uuid5, "string", [*names, None]) == [*expected, None]


def test_prices_round_half_up_on_decimal_representation(evaluate):
    prices = [1.005, 2.675, 10.004, -1.005, None]
    assert evaluate(money.round_price, "double", prices) == [
        1.01,
        2.68,
        10.0,
        -1.01,
        None,
    ]


def test_revenue_is_zero_for_null_or_non_finite_inputs(evaluate):
    lines = [(1.005, 3), (None, 3), (2.0, None), (float("nan"), 1), (float("inf"), 1)]
    assert evaluate(money.exact_revenue, "double bigint", lines) == [
        Decimal("3.03"),
        0,
        0,
        0,
        0,
    ]


def test_price_points_end_in_nine(evaluate):
    def to_price_point(price):
        bounds = money.category_bounds(F.lit("Food & Grocery"), PRICE_BANDS)
        return money.price_point(money.clamp(price, bounds))

    prices = [3.0, 25.0, 1000.0, 1250.0, 1350.0, 9000.0, None]
    assert evaluate(to_price_point, "double", prices) == [
        9,
        19,
        999,
        1199,
        1399,
        4999,
        None,
    ]


def test_adjusted_prices_match_exact_decimal_arithmetic(evaluate):
    rng = Random(0)
    cases = [
        (10.1, 0.05),
        (10.3, 0.05),
        (0.5, 0.1),
        (10.100000000000001, 0.05),
        (-4.0, 0.1),
    ]
    cases += [
        (rng.randrange(10**7) / 100, rng.randrange(-60, 20) / 200) for _ in range(500)
    ]
    cases += [(rng.uniform(0, 1e6), rng.uniform(-0.3, 0.1)) for _ in range(500)]
    exact = [Decimal(str(price)) * (1 + Decimal(str(rate))) for price, rate in cases]
    expected = [
        float(max(1, value.quantize(Decimal("0.01"), ROUND_HALF_EVEN)))
        for value in exact
    ]
    assert evaluate(money.moved_price, "double double", cases) == expected
    assert evaluate(money.moved_price, "double double", [(1e30, 1.0), (None, 0.1)]) == [
        2e30,
        None,
    ]


def test_timestamps_in_dst_gap_are_preserved(evaluate):
    gap_times = [datetime(2024, 3, 10, 2, 30, 0, 500)]
    formatted = evaluate(
        lambda ts: clock.format_timestamp(ts, True), "timestamp_ntz", gap_times
    )
    assert formatted == ["2024-03-10 02:30:00.000500"]
    assert evaluate(clock.batch_name, "timestamp_ntz", gap_times) == ["20240310_023000"]
    assert evaluate(clock.hour_start, "timestamp_ntz", gap_times) == [
        datetime(2024, 3, 10, 2)
    ]


def test_day_numbers_start_at_one(evaluate):
    days = [
        date(2020, 5, 5),
        date(2025, 1, 2),
        date(2025, 1, 4),
        date(2025, 1, 8),
        None,
    ]
    day_numbers = evaluate(
        lambda day: calendar.calendar_columns(day)["day_number"], "date", days
    )
    assert day_numbers == [1, 1, 3, 7, None]


def test_baseline_orders_are_truncated_after_each_factor(evaluate):
    days = [(1, 2), (1, 4), (1, 25), (11, 11), (11, 29)]
    cases = [(10_000, date(2025, *day)) for day in days] + [(100, date(2025, 11, 29))]
    assert evaluate(baseline_orders, "bigint date", cases) == [30, 45, 58, 135, 228, 1]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            ["-7", "007"],
            ["+7", " 7", "7\n", "7.0", "٧", "9223372036854775808"],
        ),
        ("double", ["7", "-1.5E7"], ["NaN", "1,5", "7d"]),
        ("date", ["2024-02-29"], ["2025-02-29", "2025-1-5", "2025", "0000-01-01"]),
        (
            "timestamp_ntz",
            ["2025-01-05"],
            ["2025-01-05T10:00:00", "2025-01-05 24:00:00"],
        ),
    ],
)
def test_strict_parsing_rejects_values_that_cast_accepts(
    evaluate, data_type, good, bad
):
    parsed = evaluate(
        lambda value: parsing.parse_strict(value, data_type), "string", good + bad
    )
    assert [value is not None for value in parsed] == [True] * len(good) + [
        False
    ] * len(bad)


def split_csv(content):
    fields = F.transform(parsing.split_csv_records(content), parsing.csv_fields)
    return F.transform(fields, lambda record: F.transform(record, parsing.csv_unquote))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(records=st.lists(st.lists(st.text('a,"\r\n \\é'), min_size=1), min_size=5))
def test_csv_parsing_round_trips_python_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["header"], *records])
    assert evaluate(split_csv, "string", [buffer.getvalue()]) == [records]


def test_csv_parsing_handles_unescaped_quotes_and_large_fields(evaluate):
    large_field = 'x"\n' * 300_000
    contents = [
        'h\n5" nail,1\n\n6" nail,2',
        'h\n"{}",3'.format(large_field.replace('"', '""')),
        "h\n\n",
        "",
    ]
    expected = [[['5" nail', "1"], ['6" nail', "2"]], [[large_field, "3"]], [], []]
    assert evaluate(split_csv, "string", contents) == expected
    headers = evaluate(parsing.csv_header, "string", ['\ufeff\r\n"A",b\r\n1,2', "\n"])
    assert headers == [["a", "b"], None]
