"""Test reports on small synthetic datasets against hand-calculated results."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support.rows import arrow_table, at, day, values
from tillhouse.jobs import all_jobs
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.shop import PROFILE_EDITS_SCHEMA

LONG_AGO = datetime(2020, 1, 1)
LAMP = {"productid": "p", "price": 10.005, "productcategory": "Home"}
END_OF_DAY = "23:59:59.999999"


@pytest.fixture
def run(spark, root) -> Callable[..., DataFrame]:
    """Return a job runner. Feed rows default to inserts dated ``LONG_AGO`` and loaded on 1 January."""

    def run_job(name: str, edits: tuple = (), **feeds: list[dict]) -> DataFrame:
        cdc_defaults = {"op": "I", "updated_at": LONG_AGO, "process_date": day(1)}
        for feed in FEEDS:
            rows = [
                {"seq": n, **cdc_defaults, **row}
                for n, row in enumerate(feeds.get(feed.name, []))
            ]
            bronze_table = arrow_table(f"{feed.schema}, process_date date", rows)
            pq.write_table(bronze_table, f"{root}/bronze_{feed.name}.parquet")
        pq.write_table(
            arrow_table(PROFILE_EDITS_SCHEMA, edits), f"{root}/profile_edits.parquet"
        )
        return all_jobs()[name](spark, root)

    return run_job


def sales(*orders: dict) -> dict[str, list[dict]]:
    """Build single-line orders with sequential IDs, defaulting to one unit of product p for customer c."""
    defaults = {"customerid": "c", "productid": "p", "quantity": 1}
    ids = [{"orderid": f"o{n}", "orderdetailid": f"l{n}"} for n in range(len(orders))]
    rows = [defaults | row_ids | order for row_ids, order in zip(ids, orders)]
    return {"orders": rows, "order_details": rows}


def test_as_of_mart_uses_product_version_at_end_of_order_date(run):
    products = [
        LAMP,
        LAMP | {"price": 15.0, "updated_at": at(END_OF_DAY, on=2)},
        LAMP | {"price": 20.0, "updated_at": at(END_OF_DAY, on=2)},
        LAMP | {"price": 30.0, "updated_at": at("00:00", on=3)},
        LAMP | {"op": "D", "updated_at": at("23:00", on=4)},
    ]
    sales_feeds = sales(
        *[{"orderdate": at("08:00", on=day_num)} for day_num in (1, 2, 3, 4)], {}
    )
    mart = run(
        "sales_mart_as_of",
        products=products,
        customers=[{"customerid": "c"}],
        **sales_feeds,
    )
    assert values(mart, "order_id", "total_revenue") == [
        ("o0", 10.01),
        ("o1", 20),
        ("o2", 30),
    ]


def test_rfm_scores_ties_equally_and_excludes_report_date(run):
    order_specs = [
        ("a", 24, 1),
        ("a", 2, 1),
        ("b", 24, 5),
        ("c", 1, 1),
        ("c", 25, 9),
        (None, 1, 1),
    ]
    orders = [
        dict(customerid=c, orderdate=at("00:00", day_num), quantity=n)
        for c, day_num, n in order_specs
    ]
    assert values(run("customer_rfm", products=[LAMP], **sales(*orders))) == [
        ("a", 1, 2, 20.02, 2, 4, 2),
        ("b", 1, 1, 50.05, 2, 1, 4),
        ("c", 24, 1, 10.01, 1, 1, 1),
    ]


def test_cube_normalizes_labels_and_distinguishes_nulls_from_totals(run):
    sales_feeds = sales(
        {"orderplatform": " Web", "paymentmethod": "UPI"}, {"orderplatform": "WEB "}
    )
    cube = run("channel_cube", products=[LAMP], **sales_feeds)
    assert values(cube.drop("mean_order_value")) == [
        ("both", "web", "upi", 1, 1, 10.01, 0.5),
        ("both", "web", None, 1, 1, 10.01, 0.5),
        ("payment", None, "upi", 1, 1, 10.01, 0.5),
        ("payment", None, None, 1, 1, 10.01, 0.5),
        ("platform", "web", None, 2, 1, 20.02, 1),
        ("total", None, None, 2, 1, 20.02, 1),
    ]


def test_feed_lateness_allows_one_day_delay_and_counts_duplicates_once(run):
    timestamps = [at("23:00", on=day_num) for day_num in (11, 10, 9, 8, 1)] + [None]
    orders = [
        dict(seq=n, orderdate=ts, process_date=day(10))
        for n, ts in enumerate(timestamps)
    ]
    report = run("feed_lateness", orders=orders + orders[4:5])
    assert values(report) == [("orders", day(10), 6, 1, 2, 1, 1, 9, 9)]


def test_reconciliation_assigns_first_matching_outcome_to_each_line(run):
    orders = [
        {"orderid": "o", "customerid": "c"},
        {"orderid": "lone", "customerid": "gone"},
    ]
    ids = [
        ("a", "o", "p"),
        (None, "x", "x"),
        ("a", "x", "x"),
        ("b", "x", "x"),
        ("c", "lone", "x"),
    ]
    lines = [
        dict(
            seq=n,
            orderdetailid=line_id,
            orderid=order_id,
            productid=product_id,
            quantity=n + 1,
        )
        for n, (line_id, order_id, product_id) in enumerate([*ids, ("d", "lone", "p")])
    ]
    customers = [{"customerid": "c"}, {"customerid": "gone", "op": "D"}]
    feeds = dict(orders=orders, order_details=lines + lines[:1], customers=customers)
    outcomes = values(
        run("layer_reconciliation", products=[LAMP], **feeds), "units", "fate"
    )
    drop_reasons = ["null_key", "resent", "no_order", "no_product", "no_customer"]
    assert outcomes == [(1, "copy"), (1, "matched"), *enumerate(drop_reasons, start=2)]


def test_uplift_baseline_uses_matching_non_promotional_weekdays_with_sales(run):
    line_counts = {
        "2025-01-01": 6,
        "2024-12-25": 1,
        "2025-01-08": 4,
        "2025-01-09": 9,
        "2025-02-05": 9,
    }
    timestamps = [
        datetime.fromisoformat(iso_date)
        for iso_date, n in line_counts.items()
        for _ in range(n)
    ]
    other_product_order = {"orderdate": at("10:00", on=29), "productid": "q"}
    sales_feeds = sales(*[{"orderdate": ts} for ts in timestamps], other_product_order)
    assert values(
        run("sale_day_uplift", products=[LAMP, {"productid": "q"}], **sales_feeds)
    ) == [
        (date(2024, 12, 25), "Home", 1, 1, 4, 0.25),
        (day(1), "Home", 6, 2, 2, 3),
    ]


def test_price_change_impact_uses_14_day_windows_excluding_change_date(run):
    changed_at = at("12:00", on=16)
    products = [
        LAMP,
        LAMP,
        LAMP | {"price": 0.0},
        LAMP | {"price": 8.0, "updated_at": changed_at},
    ]
    offsets = enumerate((-15, -14, -1, 0, 1, 14, 15))
    orders = [
        {"orderdate": changed_at + timedelta(days), "quantity": 2**n}
        for n, days in offsets
    ]
    impact = run("price_change_impact", products=products, **sales(*orders))
    assert values(impact) == [(3, "p", day(16), 10.005, 8, 2, 2 + 4, 2, 16 + 32)]


def test_weekly_merge_batches_changes_by_week_ending_sunday(run):
    changes = [(1, "a", "I"), (5, "a", "U"), (5, "b", "I"), (5, "", "I")]
    changes += [(6, "a", "D"), (6, "b", "U"), (7, "b", "X")]
    customers = [
        dict(process_date=day(day_num), customerid=key, op=op)
        for day_num, key, op in changes
    ]
    assert values(run("stage_weekly_merge", customers=customers)) == [
        (date(2024, 12, 30), 3, 1, 0, 0, 2, 2),
        (day(6), 3, 1, 1, 1, 0, 1),
    ]


def test_cdc_routes_only_latest_change_per_key_and_day(run):
    changes = [
        ("a", "I"),
        ("a", "U"),
        ("b", "D"),
        ("c", "I"),
        ("c", "u"),
        ("d", "I"),
        ("", "I"),
    ]
    routes = run(
        "cdc_route", products=[{"productid": key, "op": op} for key, op in changes]
    )
    assert values(routes) == [("products", day(1), 7, 1, 2, 1, 2, 2)]


def test_profile_edits_apply_cumulatively_by_timestamp_then_edit_id(run):
    customers = [{"customerid": "c", "phone": "000"}, {"customerid": "gone", "op": "D"}]
    edits = [
        {"edit_id": 1, "customerid": "c", "edited_at": at("11:00"), "city": "Beta"},
        {"edit_id": 2, "customerid": "c", "edited_at": at("11:00"), "phone": ""},
        *[{"edit_id": 3, "customerid": "c", "edited_at": at("10:00"), "city": "Alpha"}]
        * 2,
        {"edit_id": 4, "customerid": "gone", "edited_at": at("10:00"), "city": "Alpha"},
    ]
    feed = run("profile_patch_feed", edits, customers=customers)
    expected = [(1, "Beta", "000"), (2, "Beta", ""), (3, "Alpha", "000")]
    assert values(feed, "edit_id", "city", "phone") == expected


def test_order_mix_groups_values_missing_from_plan(run):
    sales_feeds = sales({}, {}, {"quantity": 400}, {"quantity": None})
    mix = run("order_mix_vs_plan", **sales_feeds).filter(
        "trait = 'quantity' AND observed > 0"
    )
    assert values(mix, "value", "observed", "actual_share") == [
        ("1", 2, 0.5),
        (None, 2, 0.5),
    ]
