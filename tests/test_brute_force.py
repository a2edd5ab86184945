"""Check exact jobs that plain SQL can't express against brute-force Python implementations."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support.compare import run_sql_definition, run_sql
from tests.support.rows import values
from tillhouse.customers.identity import customer_identity_clusters
from tillhouse.models.elasticity import price_elasticity
from tillhouse.models.forecast import calendar_factor_fit
from tillhouse.policy import SALE_DAYS
from tillhouse.sales.baskets import frequent_baskets


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_identity_clusters(shop):
    sql = "SELECT * FROM bronze_customers WHERE customerid IS NOT NULL AND op IN ('I', 'U')"
    cluster_by_id, id_by_contact = {}, {}
    for row in run_sql(sql, shop.data_dir).to_pylist():
        customer_id = row["customerid"]
        email = (row["email"] or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        cluster = cluster_by_id.get(customer_id, {customer_id})
        for contact, is_valid in ((email, "@" in email), (phone, phone.strip("0"))):
            if is_valid:
                cluster = cluster | cluster_by_id.get(
                    id_by_contact.setdefault(contact, customer_id), set()
                )
        cluster_by_id |= dict.fromkeys(cluster, cluster)
    expected = sorted(
        (key, min(cluster), len(cluster)) for key, cluster in cluster_by_id.items()
    )
    assert max(size for *_, size in expected) > 10
    assert values(customer_identity_clusters(shop.spark, shop.data_dir)) == expected


def test_frequent_baskets(shop):
    orders_by_product = defaultdict(set)
    for line in run_sql_definition("first_lines", shop):
        if None not in (line["orderid"], line["productid"]):
            orders_by_product[line["productid"]].add(line["orderid"])

    def extend_itemset(itemset: list[str], itemset_orders: set[str]):
        for product, orders in orders_by_product.items():
            if (
                product > itemset[-1]
                and len(shared_orders := itemset_orders & orders) >= 10
            ):
                yield ",".join([*itemset, product]), len(itemset) + 1, len(
                    shared_orders
                )
                yield from extend_itemset([*itemset, product], shared_orders)

    expected = [
        row
        for product, orders in orders_by_product.items()
        for row in extend_itemset([product], orders)
    ]
    assert max(size for _, size, _ in expected) > 2
    assert values(frequent_baskets(shop.spark, shop.data_dir)) == sorted(expected)


def test_price_elasticity(shop):
    weekly_line_counts = Counter(
        (
            line["productid"],
            line["order_date"] - timedelta(days=line["order_date"].weekday()),
        )
        for line in run_sql_definition("sold_lines", shop)
        if line["order_date"]
    )
    changes = [
        row
        for row in run_sql_definition("product_records", shop)
        if row["op"] in tuple("IUD")
    ]
    changes.sort(key=lambda row: (row["updated_at"], row["seq"]))
    observed = defaultdict(lambda: defaultdict(list))
    for week in range(55):
        week_start = datetime(2024, 1, 1) + timedelta(weeks=week)
        latest_by_product = {
            row["productid"]: row for row in changes if row["updated_at"] < week_start
        }
        for key, row in latest_by_product.items():
            category, price = row["productcategory"], row["price"]
            if None not in (key, category, price) and row["op"] != "D" and price > 0:
                observed[category][key].append(
                    (price, 1 + weekly_line_counts[key, week_start.date()])
                )

    result = price_elasticity(shop.spark, shop.data_dir).collect()
    assert {row.product_category for row in result} == observed.keys()
    for category, product_count, observation_count, elasticity in result:
        series = [np.log(points) for points in observed[category].values()]
        assert (product_count, observation_count) == (
            len(series),
            sum(map(len, series)),
        )
        x, y = np.concatenate([points - points.mean(axis=0) for points in series]).T
        assert elasticity == (pytest.approx(x @ y / (x @ x)) if x @ x > 1e-20 else None)


def test_calendar_fit_solves_likelihood_equations(shop):
    signups = [
        row["signup_date"] or date.max
        for row in run_sql_definition("known_customers", shop)
    ]
    order_counts = Counter(
        row["order_date"] for row in run_sql_definition("first_orders", shop)
    )
    fit = {
        row.factor: row
        for row in calendar_factor_fit(shop.spark, shop.data_dir).collect()
    }
    day_counts = Counter()
    expected = Counter()
    observed = Counter()
    for day in (date(2024, 1, 1) + timedelta(days=offset) for offset in range(390)):
        indicators = {
            "base_rate": True,
            "weekend": day.weekday() >= 5,
            "month_end": day.day >= 25,
            "holiday_season": day.month >= 10,
            "sale_day": f"{day:%m-%d}" in SALE_DAYS,
        }
        factors = [factor for factor, is_active in indicators.items() if is_active]
        if customer_count := sum(signup <= day for signup in signups):
            for factor in factors:
                day_counts[factor] += 1
                expected[factor] += customer_count * math.prod(
                    fit[name].estimate for name in factors
                )
                observed[factor] += order_counts[day]
    assert {factor: row.days for factor, row in fit.items()} == day_counts
    assert dict(expected) == pytest.approx(dict(observed), rel=1e-9)
