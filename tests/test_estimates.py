"""Check that approximate results are within their documented error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support.compare import run_sql_definition, run_sql
from tests.support.rows import at, table, values
from tillhouse.operators import sketches
from tillhouse.sales import estimates


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate: int, exact: set, scale: set | None = None) -> None:
    assert abs(estimate - len(exact)) <= 0.04 * len(scale or exact)


def test_active_buyers(shop):
    sql = "SELECT orderdate::DATE AS day, list(customerid) AS buyers FROM bronze_orders GROUP BY 1"
    daily_rows = run_sql(sql, shop.data_dir).to_pylist()
    buyers = {
        row["day"]: set(row["buyers"]) - {None} for row in daily_rows if row["day"]
    }
    result = values(estimates.approx_distinct_buyers(shop.spark, shop.data_dir))
    assert [row[0] for row in result] == sorted(day for day in buyers if buyers[day])
    for day, daily_estimate, trailing_estimate, monthly_estimate in result:
        trailing_buyers = [
            buyers.get(day - timedelta(days=offset), ()) for offset in range(30)
        ]
        monthly_buyers = [
            ids
            for other, ids in buyers.items()
            if other.replace(day=1) == day.replace(day=1)
        ]
        assert_close(daily_estimate, buyers[day])
        assert_close(trailing_estimate, set().union(*trailing_buyers))
        assert_close(monthly_estimate, set().union(*monthly_buyers))


def test_sketches_do_not_double_count_buyers_across_loads(spark, root):
    for buyers in ("ab", "bc"):
        rows = [(buyer, at("10:00")) for buyer in buyers]
        orders_df = table(
            spark, "order_customer_id string, order_ts timestamp_ntz", rows
        )
        sketch_table = estimates.store_buyer_sketches(orders_df, root)
    assert values(
        estimates.estimate_active_buyers(sketch_table.read()).drop("order_date")
    ) == [(3, 3, 3)]


def test_order_value_quantiles(shop):
    order_values_by_month = defaultdict(Counter)
    for line in run_sql_definition("sold_lines", shop):
        if line["order_date"]:
            order_values_by_month[line["order_date"].replace(day=1)][
                line["orderid"]
            ] += line["revenue"]
    result = values(estimates.approx_order_value_quantiles(shop.spark, shop.data_dir))
    assert [row[0] for row in result] == sorted(order_values_by_month)
    for month, order_count, min_value, *quantiles, max_value in result:
        exact = sorted(map(float, order_values_by_month[month].values()))
        assert (order_count, min_value, max_value) == (len(exact), exact[0], exact[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            rank = exact.index(value)
            assert rank <= (probability + 0.002) * order_count
            assert rank + exact.count(value) >= (probability - 0.002) * order_count


def assert_heavy_hitters(result: list, counts: Counter, min_share: float) -> None:
    total = counts.total()
    assert {key for key in counts if counts[key] >= min_share * total} <= {
        row[0] for row in result
    }
    for key, estimate, reported_total in result:
        assert reported_total == total
        assert counts[key] >= min_share / 2 * total
        assert abs(estimate - counts[key]) <= min_share / 4 * total


def test_best_sellers(shop):
    order_lines = run_sql(
        "SELECT productid FROM bronze_order_details", shop.data_dir
    ).drop_null()
    result = values(estimates.approx_best_sellers(shop.spark, shop.data_dir))
    assert_heavy_hitters(result, Counter(order_lines["productid"].to_pylist()), 0.001)


def test_heavy_hitters_with_far_more_keys_than_counters(spread_spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_TEAM", 3)
    df = spread_spark.range(100_000, numPartitions=12)
    keys_df = df.selectExpr(
        "string(if(id % 2 = 0, -id, floor(sqrt(id % 3000)))) AS key"
    )
    result = values(sketches.find_heavy_hitters(keys_df, "key", 0.01))
    assert_heavy_hitters(result, Counter(values(keys_df)), 0.01)
    assert (
        values(
            sketches.find_heavy_hitters(keys_df.filter("key = 'absent'"), "key", 0.01)
        )
        == []
    )


def test_category_overlap(shop):
    buyers = defaultdict(set)
    for line in run_sql_definition("sold_lines", shop):
        if None not in (line["productcategory"], line["customerid"]):
            buyers[line["productcategory"]].add(line["customerid"])
    result = values(estimates.approx_category_overlap(shop.spark, shop.data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(buyers), 2))
    for a, b, a_estimate, b_estimate, overlap_estimate in result:
        assert_close(a_estimate, buyers[a])
        assert_close(b_estimate, buyers[b])
        assert_close(
            overlap_estimate, buyers[a] & buyers[b], scale=buyers[a] | buyers[b]
        )
