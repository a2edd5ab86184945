"""Tests for merging CDC changes into SCD Type 2 dimensions."""

from itertools import permutations

import pytest

from tests.support.rows import END_OF_TIME, at, day, make_raw_feed, table, values
from tillhouse.operators import scd2
from tillhouse.operators.columns import union_by_name
from tillhouse.plans.dimensions import store_placeholders
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.warehouse.dimension import (
    CLOSED,
    OPENED,
    RETIRED,
    Dimension,
    StrictDimension,
)
from tillhouse.warehouse.history import HistoryTable
from tillhouse.warehouse.silver import transform_customers
from tillhouse.warehouse.tables import (
    CUSTOMER_TRACKED_COLUMNS,
    DIM_CUSTOMER,
    DIM_CUSTOMER_STRICT,
    NULL_KEY,
)

BASE = ("a", at("10:00"), END_OF_TIME, 1)
BASE_CLOSED = ("a", at("10:00"), at("11:59:59"), 0)


def opened(value: str, start_time: str = "12:00") -> tuple:
    return value, at(start_time), END_OF_TIME, 1


# Each case is (existing versions, staged changes, expected versions).
CASES = {
    "insert": ([], ["I a 10:00"], [BASE]),
    "update": ([BASE], ["U b 12:00"], [BASE_CLOSED, opened("b")]),
    "delete": ([BASE], ["D - 12:00"], [BASE_CLOSED]),
    "update of an unknown id": ([], ["U b 12:00"], [opened("b")]),
    "delete of an unknown id": ([], ["D - 12:00"], []),
    "two updates": ([BASE], ["U b 11:00", "U c 12:00"], [BASE_CLOSED, opened("c")]),
    "insert, then delete": ([], ["I a 10:00", "D - 12:00"], []),
    "delete, then insert": ([BASE], ["D - 11:00", "I b 12:00"], [BASE, opened("b")]),
    "update without a change": ([BASE], ["U a 12:00"], [BASE_CLOSED, opened("a")]),
    "late update": (
        [BASE],
        ["U b 09:00"],
        [("a", at("10:00"), at("08:59:59"), 0), opened("b", "09:00")],
    ),
    "unknown operation wins": ([BASE], ["U b 11:00", "X - 12:00"], [BASE]),
    "closed version": ([BASE_CLOSED], ["D - 11:00"], [BASE_CLOSED]),
    "nothing staged": ([BASE], [], [BASE]),
}


@pytest.fixture(scope="module")
def merged(spark):
    """Merge all cases in one batch, using each case's name as its id, and return the rows."""
    versions_df = table(
        spark,
        "id string, value string, record_start_ts timestamp_ntz, record_end_ts timestamp_ntz, "
        "active_flag int",
        [
            (case, *version)
            for case, (existing, _, _) in CASES.items()
            for version in existing
        ],
    )
    staged_rows = [
        (case, *row.split()) for case, (_, rows, _) in CASES.items() for row in rows
    ]
    changes_df = table(
        spark,
        "id string, cdc_operation string, value string, record_start_ts timestamp_ntz, "
        "updated_at timestamp_ntz, seq bigint",
        [(*change, at(time)) for *change, time in staged_rows],
    )
    latest_df = scd2.get_latest_changes_per_batch(changes_df, "id", batch=[])
    merged_df = union_by_name(
        scd2.close_versions(versions_df, latest_df, "id"),
        scd2.open_versions(latest_df, "id"),
    )
    return values(merged_df, *versions_df.columns)


@pytest.mark.parametrize("case", CASES)
def test_single_batch_merge(merged, case):
    assert [row[1:] for row in merged if row[0] == case] == CASES[case][2]


def make_customer_feed(spark, *changes: str):
    """Build a raw customer feed from "<load day> <op> <id> <city> <update time>" strings."""
    return make_raw_feed(
        spark,
        CUSTOMERS,
        [
            {
                "process_date": day(int(load_day)),
                "op": op,
                "customerid": None if key == "-" else key,
                "city": city,
                "updated_at": at(time),
            }
            for load_day, op, key, city, time in map(str.split, changes)
        ],
    )


def test_daily_merges_match_backfill_without_rewriting_closed_files(spark, root):
    changes = [
        "1 I a x 01:00",
        "1 I b x 01:00",
        "1 I - x 01:00",
        "2 U a y 02:00",
        "3 D b - 03:00",
    ]
    silver_df = transform_customers(make_customer_feed(spark, *changes))
    daily, backfilled = (Dimension(spark, f"{root}/{n}", DIM_CUSTOMER) for n in (1, 2))
    backfilled.load(silver_df, [day(1), day(2), day(3)])
    daily.load(silver_df, [day(1)])
    daily.load(silver_df, [day(2)])
    daily.fold()
    closed_folders = daily.table.folders(CLOSED)
    daily.load(silver_df, [day(1), day(2), day(3)])

    assert values(daily.versions()) == values(backfilled.versions())
    starts_by_key = values(daily.versions(), "customer_sk", "record_start_ts")
    assert [start.day for _, start in starts_by_key] == [1, 1, 2]
    assert len(dict(starts_by_key)) == 3
    assert values(daily.active(), "customer_id", "cust_city") == [("a", "y")]
    assert daily.table.folders(CLOSED)[:1] == closed_folders
    assert daily.stage.read().isEmpty()
    assert daily.stage.read(NULL_KEY).count() == 1


def test_merge_writes_only_new_and_expired_versions(spark, root):
    changes = [
        *(f"1 I {customer_id} x 01:00" for customer_id in range(500)),
        "2 U 7 y 02:00",
    ]
    dimension = Dimension(spark, root, DIM_CUSTOMER)
    for load_day in (1, 2):
        dimension.load(
            transform_customers(make_customer_feed(spark, *changes)), [day(load_day)]
        )
    written_dfs = [
        dimension.table.read_batch(day(2), section)
        for section in (OPENED, RETIRED, CLOSED)
    ]
    assert [values(df, "cust_city") for df in written_dfs] == [["y"], ["x"], []]
    versions = values(dimension.versions())
    assert values(spark.sql(dimension.as_sql())) == versions
    dimension.compact()
    assert (len(versions), values(dimension.versions())) == (501, versions)


def test_staging_table_cannot_be_cleared_before_merge(spark, root):
    dimension = Dimension(spark, root, DIM_CUSTOMER)
    dimension.fill_stage(
        transform_customers(make_customer_feed(spark, "1 I a x 01:00")), [day(1)]
    )
    with pytest.raises(RuntimeError, match="hasn't merged"):
        dimension.empty_stage()
    assert dimension.stage.read().count() == 1


def test_strict_merge_detects_late_changes_after_no_op_changes(spark, root):
    changes = [
        "1 I a x 01:00",
        "2 U a x 05:00",
        "2 D b - 05:00",
        "3 U a y 03:00",
        "3 I b y 03:00",
    ]
    feed_df = CUSTOMERS.standardize(make_customer_feed(spark, *changes))
    dimension = StrictDimension(
        spark, root, DIM_CUSTOMER_STRICT, CUSTOMER_TRACKED_COLUMNS
    )
    for load_dates in ([day(1), day(2)], [day(3)], [day(2), day(3)]):
        dimension.load(feed_df, load_dates)
    assert values(dimension.versions(), "customer_id", "cust_city") == [("a", "x")]
    assert values(dimension.late_changes(), "customer_id", "seq") == [
        ("a", 3),
        ("b", 4),
    ]


@pytest.mark.parametrize("arrival", list(permutations(range(3)))[1::2], ids=str)
def test_history_is_independent_of_arrival_order(spark, root, arrival):
    raw_df = make_customer_feed(
        spark, "1 I a x 01:00", "1 U a y 02:00", "1 D a - 03:00"
    )
    feed_df = CUSTOMERS.standardize(raw_df)
    history = HistoryTable(spark, root, "customer_id", {"cust_city": "string"})
    for seq in arrival:
        history.apply(feed_df.filter(feed_df.seq == seq))
    history.apply(feed_df, ["again"])
    assert history.table.read_batch("again").isEmpty()
    assert values(history.versions().drop("customer_id")) == [
        (1, "x", at("01:00"), at("01:59:59"), 0),
        (2, "y", at("02:00"), at("02:59:59"), 0),
    ]


def test_only_unresolved_buyers_get_a_placeholder(spark, root):
    schema = "customer_id string, placeholder_date date, resolved_date date"
    buyers_df = table(
        spark, schema, [("waiting", day(2), None), ("arrived", day(2), day(3))]
    )
    placeholders_df = store_placeholders(buyers_df, root).read()
    expected = [("waiting", at("02:00", on=2), END_OF_TIME)]
    assert (
        values(placeholders_df, "customer_id", "record_start_ts", "record_end_ts")
        == expected
    )
    assert placeholders_df.first().customer_sk < 0


def test_exceeding_daily_surrogate_key_range_raises(spark):
    versions_df = table(
        spark, "id string, loaded date, record_start_ts int", [("a", day(1))] * 3
    )
    assert (
        len(
            set(
                values(
                    versions_df.select(scd2.surrogate_key("id", "loaded").alias("key"))
                )
            )
        )
        == 3
    )
    with pytest.raises(
        Exception, match="more versions than its day has surrogate keys"
    ):
        versions_df.select(
            scd2.surrogate_key("id", "loaded", keys_per_day=3 * 65_536)
        ).collect()
