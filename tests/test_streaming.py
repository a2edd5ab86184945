"""Test that streaming jobs are up to date after each micro-batch and tolerate crashes and replays."""

from datetime import timedelta

import pytest

from tests.support.rows import at, day, make_raw_feed, table, values
from tillhouse.operators.columns import conform_to_schema
from tillhouse.sources.feeds import ORDERS
from tillhouse.streaming.matching import OrderLineJoinStream
from tillhouse.streaming.sessions import (
    SESSION_GAP,
    OrderSessionsStream,
    find_nearby_sessions,
)


def sent(spark, feed, rows: list[dict]):
    return feed.standardize(make_raw_feed(spark, feed, rows))


def orders_at(*times: str) -> list[dict]:
    return [
        {"orderid": time, "customerid": "c", "orderdate": at(time)} for time in times
    ]


def test_late_order_merges_sessions_at_exact_gap_boundary(spark, root):
    def process_batch(batch_id: int, *times: str) -> list:
        job.take_batch(sent(spark, ORDERS, orders_at(*times)), batch_id)
        return values(job.result().drop("customer_id"))

    job = OrderSessionsStream(spark, root)
    assert process_batch(0, "10:00", "10:10", "11:10", "11:20", "11:50:00.000001") == [
        (at("10:00"), at("10:10"), 2),
        (at("11:10"), at("11:20"), 2),
    ]
    assert process_batch(1, "10:40", "09:59", "10:00") == [
        (at("09:59"), at("11:20"), 6)
    ]


def test_session_extends_across_midnight_in_both_directions(spark, root):
    job = OrderSessionsStream(spark, root)
    batches = [
        {"early": at("00:10", on=2), "late": at("23:40")},
        {"early": at("23:40"), "late": at("00:10", on=2)},
        {"early": at("00:40", on=2), "late": at("00:40", on=2)},
    ]
    for batch_id, batch in enumerate(batches):
        orders = [
            {
                "orderid": f"{customer_id}{batch_id}",
                "customerid": customer_id,
                "orderdate": order_ts,
            }
            for customer_id, order_ts in batch.items()
        ]
        job.take_batch(sent(spark, ORDERS, orders), batch_id)
    expected_session = at("23:40"), at("00:40", on=2), 3
    assert values(job.result()) == [
        ("early", *expected_session),
        ("late", *expected_session),
    ]


def test_session_lookup_returns_only_sessions_near_order_date(spark):
    timestamps = [at("12:00") + timedelta(days=offset) for offset in range(300)]
    schema = (
        "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz"
    )
    sessions = table(spark, schema, [("c", ts, ts) for ts in timestamps])
    new_intervals = table(spark, schema, [("c", at("12:30", on=5), at("12:30", on=5))])
    assert values(
        find_nearby_sessions(sessions, new_intervals, SESSION_GAP), "session_start"
    ) == [timestamps[4]]


def test_stream_join_deduplicates_across_batches_and_retains_late_records(spark, root):
    job = OrderLineJoinStream(spark, root)
    micros_per_day = 86_400_000_000
    first_batch = [
        (True, 1, 5 * micros_per_day, "o"),
        (False, 1, 5 * micros_per_day, "o"),
    ]
    second_batch = [
        first_batch[1],
        (False, 2, 4 * micros_per_day, "o"),
        (False, 3, 4 * micros_per_day - 1, "o"),
    ]
    for batch_id, rows in enumerate((first_batch, second_batch)):
        batch_df = spark.createDataFrame(rows, ["is_order", "seq", "stamp", "order_id"])
        job.take_batch(conform_to_schema(batch_df, job.table.schema), batch_id)
    assert (values(job.result(), "line_seq"), values(job.late_records(), "seq")) == (
        [1, 2],
        [3],
    )
