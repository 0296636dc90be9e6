"""Tests for reconstructing history from the static export."""

from __future__ import annotations

from datetime import timedelta

import pytest

from martwright.storefront.addresses import customer_state_as_of, snapshot_capture_rate
from martwright.storefront.backfill import BACKFILL_TABLE, backfill
from martwright.storefront.changes import changes_between, storefront_order_feed
from martwright.storefront.conform import STAGE_TIMES, typed_orders
from martwright.storefront.export import Export
from martwright.storefront.lifecycle import order_state_as_of, review_state_as_of
from martwright.storefront.records import HEADERS, csv_ingest
from tests.comparing import rows
from tests.worlds import SyntheticDataset, at


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write an export with a delivered order, a canceled order, and one whose carrier timestamp precedes approval."""
    dataset = SyntheticDataset()
    ordered_timestamps = [
        "2018-03-05 09:00:00",
        "2018-03-05 09:30:00",
        "2018-03-07 16:00:00",
        "2018-03-19 11:00:00",
    ]
    dataset.add("export_orders", "plain", "c1", "delivered", *ordered_timestamps)
    dataset.add(
        "export_orders",
        "dropped",
        "c2",
        "canceled",
        "2018-03-06 14:00:00",
        "2018-03-06 15:00:00",
    )
    out_of_order_timestamps = [
        "2018-05-10 08:00:00",
        "2018-05-10 12:00:00",
        "2018-05-10 10:00:00",
    ]
    dataset.add("export_orders", "hasty", "c3", "shipped", *out_of_order_timestamps)
    for customer_id, zip_code in (("c1", "4100"), ("c2", "77000"), ("c3", "04100")):
        dataset.add("export_customers", customer_id, "ana", zip_code, "vila", "SP")
    # Synthetic CSV records; the last two are a duplicate key and a truncated record.
    records = [
        ("order_items", "plain,1,kettle,old,,5.00,1.00"),
        ("order_items", "hasty,1,kettle,new,,5.00,1.00"),
        (
            "order_reviews",
            'r1,plain,4,,"fine, thanks",2018-03-20 00:00:00,2018-03-22 10:00:00',
        ),
        ("products", "kettle,,,,,,,,"),
        ("sellers", HEADERS["sellers"]),
        *(
            ("sellers", record)
            for record in (
                "old,123,a,SP",
                "new,,b,RJ",
                "idle,,c,MG",
                "old,999,z,SP",
                "cut,1",
            )
        ),
    ]
    for record_id, record in enumerate(records):
        dataset.add("export_records", record_id, *record)
    return dataset.write(tmp_path_factory.mktemp("export"))


def test_order_feed_emits_status_changes_in_sequence(spark, folder):
    feed = rows(
        storefront_order_feed(spark, folder).filter("order_id != 'plain'"),
        "updated_at",
        "order_status",
    )
    assert feed == [
        (at("2018-03-06 14:00"), "created"),
        (at("2018-03-06 15:00"), "canceled"),
        (at("2018-05-10 08:00"), "created"),
        (at("2018-05-10 12:00"), "shipped"),
    ]


def test_stage_timestamp_is_null_until_stage_is_reached(spark, folder):
    (order,) = (
        order_state_as_of(spark, folder, at("2018-05-10 11:00"))
        .filter("order_id = 'hasty'")
        .collect()
    )
    assert (order.order_status, order.approved_at, order.delivered_carrier_at) == (
        "created",
        None,
        None,
    )
    assert order_state_as_of(spark, folder, at("2018-03-05 08:59:59")).isEmpty()


@pytest.mark.parametrize(
    "day, shown", [("19", []), ("21", [(None, None)]), ("23", [(4, "fine, thanks")])]
)
def test_review_score_and_comment_are_null_until_answered(spark, folder, day, shown):
    assert (
        rows(
            review_state_as_of(spark, folder, at(f"2018-03-{day}")),
            "score",
            "comment_message",
        )
        == shown
    )


def test_returning_to_previous_address_creates_new_version(spark, folder):
    state_df = customer_state_as_of(spark, folder, at("2018-06-01"))
    assert rows(state_df, "zip_code_prefix", "address_updated_at") == [
        ("04100", at("2018-05-10 08:00"))
    ]


@pytest.mark.parametrize("days, rate", [(1, 1.0), (30, 0.5), (365, 0.0)])
def test_longer_snapshot_intervals_capture_fewer_address_changes(
    spark, folder, days, rate
):
    assert (
        snapshot_capture_rate(spark, folder, timedelta(days)).first().capture_rate
        == rate
    )


def test_changes_include_seller_at_first_sale_and_are_empty_without_activity(
    spark, folder
):
    assert rows(
        changes_between(spark, folder, at("2018-04-01"), at("2018-05-10 08:00"))
    ) == [
        ("customers", "ana"),
        ("order_items", "hasty|1"),
        ("orders", "hasty"),
        ("sellers", "new"),
    ]
    assert (
        rows(changes_between(spark, folder, at("2018-03-22 10:00"), at("2018-05-01")))
        == []
    )


def test_backfill_resumes_from_saved_tick_and_matches_export(spark, warehouse, folder):
    orders_df = typed_orders(Export(spark, folder))
    with warehouse.run() as run:
        backfill(run, orders_df, timedelta(days=2), max_ticks=2)
    assert warehouse.latest().state[BACKFILL_TABLE]["tick"] == 2
    intermediate_statuses = dict(
        rows(warehouse.read(BACKFILL_TABLE), "order_id", "order_status")
    )
    assert intermediate_statuses == {"dropped": "canceled", "plain": "shipped"}

    with warehouse.run() as run:
        backfill(run, orders_df)
    final_df = warehouse.read(BACKFILL_TABLE)
    assert rows(final_df, "order_id", "order_status", *STAGE_TIMES) == rows(
        orders_df, "order_id", "final_status", *STAGE_TIMES
    )
    assert rows(final_df, "first_tick", "last_tick", "writes") == [
        (1, 1, 1),
        (1, 8, 3),
        (34, 34, 1),
    ]


def test_ingest_keeps_first_record_per_key_and_quarantines_malformed_records(
    spark, warehouse, folder
):
    csv_ingest(spark, folder, warehouse.root)
    assert (
        dict(
            rows(warehouse.read("storefront_sellers"), "seller_id", "zip_code_prefix")
        )["old"]
        == "00123"
    )
    assert rows(warehouse.read("storefront_rejected")) == [(9, "sellers", "cut,1")]
