"""Tests that streaming results match batch results despite out-of-order rows, duplicates and micro-batch replay."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.sql_twins import load_sql_equivalents
from martwright.streaming.addresses import maintain_addresses, read_addresses
from martwright.streaming.feeds import read_feed
from martwright.streaming.orders import (
    CURRENT_ORDERS,
    log_versions,
    read_version_log,
    upsert_orders,
)
from martwright.streaming.revenue import LIVE_REVENUE, maintain_revenue
from tests.comparing import assert_matches_sql, rows
from tests.worlds import SyntheticDataset, read_table, write_table

NUM_BATCHES = 3


@pytest.fixture
def landed(spark, awkward, tmp_path) -> Callable[[str], DataFrame]:
    def create_stream(name: str) -> DataFrame:
        versions = read_table(awkward, f"src_{name}")
        for batch in range(NUM_BATCHES):
            write_table(
                tmp_path / name / f"{batch}.parquet",
                f"src_{name}",
                versions[batch::NUM_BATCHES] + versions[:20],
            )
        return read_feed(spark, str(tmp_path / name), name, files_per_batch=1)

    return create_stream


@pytest.fixture
def drain_with_a_crash(monkeypatch) -> Callable[[Callable[[], StreamingQuery]], None]:
    """Fail a stream after its second micro-batch is written but before the checkpoint commit, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(
        writer: DataStreamWriter, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("planned crash")

        return original_foreach_batch(writer, process_and_fail)

    def run_with_restart(start_query: Callable[[], StreamingQuery]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned crash"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)
            start_query().awaitTermination()
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_with_restart


def test_current_orders_match_sql_after_restart(
    warehouse, awkward, landed, drain_with_a_crash
):
    orders_df = landed("orders")
    drain_with_a_crash(lambda: upsert_orders(orders_df, warehouse))
    assert_matches_sql(
        warehouse.read(CURRENT_ORDERS),
        awkward,
        load_sql_equivalents()["stream_upsert_orders"],
    )


def test_version_log_matches_sql_after_restart(
    spark, awkward, landed, drain_with_a_crash, tmp_path
):
    orders_df = landed("orders")
    output_path = str(tmp_path / "log")
    drain_with_a_crash(lambda: log_versions(orders_df, output_path))
    assert_matches_sql(
        read_version_log(spark, output_path).drop("month"),
        awkward,
        load_sql_equivalents()["stream_dedupe_versions"],
    )


def test_address_history_matches_sql_after_restart(
    warehouse, awkward, landed, drain_with_a_crash
):
    customers_df = landed("customers")
    drain_with_a_crash(lambda: maintain_addresses(customers_df, warehouse))
    assert_matches_sql(
        read_addresses(warehouse.latest()),
        awkward,
        load_sql_equivalents()["stream_customer_history"],
    )


def test_concurrent_streams_can_write_to_same_warehouse(warehouse, awkward, landed):
    orders_df = landed("orders")
    customers_df = landed("customers")
    for query in (
        upsert_orders(orders_df, warehouse),
        maintain_addresses(customers_df, warehouse),
    ):
        query.awaitTermination()
    assert_matches_sql(
        warehouse.read(CURRENT_ORDERS),
        awkward,
        load_sql_equivalents()["stream_upsert_orders"],
    )
    assert_matches_sql(
        read_addresses(warehouse.latest()),
        awkward,
        load_sql_equivalents()["stream_customer_history"],
    )


def test_revenue_excludes_month_when_its_only_order_is_canceled(
    spark, warehouse, tmp_path: Path
):
    def process_batch(batch_number: int, dataset: SyntheticDataset) -> list[tuple]:
        for name in ("orders", "order_items"):
            write_table(
                tmp_path / name / f"{batch_number}.parquet",
                f"src_{name}",
                dataset.tables[f"src_{name}"],
            )
        orders_df, items_df = (
            read_feed(spark, str(tmp_path / name), name)
            for name in ("orders", "order_items")
        )
        maintain_revenue(orders_df, items_df, warehouse).awaitTermination()
        return rows(warehouse.read(LIVE_REVENUE), "orders", "revenue")

    sale = SyntheticDataset()
    cancellation = SyntheticDataset()
    sale.sale("o1", "ana", "2018-03-05", "12.00")
    cancellation.version(
        "orders", "2018-03-06", "o1", order_status="canceled", purchased_at="2018-03-05"
    )
    assert process_batch(1, sale) == [(1, 12)]
    assert process_batch(2, cancellation) == []
