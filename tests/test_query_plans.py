"""Tests for the Spark query plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from martwright.models.star import MARTS, open_star
from martwright.operators.ordered import row_number, scan
from martwright.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    lookup_join,
    salted_lookup_join,
)
from martwright.plans.build import publish
from martwright.plans.single_models import order_address_at_purchase
from martwright.reports.sales import revenue_by_month
from martwright.reports.sellers import late_rate_by_seller_state, seller_month_trend
from martwright.reports.trends import sales_trend_by_state
from martwright.session import job_scratch, new_scratch_path
from martwright.sources.feeds import Feeds, LoadWindow
from martwright.sources.warehouse import BROADCAST_KEYS
from martwright.storefront.conform import csv_conform_reviews
from tests.worlds import at


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_versions_are_partially_deduplicated_before_shuffle(spark, marketplace, plan):
    assert re.search(
        r"row_number\(\), 1, Partial", plan(Feeds(spark, marketplace).current("orders"))
    )


def test_load_window_filters_are_pushed_down(spark, marketplace, plan):
    extract_df = Feeds(spark, marketplace).extract(
        "orders", LoadWindow.after(at("2018-01-01"), at("2018-02-01"))
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan(extract_df))
    assert (
        "GreaterThan(updated_at" in pushed_filters
        and "LessThanOrEqual(committed_at" in pushed_filters
    )


def test_table_with_few_changes_is_read_without_shuffle(
    spark, warehouse, plan, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with warehouse.run() as run:
        for row_count in (1000, 10, 5):
            run.merge("t", spark.range(row_count), ["id"])
        assert "hashpartitioning" not in plan(run.read("t"))


def test_published_mart_is_read_without_shuffle_after_large_merge(
    spark, warehouse, plan, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with warehouse.run() as run:
        for mart in MARTS:
            run.merge(mart, spark.range(1), ["id"])
        run.merge("fct_orders", spark.range(BROADCAST_KEYS + 1), ["id"])
        assert "hashpartitioning" in plan(run.read("fct_orders"))
        publish(run)
    assert "Exchange" not in plan(open_star(spark, warehouse.root)["fct_orders"])


def test_report_prunes_unused_columns(spark, marketplace, plan):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan(revenue_by_month(spark, marketplace)))
    )
    required_columns = {
        "order_id",
        "order_item_id",
        "updated_at",
        "order_status",
        "purchased_at",
        "price",
        "freight_value",
    }
    assert set(re.findall(r"(\w+):", read_schemas)) == required_columns


def test_seller_report_without_scores_does_not_read_reviews(spark, marketplace, plan):
    assert "src_order_reviews" not in plan(
        late_rate_by_seller_state(spark, marketplace)
    )


def test_csv_record_is_parsed_only_once(spark, marketplace, plan):
    assert (
        plan(csv_conform_reviews(spark, marketplace)).count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize(
    "query", [order_address_at_purchase, seller_month_trend, sales_trend_by_state]
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, marketplace, plan, query
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan(query(spark, marketplace))
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = (
        spark.range(90_000).selectExpr("id % 20000 AS key").groupBy("key").count()
    )

    joined_df = (
        lookup_join(skewed_df, lookup_df, "key").groupBy("key").max("value", "count")
    )
    assert len(joined_df.collect()) == 13_334
    assert "skew=true" in plan(joined_df)


def test_salted_lookup_join_splits_hot_key_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure(HOT_KEY_ROWS_SETTING, 1000)
    skewed_df = spark.range(80_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    joined_df = salted_lookup_join(
        skewed_df, spark.range(40_000).toDF("key"), "key", "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    # Without salting, one partition would get 33,000 rows. Salts are hash-partitioned, so sizes are not exactly equal.
    assert max(partition_sizes) < 15_000 and sum(partition_sizes) == 80_000


def test_scan_writes_only_hot_key_rows_to_scratch_space(spark):
    with job_scratch(spark):
        scan(
            spark.range(300).selectExpr("id % 3 AS key", "id"),
            "key",
            ["id"],
            {"place": row_number()},
            HotKeys({0}),
        )
        scratch_df = spark.read.parquet(
            new_scratch_path(spark, "any").rpartition("/")[0], recursiveFileLookup=True
        )
        assert {row.key for row in scratch_df.collect()} == {0}
