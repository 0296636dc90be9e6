"""Tests that loads with too many keys to broadcast return the same rows as small loads, without unnecessary shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from martwright.operators.sieve import BloomFilter, bloom_semi_join_filter
from martwright.operators.skew import semi_join_filter
from tests.comparing import rows, measure_shuffle_rows

pytestmark = pytest.mark.usefixtures("no_large_broadcasts")


def test_saturated_bloom_filter_has_no_false_negatives_and_semi_join_stays_exact(
    spark, monkeypatch
):
    monkeypatch.setattr("martwright.operators.sieve._ADDRESS_BITS", 2)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key", "id")
    keys_df = spark.range(0, 1500, 10).selectExpr("int(nullif(id, 0)) AS key")
    bloom_filter = BloomFilter(keys_df)
    expected = rows(df.transform(semi_join_filter(keys_df)))
    assert set(expected) < set(rows(bloom_filter.passed(df)))
    assert rows(bloom_filter.passed(df).union(bloom_filter.rejected(df))) == rows(df)
    assert rows(df.transform(bloom_semi_join_filter(keys_df))) == expected


@pytest.mark.parametrize("replaced, shuffled", [(0, 0), (3, 0), (40, 40)])
def test_read_after_large_upsert_shuffles_at_most_replaced_rows(
    spark, warehouse, replaced, shuffled
):
    with warehouse.run() as run:
        for version, keys_df in enumerate(
            [spark.range(500), spark.range(500 - replaced, 1000)]
        ):
            run.upsert(
                "t",
                keys_df.withColumn("version", lit(version)),
                ["id"],
                "version",
                lambda stored_df: stored_df,
            )
        run.commit()
    assert rows(warehouse.read("t")) == [
        (key, int(key >= 500 - replaced)) for key in range(1000)
    ]
    assert max(measure_shuffle_rows(warehouse.read("t")), default=0) <= 2 * shuffled
    assert warehouse.unused_folders() == []
