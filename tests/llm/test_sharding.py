from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from martwright.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
)

KEYS = np.random.default_rng(0).integers(2**64, size=48_000, dtype=np.uint64)


def get_reference_shard(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 24, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        get_reference_shard(key, shards) for key in KEYS[:500].tolist()
    ]


def test_jump_hash_balances_shards_and_minimises_key_movement():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx(2000, rel=0.1)
    assert set(after[before != after]) == {24} and (
        before != after
    ).mean() == pytest.approx(1 / 25, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    docs = [
        *((doc_id, f"text {doc_id}") for doc_id in range(200)),
        *((7, f"hot {n}") for n in range(100)),
    ]
    docs += make_edge_case_documents()
    sharded_df = assign_shards(create_documents_df(spark, docs), 5)
    assignments = rows(sharded_df, "doc_id", "text", "shard", "slot")
    assert [row[:2] for row in assignments] == sort_rows(docs)
    assert len({(row[0], row[2]) for row in assignments}) == len(
        {doc_id for doc_id, _ in docs}
    )
    shard_sizes = Counter(row[2] for row in assignments)
    assert sort_rows(row[2:] for row in assignments) == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    assert_extra_columns_preserved(sharded_df, "shard", "slot")

    configure("spark.sql.shuffle.partitions", 3)
    assert (
        rows(
            assign_shards(create_documents_df(spark, docs[::-1]), 5),
            "doc_id",
            "text",
            "shard",
            "slot",
        )
        == assignments
    )


def test_resharding_moves_string_keys_only_to_new_shards(spark):
    urls_df = spark.range(3000).selectExpr("concat('page-', id) AS url")
    moves = rows(find_shard_moves(urls_df, 8, 12, key="url"), "shard", "grown_shard")
    assert len(moves) == pytest.approx(1000, rel=0.1) and all(
        old < 8 <= new for old, new in moves
    )


def test_write_shards_round_trips(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100).toDF("doc_id"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == rows(sharded_df)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert rows(assign_shards(create_documents_df(spark, []), 24)) == []
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
