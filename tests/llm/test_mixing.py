from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from martwright.llm.mixing import (
    assign_round_robin_weights,
    allocate_budget,
    mix_sources,
    solve_bounded_knapsack,
    plan_mix,
)
from tests.comparing import rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    text,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected_counts = solve_bounded_knapsack(
        lengths, counts, budget, np.random.default_rng(0)
    )
    reachable_sums = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_source_allocation_meets_budget_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = allocate_budget(lengths, counts, budget, np.random.default_rng(0))
    assert (
        lengths @ selected_counts == budget
        and selected_counts / counts == pytest.approx(1 / 3, abs=0.001)
    )


def make_documents_with_sources() -> list[tuple]:
    rng = random.Random(0)
    sources = ["big"] * 400 + ["Small"] * 30 + ["middle"] * 100 + [None] * 100
    docs = [
        (doc_id, text(generate_words(doc_id, rng.randint(1, 60))), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*docs, *[(1000, "the same row", "big")] * 300, (1001, None, "wordless")]


def test_plan_mix_caps_redistributes_and_meets_targets(spark, configure):
    docs = make_documents_with_sources()
    docs_df = create_documents_df(spark, docs, DOCUMENT_SCHEMA)
    weights_df = assign_round_robin_weights(docs_df, (5, 2, 1))
    assert rows(weights_df) == [
        (None, 2),
        ("Small", 5),
        ("big", 2),
        ("middle", 1),
        ("wordless", 5),
    ]
    plan_df = plan_mix(docs_df, weights_df, volume=1.5)
    plan_rows = rows(
        plan_df, "source", "doc_id", "size", "source_size", "target", "copies"
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, content, source in docs:
        source_sizes[source] += len(split_words(content))
    targets = {
        source: 2 * size for source, size in source_sizes.items() if source != "big"
    }
    targets["big"] = 1.5 * source_sizes.total() - sum(targets.values())
    for source, _, size, source_size, target, copies in plan_rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        ) and 0 <= copies <= 2
        sampled_sizes[source] += size * copies
    assert len(plan_rows) == len(docs) and sampled_sizes == pytest.approx(
        targets, abs=0.5
    )
    assert_extra_columns_preserved(plan_df, "size", "source_size", "target", "copies")

    configure("spark.sql.shuffle.partitions", 3)
    for seed in (0, 1):
        rerun_df = plan_mix(
            create_documents_df(spark, docs[::-1], DOCUMENT_SCHEMA),
            weights_df,
            volume=1.5,
            seed=seed,
        )
        assert (
            rows(
                rerun_df, "source", "doc_id", "size", "source_size", "target", "copies"
            )
            == plan_rows
        ) == (seed == 0)


def test_mix_sources_allocates_precomputed_token_counts_by_weight(spark):
    docs = [(doc_id, "any", "abc"[doc_id % 3], 1 + doc_id % 7) for doc_id in range(420)]
    docs_df = create_documents_df(
        spark, [*docs, (999, "any", "a", None)], f"{DOCUMENT_SCHEMA}, tokens int"
    )
    mixed_df = mix_sources(
        docs_df, {"a": 3, "b": 1, "absent": 9}, volume=0.5, size=col("tokens")
    )
    assert rows(mixed_df.groupBy("source").sum("tokens")) == [("a", 630), ("b", 210)]
    assert mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)


def test_edge_case_documents_are_sampled_intact_or_dropped(spark):
    docs = [(*doc, None) for doc in make_edge_case_documents()]
    mixed_df = mix_sources(
        create_documents_df(spark, docs, DOCUMENT_SCHEMA), {None: 1}, volume=5
    )
    assert Counter(rows(mixed_df, "doc_id", "text", "source")) == Counter(
        2 * [doc for doc in docs if split_words(doc[1])]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [], DOCUMENT_SCHEMA)
    assert (
        rows(plan_mix(empty_df, assign_round_robin_weights(empty_df, (5, 2, 1)))) == []
    )
