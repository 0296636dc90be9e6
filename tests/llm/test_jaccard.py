from __future__ import annotations

import random
import string
from itertools import combinations

import pytest

from martwright.llm.components import find_component_roots
from martwright.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_links,
)
from martwright.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparing import sort_rows, rows, measure_shuffle_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_words,
    text,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(content: str | None, width: int) -> frozenset[str]:
    words = split_words(content and content.translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def find_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        return bool(
            overlap := len(left & right)
        ) and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)

    return [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]


def brute_force_clusters(
    docs: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = [get_shingles(content, width) for _, content in docs]
    components = [{row} for row in range(len(docs))]
    for i, j in find_similar_pairs(shingle_sets, threshold_percent):
        for row in (merged := components[i] | components[j]):
            components[row] = merged
    min_doc_ids = [
        min({docs[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (docs[row][0], len(shingle_sets[row]), min_doc_ids[row], len(components[row]))
        for row in range(len(docs))
    )


def make_jaccard_edge_cases() -> list[tuple]:
    base = generate_words("base", 104)
    chain = generate_words("chain", 400)
    boilerplate = generate_words("boilerplate", 60)
    return [
        (1, text(base)),
        (2, text(base[:84])),
        (3, text(generate_words("edge", 104))),
        (4, text(generate_words("edge", 83))),
        (5, "\n".join(base).replace("k", "K")),
        (None, text(base)),
        (6, "Three Short Words"),
        (7, "three  short words"),
        (8, "three short"),
        (9, "ÉTÉ"),
        (10, "été"),
        *((40 - step, text(chain[step * 9 : step * 9 + 100])) for step in range(20)),
        *(
            (50 + variant, text(boilerplate, generate_words(variant, variant)))
            for variant in range(16)
        ),
        *(
            (
                100 + variant,
                text(
                    replace_words(generate_words("crowd", 200), [variant * 3], variant)
                ),
            )
            for variant in range(60)
        ),
        (
            9100,
            text(
                replace_words(generate_words("long", 200_000), range(0, 200_000, 100))
            ),
        ),
        *make_edge_case_documents(),
    ]


def test_components_match_brute_force_on_edge_cases(spark):
    docs = make_jaccard_edge_cases()
    expected = brute_force_clusters(docs)
    assert {(2, 80, 1, 4), (4, 79, 4, 1)} <= set(
        expected
    ), "a similarity of exactly 0.8 links, and 0.79 does not"
    assert (
        rows(
            near_duplicate_components(create_documents_df(spark, docs), group_members=8)
        )
        == expected
    )


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, text(rng.sample("abcdefghijklmnopqr", rng.randint(1, 8))))
        for doc_id in range(200)
    ]


def test_components_match_brute_force_with_small_groups_and_hot_keys(
    spark, configure, tangled
):
    configure(HOT_KEY_ROWS_SETTING, 5)
    components_df = near_duplicate_components(
        create_documents_df(spark, tangled), width=1, percent=60, group_members=2
    )
    assert rows(components_df) == brute_force_clusters(tangled, 1, 60)


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark, tangled):
    shingle_sets = [get_shingles(content, 1) for _, content in tangled]
    pairs_df, members_df = near_duplicate_links(
        create_documents_df(spark, tangled), width=1, percent=50, group_members=4
    )
    assert rows(members_df) == [
        (doc_id, shingle_sets.index(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert rows(pairs_df) == [
        pair
        for pair in find_similar_pairs(shingle_sets, 50)
        if all(shingle_sets.index(shingle_sets[i]) == i for i in pair)
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    base = generate_words("base", 100)
    docs = [
        (3, text(base)),
        (2, text(replace_words(base, [50]))),
        (4, text(base)),
        (None, text(base)),
        *make_edge_case_documents(),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, docs))
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {docs[1], *make_edge_case_documents()}
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_components(create_documents_df(spark, []))) == []


def test_long_shuffled_path_resolves_to_single_root(spark):
    nodes = random.Random(0).sample(range(64), 64)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)], "a long, b long"
    )
    assert rows(find_component_roots(edges_df)) == [
        *((node, 0) for node in range(1, 64)),
        (81, 80),
    ]


def test_drop_near_duplicates_does_not_shuffle_unique_documents(
    spark, no_large_broadcasts
):
    docs = [
        (doc_id, " ".join(f"w{doc_id % 200}-{position}" for position in range(30)))
        for doc_id in range(203)
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, docs))
    assert rows(deduplicated_df, "doc_id", "text") == docs[:200]
    assert max(measure_shuffle_rows(deduplicated_df), default=0) < 10
