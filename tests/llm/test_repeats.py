from __future__ import annotations

import random

import pytest

from martwright.llm.repeats import locate_repeats, remove_repeats
from martwright.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    create_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_words,
    text,
    split_words,
)


def brute_force_repeats(docs: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, content in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        words, removed_positions = split_words(content), set()
        for start in range(len(words) - width + 1):
            if (ngram := " ".join(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, content] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return sort_rows(results[doc] for doc in docs)


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    passage = generate_words("passage", 60)
    base = generate_words("base", 300)
    docs = [
        (5, text(generate_words(5, 30), passage, generate_words(6, 30))),
        (3, text(passage[10:45])),
        (4, "\n\t".join(passage)),
        (6, text(passage[:19], ["apart"], passage[:20])),
        (7, text(passage).upper()),
        (8, text(["x" + passage[0]], passage[1:19], [passage[19] + "x"])),
        (10, text(["again"] * 70)),
        (11, text(generate_words(11, 7) * 12)),
        (None, text(passage)),
        (12, text(generate_words("long", 200_000)[-25:])),
        *(
            (
                20 + variant,
                text(replace_words(base, range(variant * 7, 300, 45), variant)),
            )
            for variant in range(8)
        ),
        *make_edge_case_documents(),
    ]
    assert rows(
        remove_repeats(create_documents_df(spark, docs))
    ) == brute_force_repeats(docs, 20)


@pytest.mark.parametrize("width, letters", [(1, "abcdefghijklmnop"), (6, "abc")])
def test_remove_repeats_handles_small_shards_frequent_seeds_and_hot_keys(
    spark, configure, width, letters
):
    configure(HOT_KEY_ROWS_SETTING, 5)
    rng = random.Random(width)
    docs = [
        (doc_id, text(rng.choices(letters, k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    docs += [(doc_id, text("abcabbacbcca")) for doc_id in range(60, 100)] + [
        (100, text("cabcabbacb"))
    ] * 40
    deduplicated_df = remove_repeats(
        create_documents_df(spark, docs), width, shard_bytes=20, busy_seed=30
    )
    assert rows(deduplicated_df) == brute_force_repeats(docs, width)


def test_locate_repeats_finds_all_occurrences_and_flags_earliest(spark):
    passage = generate_words("passage", 55)
    docs = [
        (2, text(passage, generate_words(2, 9), passage)),
        (1, text(generate_words(1, 4), passage)),
        (3, text(generate_words(3, 80))),
    ]
    repeats_df = locate_repeats(create_documents_df(spark, docs))
    expected = [(1, 4, 59, True), (2, 0, 55, False), (2, 64, 119, False)]
    assert rows(repeats_df, "doc_id", "start", "end", "is_first") == expected
    assert len(set(rows(repeats_df, "passage"))) == 1


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(create_documents_df(spark, []))) == []
