from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from martwright.llm.exact import exact_duplicates
from martwright.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    text,
)


def brute_force_exact_duplicates(docs: list[tuple]) -> list[tuple]:
    ids_by_content = defaultdict(list)
    for doc_id, content in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        ids_by_content[re.sub(r"[\x20\x09-\x0D]+", " ", content or "")].append(doc_id)
    return sort_rows(
        (
            doc_id,
            ids[0],
            len(ids),
            position == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in ids_by_content.items()
        for position, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("id_bits", [64, 1])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, configure, id_bits
):
    configure(HOT_KEY_ROWS_SETTING, 5)
    sentences = [f"{text(generate_words(i, 9))}." for i in range(400)]
    docs = [
        (4, " ".join(sentences)),
        (2, "\r\n \t".join(sentences)),
        (None, "\v".join(sentences)),
        (3, " ".join(sentences) + " "),
        (5, " ".join(sentences[200:] + sentences[:200])),
        (6, " ".join(sentences)[:-2] + "?."),
        (7, " ".join(sentences)),
        (8, "." * 1000),
        (9, "." * 1001),
        *((100 + i, "a crowd") for i in range(40)),
        *((200 + i, f"alone {i}") for i in range(8)),
        *make_edge_case_documents(),
    ]
    assert rows(
        exact_duplicates(create_documents_df(spark, docs), id_bits)
    ) == brute_force_exact_duplicates(docs)


def test_empty_input_returns_no_rows(spark):
    assert rows(exact_duplicates(create_documents_df(spark, []))) == []
