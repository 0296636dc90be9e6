"""Test secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.automata import matcher, build_reverse_dfa
from martwright.llm.secrets import (
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
)

TEXT_FRAGMENTS = [
    *"token TOKEN Secret passwd password api_key apikey toKen ſecret = : ' \" AKIA EXAMPLE0 - . / @ é 😀 x".split(),
    *(
        " ",
        "  ",
        "\n",
        "0123456789abcdef",
        "deadbeef" * 4,
        "ghp_",
        "eyJ",
        ".eyJ",
        "://",
        "Bearer ",
        "xoxb-",
        "AIza",
    ),
    *(
        "sk_live_",
        "-----BEGIN FAKE PRIVATE KEY-----",
        "\nZmFrZQ==\n-----END FAKE PRIVATE KEY-----",
    ),
    *("://user:", "token="),
]


def find_secrets_by_backtracking(
    content: str | None, whole: tuple[str, ...] = ()
) -> list[tuple]:
    spans = []
    for rule_index, rule in enumerate(RULES):
        pattern = re.compile(
            f"(?:{rule.before})({rule.secret}){re.escape(rule.after)}", re.ASCII
        )
        matches = (
            match
            for match in pattern.finditer(content or "")
            if len(match[1].encode()) >= rule.least_bytes
        )
        group = 0 if rule.kind in whole else 1
        spans += [
            (match.start(group), rule_index, match.end(group)) for match in matches
        ]
    return [
        (RULES[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def scan():
    scan = SecretScanner(RULES).scan
    return lambda texts: [
        [tuple(span.values()) for span in spans]
        for spans in scan(pa.array(texts)).to_pylist()
    ]


def test_scanner_matches_regex_reference(scan):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60))) for _ in range(6000)
    ]
    texts += [
        "eyJ" + "a" * 20 + ".eyJ" + "b" * 20 + ".c",
        "secret" + " " * 3000 + "= " + "f" * 5000,
    ]
    texts += ["token=", "abcdefghij"]
    expected = [find_secrets_by_backtracking(content) for content in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert scan(texts) == expected


def test_short_value_is_ignored_but_consumes_matched_input(scan):
    assert scan(
        ["token=secret = abcdefghij", "é token: 'abcdefgh'", "token=abcdefg"]
    ) == [[], [("assign", 10, 18)], []]


def test_automata_are_minimal():
    assert len(matcher("(a|b)*abb").transitions) == 5
    assert (
        len(matcher("(aa|a)(a*|aaa)").transitions)
        == len(matcher("a+").transitions)
        == 3
    )


def test_vectorised_scan_matches_sequential_scan_when_lanes_never_converge():
    parity_dfa = build_reverse_dfa(["b(aa)*c"])
    data = np.frombuffer(b"c" + b"a" * 2001 + b"bc" + b"a" * 1500 + b"b", np.uint8)
    state, expected_states = 0, []
    for byte in data:
        expected_states.append(
            state := parity_dfa.transitions[state, parity_dfa.classes[byte]]
        )
    assert (
        parity_dfa.states(data).tolist() == expected_states
        and parity_dfa.accepts[expected_states].sum() == 1
    )


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", r"a+?", r"a(?=b)", r"a*"])
def test_scanner_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("bad", pattern)])


def test_finds_secrets_at_end_of_edge_case_documents(spark):
    docs = [
        (doc_id, content and f"{content} AKIA{'EXAMPLE0' * 2}")
        for doc_id, content in make_edge_case_documents()
    ]
    secrets_df = find_secrets(create_documents_df(spark, docs))
    assert rows(secrets_df, "doc_id", "secrets") == sort_rows(
        (doc_id, find_secrets_by_backtracking(content)) for doc_id, content in docs
    )
    assert_extra_columns_preserved(secrets_df, "secrets")
    assert rows(find_secrets(create_documents_df(spark, []))) == []


def test_overlapping_secrets_are_redacted_with_single_mask(spark):
    docs = [
        (1, f"é token='{'ab' * 20}' and db://me:made-up@host"),
        (2, None),
        (3, "clean"),
    ]
    expected = [
        (1, "é token='[SECRET]' and db://me:[SECRET]@host"),
        (2, None),
        (3, "clean"),
    ]
    assert (
        rows(redact_secrets(create_documents_df(spark, docs)), "doc_id", "text")
        == expected
    )
