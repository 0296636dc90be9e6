"""Secret scanning with a single combined deterministic finite automaton (DFA).

All rules are compiled into one transition table, and a single pass over the bytes finds where each rule's matches
start. That pass never backtracks, and its cost is independent of the number of rules. Each rule's own automaton then
runs only from those candidate positions, to find the end of the match and the secret within it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.automata import SEPARATOR, matcher, build_reverse_dfa
from martwright.llm.tables import pack_row_struct, unpack_row_struct
from martwright.llm.words import (
    to_list_array,
    byte_to_char_offsets,
    apply_text_udf,
    pack_texts,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a `secret` pattern between the prefix pattern `before` and the literal suffix `after`.

    A rule's matches are leftmost-longest and non-overlapping, and `before` is greedy. Secrets shorter than
    `least_bytes` are filtered out after matching, which needs far fewer DFA states than a counted repetition. The
    reported span covers only the secret unless `whole_match` is set.
    """

    kind: str
    secret: str
    least_bytes: int = 1
    before: str = ""
    after: str = ""
    whole_match: bool = False


# Credential assignments, access key ids and long hex strings, followed by the documented formats of other common keys.
RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        before="(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{12,}", 32),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule("bearer", r"[\w.~+/-]+=*", 24, before=r"Bearer +"),
    SecretRule("url_password", r"[^\s/@:]+", 4, before=r"://[^\s/@:]+:", after="@"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[\w-]+", 39),
)


class SecretScanner:
    """A compiled rule set, built once and small enough to be serialised with every task."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = tuple(rules)
        suffixes = [
            "".join(f"\\x{byte:02x}" for byte in rule.after.encode()) for rule in rules
        ]
        patterns = [
            f"(?:{rule.before})(?:{rule.secret}){suffix}"
            for rule, suffix in zip(rules, suffixes)
        ]
        self.finder = build_reverse_dfa(patterns)
        if self.finder.accepts[0].any():
            raise ValueError("a rule matches the empty text")
        self._parts = [
            tuple(map(matcher, (pattern, rule.before, rule.secret)))
            for pattern, rule in zip(patterns, rules)
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = pack_texts(texts, bytes([SEPARATOR]))
        states = self.finder.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self.finder.accepts.any(axis=1)[states])
        rule_mask = self.finder.accepts[states[candidate_starts]]
        content = data.tobytes()
        matches = sorted(
            (start, rule_id, end)
            for rule_id in range(len(self.rules))
            for start, end in self._secrets(
                rule_id, content, candidate_starts[rule_mask[:, rule_id]]
            )
        )
        starts, rule_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T
        row_idx = np.searchsorted(offsets, starts, side="right") - 1
        text_starts, starts, ends = byte_to_char_offsets(
            data, np.stack([offsets[row_idx], starts, ends])
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(rule_ids)
        spans = pa.StructArray.from_arrays(
            [kinds, starts - text_starts, ends - text_starts], ["kind", "start", "end"]
        )
        return to_list_array(spans, np.bincount(row_idx, minlength=len(texts)))

    def _secrets(
        self, rule_id: int, content: bytes, candidate_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        rule, (full_matcher, prefix_matcher, secret_matcher) = (
            self.rules[rule_id],
            self._parts[rule_id],
        )
        candidate_idx = 0
        while candidate_idx < len(candidate_starts):
            match_start = int(candidate_starts[candidate_idx])
            (match_end,) = deque(
                full_matcher.match_ends(content, match_start), maxlen=1
            )
            end = match_end - len(rule.after.encode())
            prefix_ends = reversed(
                list(prefix_matcher.match_ends(content, match_start))
            )
            start = next(
                offset
                for offset in prefix_ends
                if end in secret_matcher.match_ends(content, offset)
            )
            if end - start >= rule.least_bytes:
                yield (match_start, match_end) if rule.whole_match else (start, end)
            candidate_idx = np.searchsorted(candidate_starts, match_end)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` of each secret in the full `text`.

    Offsets are in code points. Spans are ordered by start and then by rule, and spans from different rules may overlap.
    Null or empty text yields an empty array. Rows are scanned independently. Other columns are preserved, but an
    existing `secrets` column is replaced.
    """
    spans = apply_text_udf(
        docs,
        SecretScanner(rules).scan,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return unpack_row_struct(pack_row_struct(docs, secrets=spans), "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`. Overlapping secrets share one mask, and null text stays null."""
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts.to_pylist(), scanner.scan(texts).to_pylist())
        return pa.array(
            [
                mask.join(_iter_text_outside_spans(text, spans)) if spans else text
                for text, spans in scanned
            ],
            pa.string(),
        )

    return docs.withColumn("text", apply_text_udf(docs, redact_batch, "string"))


def _iter_text_outside_spans(text: str, spans: list[dict]) -> Iterator[str]:
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            yield text[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    yield text[cursor:]
