from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.words import SLICE_BYTES, Words, byte_to_char_offsets, text_slices
from tests.llm.corpora import split_words

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "é", "😀", "\x00", " ", "\n", "\v", " ", "abcdefgh", "abcdefgh" * 4]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_match_regex_split_and_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.joined(np.arange(len(words)), words.counts).to_pylist() == [
        " ".join(doc_words) for doc_words in expected
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_folding_normalises_case_strips_punctuation_and_preserves_offsets():
    text = "«Élan»—it’s 42%, ΟΔΌΣ!"
    words = Words.folded(pa.array([text]))
    assert words.joined(np.arange(len(words)), words.counts).to_pylist() == [
        "élan it s 42 οδόσ"
    ]
    spans = byte_to_char_offsets(words.data, np.stack([words.starts, words.ends])).T
    assert [text[start:end] for start, end in spans] == [
        "Élan",
        "it",
        "s",
        "42",
        "ΟΔΌΣ",
    ]


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * (SLICE_BYTES // 3), None, "y" * 3 * SLICE_BYTES, ""] * 3)
    slices = list(text_slices(texts))
    assert len(slices) > 3 and [
        row for row_slice in slices for row in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
    assert list(text_slices(texts[:0])) == []
