"""Feature extraction for the quality model: language-independent, document-level text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from martwright.llm.words import Words, mix64, ngram_hashes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\v\f\r",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]-",
    "beyond_ascii": bytes(range(128, 256)),
    "symbols": bytes(range(256)),
}
_BYTE_TO_CLASS = bytes(
    next(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)

SIGNALS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "words_without_letter",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "unfinished_lines",
    "log_word_length",
    "log_line_words",
    "log_words",
    "brevity",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of `SIGNALS` features per text. Ratios are square-root transformed to spread out small values."""
    words = Words(texts)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    text_sizes = np.diff(words.offsets)
    classes = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    flat_idx = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), text_sizes) + classes
    )
    class_counts = np.bincount(
        flat_idx, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, len(texts))

    def count_repeated_ngrams(width: int) -> np.ndarray:
        """Count, per text, the n-grams of `width` words that duplicate an earlier n-gram in the same text."""
        in_bounds = words.remaining() >= width
        keys = np.sort(
            words.owners[in_bounds] << 40
            | (mix64(ngram_hashes(hashes, width))[in_bounds] >> 24).view(np.int64)
        )
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts))

    letter_classes = [
        list(_BYTE_CLASSES).index(name)
        for name in ("lower_case", "upper_case", "beyond_ascii")
    ]
    ends_line = np.isin(words.data[words.ends], list(b"\r\n"))
    ends_sentence = np.isin(words.data[words.ends - 1], list(b".!?\"'"))
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(sum_per_text(ends_line), 1)
    ratios = [
        *(class_counts.T / text_sizes),
        sum_per_text(word_lengths <= 3) / n_words,
        sum_per_text(word_lengths >= 15) / n_words,
        sum_per_text(
            ~np.isin(classes[words.starts], letter_classes)
            & ~np.isin(classes[words.ends - 1], letter_classes)
        )
        / n_words,
        sum_per_text((hashes == np.roll(hashes, -1)) & (words.remaining() > 1))
        / n_words,
        count_repeated_ngrams(1) / n_words,
        count_repeated_ngrams(4) / n_words,
        sum_per_text(ends_line & ~ends_sentence) / n_lines,
    ]
    log_lengths = np.log1p(
        [sum_per_text(word_lengths) / n_words, words.counts / n_lines, words.counts]
    )
    return np.column_stack(
        [*np.sqrt(ratios), *log_lengths, 1 / np.sqrt(n_words)]
    ).astype(np.float32)
