"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from martwright.llm.tables import arrow_schema, limit_arrow_batch_size

# Intermediate arrays are tens of times larger than their input, so limit how much text a task processes at once.
SLICE_BYTES = 1 << 20

_NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
_LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_ODD = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each up to about `SLICE_BYTES` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    num_slices = max(round(sizes.sum() / SLICE_BYTES), 1)
    split_points = (
        np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) * num_slices // max(sizes.sum(), 1))
        )
        + 1
    )
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(texts)])
        if len(texts)
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `text` column of `docs` as an Arrow UDF, one slice at a time, including nulls."""
    limit_arrow_batch_size(docs.sparkSession)

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in text_slices(texts)]
        )

    return arrow_udf(process_slices, return_type)(col("text").cast("string"))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable], output_schema: str
) -> DataFrame:
    """Map `func` over row slices sized by their `text`. It returns equal-length columns with any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(output_schema)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                yield pa.record_batch(list(func(batch[text_slice])), schema=schema)

    return df.mapInArrow(process_slices, output_schema)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams that extend past the end are zero-padded."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, ngram_size):
        combined *= _ODD
        combined += padded[shift : shift + len(hashes)]
    return mix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def pack_texts(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by `terminator`, and their offsets. Nulls count as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    separator = pa.scalar(terminator, pa.large_binary())
    _, offsets, data = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(b""), empty, separator
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def byte_to_char_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 `data` to code point offsets."""
    return offsets - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), offsets)


class Words:
    """A tokenised batch of texts, with words indexed across the batch. Splits on ASCII whitespace by default.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text `t` has `counts[t]` words, starting at
    word index `firsts[t]`, and its bytes begin at `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_WHITESPACE):
        self.data, self.offsets = pack_texts(texts, b"\n")
        self._inside = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool = True) -> Words:
        """Tokenise into lower-case runs of letters and, optionally, digits. Code point offsets are preserved."""
        separator_pattern = (
            r"[^\x00-\x7F\p{L}\p{M}\p{N}]" if digits else r"[^\x00-\x7F\p{L}\p{M}]"
        )
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), separator_pattern, " "
        )
        return cls(normalised, _LETTERS_AND_DIGITS if digits else _LETTERS)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts + self.counts, self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorised across words in eight-byte chunks."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        hashes = mix64(
            lengths.view(np.uint64) * _ODD
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def joined(self, word_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Join the words at `word_indices` with spaces; output text `i` takes the next `word_counts[i]` words."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(self.data[self._inside])
        )
        return pc.binary_join(to_list_array(words.take(word_indices), word_counts), " ")
