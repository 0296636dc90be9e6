"""Latent semantic analysis of passages using distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix `A` has one row per passage and is never materialized. Each pass over the texts multiplies a
tall-and-skinny matrix by `A'A` and sums the per-task products with a tree aggregation. The amount of data collected
to the driver is bounded by the vocabulary size and the rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.llm.words import Words, concat_ranges, text_slices
from martwright.operators.skew import get_shuffle_partitions

# Words are hashed to term IDs in [1, _NUM_TERMS). Term 0 and column 0 are reserved for padding short passages.
_NUM_TERMS = 1 << 18
_OVERSAMPLING = 8
_MIN_INFORMATIVE_PASSAGES = 1000
# Rows summed per block, sized to keep the partial sums in the CPU cache.
_CACHED_ROWS = 256
_PRODUCTS_PER_BATCH = 1 << 18
# Safety factor on the dot product's upper bound, large enough to cover floating-point error.
_ROUNDING_MARGIN = 1.001
# Fan-in of the tree aggregation over per-task arrays. At most half this many are collected to the driver.
_TOTALS_PER_TASK = 8


class Passages:
    """Sliding windows of `width` words, `stride` apart, covering each text. The last is aligned to the text's end."""

    def __init__(self, texts: pa.Array, width: int, stride: int):
        self.words = words = Words.folded(texts)
        self.hashes = words.hashes()
        last_start = np.maximum(words.counts - width, 0)
        num_windows = np.where(words.counts > 0, -(-last_start // stride) + 1, 0)
        self.owners = np.repeat(np.arange(len(texts)), num_windows)
        self.starts = np.minimum(
            concat_ranges(np.zeros_like(num_windows), num_windows) * stride,
            last_start[self.owners],
        )

        terms = np.append(
            (self.hashes % (_NUM_TERMS - 1) + 1).astype(np.int32),
            np.zeros(width, np.int32),
        )
        terms = np.lib.stride_tricks.sliding_window_view(terms, width)[
            words.firsts[self.owners] + self.starts
        ]
        terms[np.arange(width) >= words.counts[self.owners, None]] = 0
        # Deduplicate terms within each passage (binary TF) so that a repeated word cannot dominate it.
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
        self.terms = terms


@dataclass(frozen=True)
class LatentSpace:
    """LSA projection. Term `t` has weight `idf[t]` and column `columns[t]`; `basis` has an IDF-scaled row per column."""

    width: int
    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def images(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        embeddings = _row_sums(self.basis, self.columns.take(passages.terms))
        embeddings /= self.lengths(passages)[:, None]
        return embeddings

    def lengths(self, passages: Passages) -> np.ndarray:
        return _row_norms(self.idf.take(passages.terms))


class Collection:
    """Passage statistics for a `text` column: the passage count and each term's passage frequency, from term 1 on."""

    def __init__(self, texts: DataFrame, width: int):
        self.texts = texts.select("text")
        self.width = width
        counts = _aggregate_array(
            self.texts, partial(_count_terms, width), (_NUM_TERMS,), np.int64
        )
        self.size = int(counts[0])
        self.counts = counts[1:]

    def weighted(self) -> DataFrame:
        """Return the texts with a per-passage `weight` that sums to 1 over all passages."""
        return self.texts.withColumn("weight", lit(1 / max(self.size, 1)))


def fit_latent_space(
    corpus: Collection,
    queries: Collection,
    rank: int,
    max_query_terms: int = 28_000,
    max_corpus_terms: int = 2_000,
    power_iterations: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Compute the top `rank` right singular vectors over all passages of both collections.

    The queries get the same total weight as the corpus; otherwise no component would capture what distinguishes them.
    The vocabulary is the union of the top `max_query_terms` query terms and top `max_corpus_terms` corpus terms by
    frequency.
    """
    freqs = (corpus.counts + queries.counts + 0.5) / (corpus.size + queries.size + 1)
    # Cap query terms at their frequency in the queries, so a query copied throughout the corpus is not down-weighted.
    query_freqs = queries.counts / max(queries.size, _MIN_INFORMATIVE_PASSAGES)
    idf = np.append(
        0, -np.log(np.minimum(freqs, query_freqs, out=freqs, where=query_freqs > 0))
    ).astype(np.float32)
    top_terms = _most_frequent(queries.counts, max_query_terms), _most_frequent(
        corpus.counts, max_corpus_terms
    )
    vocabulary = np.union1d(*top_terms) + 1
    columns = np.zeros(_NUM_TERMS, np.min_scalar_type(len(vocabulary)))
    columns[vocabulary] = np.arange(len(vocabulary)) + 1

    def build_space(vectors: np.ndarray) -> LatentSpace:
        basis = np.pad(vectors * idf[vocabulary, None], ((1, 0), (0, 0)))
        return LatentSpace(
            corpus.width, idf, columns, np.ascontiguousarray(basis, np.float32)
        )

    def multiply_by_gram(vectors: np.ndarray) -> np.ndarray:
        space = build_space(vectors)
        texts = corpus.weighted().union(queries.weighted())
        product = _aggregate_array(
            texts, partial(_gram_product, space), space.basis.shape, np.float32
        )
        return product[1:].astype(np.float64) * idf[vocabulary, None]

    sketch = np.random.default_rng(seed).normal(
        size=(len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary)))
    )
    if not len(vocabulary):
        return replace(build_space(sketch), basis=np.zeros((1, 1), np.float32))
    for _ in range(power_iterations + 1):
        range_basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram(range_basis)
    return build_space(_top_eigenvectors(range_basis, sketch)[:, :rank])


def find_similar_pairs(
    embeddings: np.ndarray, queries: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (embedding indices, query indices, dot products) for pairs with a dot product >= `threshold`.

    A dot product is bounded by the product of the norms (Cauchy-Schwarz), so queries with too small a norm are pruned.
    """
    norms = _row_norms(embeddings)
    query_bounds = _row_norms(queries) * _ROUNDING_MARGIN
    embedding_order = np.argsort(-norms)
    query_order = np.argsort(-query_bounds)
    sorted_queries = queries[query_order]
    block_size = _PRODUCTS_PER_BATCH // (len(queries) + 1) + 64
    for start in range(0, len(embeddings), block_size):
        block = embedding_order[start : start + block_size]
        num_candidates = np.count_nonzero(norms[block[0]] * query_bounds >= threshold)
        if not num_candidates:
            break
        products = (embeddings[block] @ sorted_queries[:num_candidates].T).ravel()
        matches = np.flatnonzero(products >= threshold)
        yield block[matches // num_candidates], query_order[
            matches % num_candidates
        ], products[matches]


def _top_eigenvectors(range_basis: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the Nystrom eigenvectors of `A'A` by descending eigenvalue, given `sketch` = `A'A range_basis`."""
    eigvals, eigvecs = np.linalg.eigh(range_basis.T @ sketch)
    is_significant = eigvals > 1e-6 * eigvals.max()
    return np.linalg.svd(
        sketch @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])),
        full_matrices=False,
    ).U


def _most_frequent(counts: np.ndarray, limit: int) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[: min(limit, np.count_nonzero(counts))]


def _count_terms(width: int, rows: pa.RecordBatch, total: np.ndarray) -> None:
    """Accumulate each term's passage frequency into `total[1:]` and the passage count into `total[0]`."""
    terms = Passages(rows["text"], width, width).terms
    total[1:] += np.bincount(terms.ravel(), minlength=_NUM_TERMS)[1:]
    total[0] += len(terms)


def _gram_product(space: LatentSpace, rows: pa.RecordBatch, total: np.ndarray) -> None:
    """Add this batch's part of `A'A basis` to `total`, without the final IDF row scaling. Passages are L2-normalised."""
    passages = Passages(rows["text"], space.width, space.width)
    columns = space.columns.take(passages.terms)
    scales = rows["weight"].to_numpy()[passages.owners] / space.lengths(passages) ** 2
    embeddings = _row_sums(space.basis, columns)
    embeddings *= scales[:, None].astype(np.float32)

    nonzero_idx = np.flatnonzero(columns > 0)
    by_column = nonzero_idx[np.argsort(columns.take(nonzero_idx), kind="stable")]
    counts = np.bincount(columns.take(nonzero_idx), minlength=len(total))
    total[counts > 0] += _segment_sums(
        embeddings, by_column // space.width, counts[counts > 0]
    )


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _row_sums(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` selected by each row of `indices`. Index 0 is padding and is skipped."""
    is_valid = indices > 0
    return _short_segment_sums(
        matrix, indices.take(np.flatnonzero(is_valid)), is_valid.sum(axis=1)
    )


def _short_segment_sums(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of `matrix` selected by each short, consecutive segment of `indices`.

    Segments of similar length are batched together, longest first, to avoid padding.
    """
    sums = np.empty((len(lengths), matrix.shape[1]), matrix.dtype)
    sums[lengths == 0] = 0
    offsets = np.cumsum(lengths) - lengths
    by_length = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for start in range(0, len(by_length), _CACHED_ROWS):
        segments = by_length[start : start + _CACHED_ROWS]
        steps = np.arange(lengths[segments[0]])
        first_rows, *remaining_rows = indices.take(
            offsets[segments] + steps[:, None], mode="clip"
        )
        block = matrix.take(first_rows, axis=0)
        for rows, num_active in zip(
            remaining_rows, np.searchsorted(-lengths[segments], -steps[1:]).tolist()
        ):
            block[:num_active] += matrix.take(rows[:num_active], axis=0)
        sums[segments] = block
    return sums


def _segment_sums(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray, fan_in: int = 8
) -> np.ndarray:
    """Like `_short_segment_sums`, but for any positive lengths. Long segments use a tree reduction."""
    sums = np.empty((len(lengths), matrix.shape[1]), matrix.dtype)
    pending = np.arange(len(lengths))
    while len(pending):
        num_chunks = -(-lengths // fan_in)
        offsets = np.cumsum(num_chunks) - num_chunks
        chunk_sizes = np.full(num_chunks.sum(), fan_in)
        chunk_sizes[offsets + num_chunks - 1] = lengths - (num_chunks - 1) * fan_in
        matrix = _short_segment_sums(matrix, indices, chunk_sizes)
        sums[pending[num_chunks == 1]] = matrix[offsets[num_chunks == 1]]
        pending = pending[num_chunks > 1]
        lengths = num_chunks[num_chunks > 1]
        indices = concat_ranges(offsets[num_chunks > 1], lengths)
    return sums


def _aggregate_array(
    rows: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Tree-aggregate `rows` into one array. `accumulate` adds each batch slice to a partition's total in place."""

    def serialize(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                accumulate(batch[row_slice], total)
        return serialize(total)

    def merge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.frombuffer(blob.as_buffer(), dtype).reshape(shape)
            for batch in batches
            for blob in batch["total"]
        )
        return serialize(sum(arrays, np.zeros(shape, dtype)))

    totals, num_partitions = rows.mapInArrow(aggregate_partition, "total binary"), max(
        get_shuffle_partitions(rows), _TOTALS_PER_TASK**2 // 2
    )
    while num_partitions > _TOTALS_PER_TASK // 2:
        num_partitions = -(-num_partitions // _TOTALS_PER_TASK)
        totals = totals.repartition(num_partitions).mapInArrow(
            merge_totals, "total binary"
        )
    return sum(
        (np.frombuffer(row.total, dtype).reshape(shape) for row in totals.collect()),
        np.zeros(shape, dtype),
    )
