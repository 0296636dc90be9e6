"""Document quality classifier trained on trusted documents and the unlabelled crawl, with no negative labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from martwright.llm.positive_unlabelled import Network, estimate_prior, fit_classifier
from martwright.llm.quality_signals import SIGNALS, compute_text_signals
from martwright.llm.tables import (
    bounded_sample,
    pack_row_struct,
    text_or_empty,
    unpack_row_struct,
)
from martwright.llm.words import to_list_array, apply_text_udf, map_texts


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. If `network` is None, every text scores `prior`, the fraction of good documents."""

    prior: float
    network: Network | None

    def scores(self, texts: pa.Array) -> pa.Array:
        if self.network is None:
            return pa.array(np.full(len(texts), self.prior))
        return pa.array(self.network.probability(compute_text_signals(texts)))


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    sample_size: int = 20_000,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with the documents whose `doc_id` is in `trusted_ids` as positives and all `docs` as unlabelled.

    Training runs on the driver, using the signals of a seeded sample of at most `sample_size` documents from each set.
    Null ids and trusted ids with no matching document are not sampled. If `prior` is not given, it is estimated in an
    extra pass over all of `docs`.
    With no positive examples, the model scores every text at the prior, which defaults to 0.5.
    """
    positives = _sample_signals(docs, trusted_ids, sample_size, seed)
    unlabelled = _sample_signals(docs, docs, sample_size, seed + 1)
    rng = np.random.default_rng(seed)
    prior = (
        estimate_prior(positives, unlabelled, rng, partial(_compute_histogram, docs))
        if prior is None
        else prior
    )
    return QualityModel(
        prior,
        fit_classifier(positives, unlabelled, prior, rng) if len(positives) else None,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that the row's full `text` belongs to the trusted class.

    Null text is scored as an empty string, and identical texts get identical scores. Other columns are preserved, but
    an existing `score` column is replaced.
    """
    return unpack_row_struct(
        pack_row_struct(docs, score=apply_text_udf(docs, model.scores, "double")),
        "score",
    )


def _compute_histogram(
    docs: DataFrame, bin_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Assign rows to `size` bins by their signals and count each bin. Only the counts are shuffled and collected."""
    binned = docs.select(
        apply_text_udf(
            docs, lambda texts: pa.array(bin_fn(compute_text_signals(texts))), "long"
        ).alias("bin")
    )
    counts = np.zeros(size, np.int64)
    for bin_idx, count in binned.groupBy("bin").count().collect():
        counts[bin_idx] = count
    return counts


def _sample_signals(
    docs: DataFrame, ids: DataFrame, size: int, seed: int
) -> np.ndarray:
    """Collect signals for up to `size` documents. Ids are sampled first and broadcast to avoid shuffling text."""
    sampled_ids = bounded_sample(
        ids.select("doc_id").dropna().distinct(), size, xxhash64(lit(seed), "doc_id")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )

    def compute_batch_signals(batch: pa.RecordBatch) -> tuple:
        return batch["draw"], to_list_array(
            compute_text_signals(batch["text"]).ravel(), [len(SIGNALS)] * len(batch)
        )

    hashed_texts = texts.select(
        xxhash64(lit(seed), "doc_id", "text").alias("draw"), "text"
    )
    sample = (
        map_texts(
            hashed_texts, compute_batch_signals, "draw long, signals array<float>"
        )
        .orderBy("draw")
        .limit(size)
    )
    return np.array([row.signals for row in sample.collect()], np.float32).reshape(
        -1, len(SIGNALS)
    )
