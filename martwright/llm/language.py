"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its affixes, byte n-grams and lexicon membership. Learned transitions smooth the labels of
adjacent words, and forward-backward computes each word's language marginals given the whole text, so code-switched
text is segmented into spans. Words are lower-cased runs of letters.

Corpora only have document-level labels, so training simulates code-switching by concatenating phrases from different
documents.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from martwright.llm import chain
from martwright.llm.tables import (
    pack_row_struct,
    text_or_empty,
    unpack_row_struct,
    uniform,
)
from martwright.llm.words import (
    Words,
    to_list_array,
    byte_to_char_offsets,
    apply_text_udf,
    mix64,
    concat_ranges,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_NUM_HASHED_FEATURES = 1 << 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT = 3
# Matches up to eight words and at most 400 characters.
_PHRASE_PATTERN = r"(?:[\p{L}\p{M}]{1,40}+[^\p{L}\p{M}]{0,10}+){1,8}"
_PHRASES_PER_DOCUMENT = 5
_PHRASES_PER_STEP = 384
_PHRASES_PER_SEQUENCE = 8
_SWITCH_RATE = 0.25
_LEARNING_RATE = 0.3

_RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. `lexicons` holds sorted word hashes per language; `weights` has shape (languages, features)."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame, phrases_per_language: int = 6000, steps: int = 80, seed: int = 0
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Training runs on the driver, on a seeded sample of at most `phrases_per_language` phrases per language. Phrases
    have up to 400 characters and can come from anywhere in a text. If no row qualifies, the model has no languages.
    """
    phrases = _sample_phrases(docs, phrases_per_language, seed)
    languages = tuple(sorted({lang for lang, _ in phrases}))
    texts = pa.array([phrase for _, phrase in phrases], pa.string())
    labels = np.array([languages.index(lang) for lang, _ in phrases], np.int64)
    model = LanguageModel(
        languages,
        tuple(
            _build_lexicon(texts.filter(labels == label))
            for label in range(len(languages))
        ),
        np.zeros((len(languages), _NUM_HASHED_FEATURES + len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if len(languages) > 1:
        _train(model, texts, labels, steps, np.random.default_rng(seed))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the dominant language), `score` (its expected fraction of the words) and language `spans`.

    Span offsets are in code points, end-exclusive. Null texts and texts without letters get `und`, score 0 and no
    spans, as do all texts if the model has no languages. Ties are broken by language name. Each prediction uses the
    row's full `text` and nothing else. Existing columns with these three names are replaced; others are preserved.
    """
    prediction = apply_text_udf(docs, partial(_identify, model), _RESULT_SCHEMA)
    return unpack_row_struct(
        pack_row_struct(docs, found=prediction).select("row", "found.*"),
        "lang_pred",
        "score",
        "spans",
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted as one of `languages` (default: all in the model) with a score >= `min_score`."""
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def matches_language(texts: pa.Array) -> pa.Array:
        language, score, _ = _identify(model, texts).flatten()
        return pc.and_(
            pc.is_in(language, allowed_languages), pc.greater_equal(score, min_score)
        )

    return docs.filter(apply_text_udf(docs, matches_language, "boolean"))


def _sample_phrases(
    docs: DataFrame, phrases_per_language: int, seed: int
) -> list[tuple[str, str]]:
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return []
    sample_size = max(phrases_per_language // _PHRASES_PER_DOCUMENT, 100)
    fractions = create_map(
        *(
            lit(value)
            for lang, count in lang_counts
            for value in (lang, sample_size / count)
        )
    )
    sampled = labelled.filter(
        uniform(xxhash64(lit(seed), "text")) <= fractions[col("lang")]
    )
    phrases = sampled.select(
        "lang",
        explode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)).alias("phrase"),
    )
    row_num = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64(lit(seed), "phrase"))
    )
    selected = (
        phrases.distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= phrases_per_language)
    )
    return sorted(map(tuple, selected.drop("place").collect()))


def _build_lexicon(texts: pa.Array) -> np.ndarray:
    hashes, counts = np.unique(
        Words.folded(texts, digits=False).hashes(), return_counts=True
    )
    return hashes[counts >= _LEXICON_MIN_COUNT]


class _Features:
    """Sparse features per distinct word, in coordinate format: distinct word `holders[i]` has feature `features[i]`."""

    def __init__(self, words: Words, lexicons: tuple[np.ndarray, ...]):
        vocab, self.kinds = np.unique(words.hashes(), return_inverse=True)
        token_idx = np.empty(len(vocab), np.int64)
        token_idx[self.kinds] = np.arange(len(words))
        lengths = (words.ends - words.starts)[token_idx]
        word_bytes = np.append(
            words.data[concat_ranges(words.starts[token_idx], lengths)],
            np.zeros(_LONGEST_AFFIX, np.uint8),
        )
        byte_to_word = np.repeat(np.arange(len(vocab)), lengths)
        offsets = np.cumsum(lengths) - lengths
        remaining = (offsets + lengths)[byte_to_word] - np.arange(len(byte_to_word))

        word_ids, feature_ids = [], []
        ngrams = np.zeros(len(byte_to_word), np.uint64)
        for n in range(1, _LONGEST_AFFIX + 1):
            ngrams = ngrams << 8 | word_bytes[n - 1 : n - 1 + len(byte_to_word)]
            prefix_starts = offsets[lengths >= n]
            suffix_starts = np.flatnonzero(remaining == n)
            ngram_starts = (
                [np.flatnonzero(remaining >= n)] if n <= _LONGEST_GRAM else []
            )
            for feature_type, positions in enumerate(
                [prefix_starts, suffix_starts, *ngram_starts]
            ):
                word_ids.append(byte_to_word[positions])
                feature_ids.append(
                    mix64(ngrams[positions] << 2 | feature_type).view(np.int64)
                    & _NUM_HASHED_FEATURES - 1
                )
        for lang_id, lexicon in enumerate(lexicons):
            word_ids.append(np.flatnonzero(np.isin(vocab, lexicon, assume_unique=True)))
            feature_ids.append(
                np.full(len(word_ids[-1]), _NUM_HASHED_FEATURES + lang_id)
            )
        self.holders = np.concatenate(word_ids)
        self.features = np.concatenate(feature_ids)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.holders, row[self.features])[self.kinds]
                for row in weights
            ]
        )

    def weight_gradient(self, score_grad: np.ndarray, num_features: int) -> np.ndarray:
        vocab_grad = (np.bincount(self.kinds, row) for row in score_grad)
        return np.array(
            [
                np.bincount(self.features, row[self.holders], num_features)
                for row in vocab_grad
            ]
        )


def _train(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Run AdaGrad on new synthetic sequences each step, sampling languages uniformly. `labels` must be sorted."""
    counts = np.bincount(labels)
    parameters = (model.weights, model.transitions)
    squared_grad_sums = [np.ones(param.shape) for param in parameters]
    for _ in range(steps):
        segment_ids = np.cumsum(rng.random(_PHRASES_PER_STEP) < _SWITCH_RATE)
        phrase_labels = rng.integers(len(counts), size=segment_ids[-1] + 1)[segment_ids]
        phrase_idx = (np.cumsum(counts) - counts)[phrase_labels] + rng.integers(
            counts[phrase_labels]
        )
        words = Words.folded(texts.take(phrase_idx), digits=False)
        is_start = np.diff(words.owners // _PHRASES_PER_SEQUENCE, prepend=-1) > 0
        features = _Features(words, model.lexicons)
        scores = features.scores(model.weights)
        score_grad, transition_grad = chain.gradients(
            scores, is_start, model.transitions, phrase_labels[words.owners]
        )
        grads = (
            features.weight_gradient(score_grad, model.weights.shape[1]),
            transition_grad,
        )
        for param, grad, squared_grad_sum in zip(parameters, grads, squared_grad_sums):
            squared_grad_sum += grad**2
            param -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)


def _identify(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\p{L}"), bool(model.languages)
    )
    words = Words.folded(pc.if_else(is_classifiable, texts, ""), digits=False)
    label_names = pa.array([*model.languages, UNDETERMINED])
    is_start = np.diff(words.owners, prepend=-1) > 0
    marginals = np.zeros((1, 0))
    if len(words):
        marginals = chain.marginals(
            _Features(words, model.lexicons).scores(model.weights),
            is_start,
            model.transitions,
        )

    scores = np.array(
        [np.bincount(words.owners, row, len(texts)) for row in marginals]
    ) / np.maximum(words.counts, 1)
    predictions = np.where(
        words.counts > 0, scores.argmax(axis=0), len(model.languages)
    )
    spans = _spans(words, marginals.argmax(axis=0), is_start, label_names)
    columns = [
        label_names.take(predictions),
        pa.array(scores.max(axis=0).clip(0, 1)),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def _spans(
    words: Words, labels: np.ndarray, is_start: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    first_words = np.flatnonzero(is_start | (np.diff(labels, prepend=-1) != 0))
    last_words = first_words + np.diff(first_words, append=len(words)) - 1
    text_ids = words.owners[first_words]
    byte_offsets = np.stack(
        [words.offsets[text_ids], words.starts[first_words], words.ends[last_words]]
    )
    text_starts, starts, ends = byte_to_char_offsets(words.data, byte_offsets)
    columns = [
        starts - text_starts,
        ends - text_starts,
        label_names.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return to_list_array(spans, np.bincount(text_ids, minlength=len(words.counts)))
