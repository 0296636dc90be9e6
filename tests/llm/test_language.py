from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from martwright.llm import chain
from martwright.llm.language import (
    fit_language_model,
    identify_language,
    keep_languages,
)
from tests.comparing import rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def brute_force_label_probabilities(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible label path for one sequence."""
    paths = list(product(range(len(scores)), repeat=scores.shape[1]))
    weights = np.exp(
        [
            scores[path, range(len(path))].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
    )
    return dict(zip(paths, weights / weights.sum()))


@pytest.fixture
def sequences() -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    emissions = [rng.normal(size=(3, length)) for length in (6, 1, 7, 2, 5, 7, 7, 3)]
    return (
        emissions,
        np.concatenate([np.arange(scores.shape[1]) == 0 for scores in emissions]),
        rng.normal(size=(3, 3)),
    )


def test_forward_backward_matches_brute_force(sequences):
    emissions, is_start, transitions = sequences
    expected = [
        sum(
            p * np.eye(3)[:, path]
            for path, p in brute_force_label_probabilities(scores, transitions).items()
        )
        for scores in emissions
    ]
    assert chain.marginals(
        np.hstack(emissions), is_start, transitions
    ) == pytest.approx(np.hstack(expected))


def test_gradients_match_finite_differences(sequences):
    emissions, is_start, transitions = sequences
    rng = np.random.default_rng(1)
    labels = [tuple(rng.integers(3, size=scores.shape[1])) for scores in emissions]
    score_deltas = [1e-6 * rng.normal(size=scores.shape) for scores in emissions]
    transition_delta = 1e-6 * rng.normal(size=(3, 3))

    def compute_loss(sign: int) -> float:
        perturbed = (
            brute_force_label_probabilities(
                scores + sign * delta, transitions + sign * transition_delta
            )
            for scores, delta in zip(emissions, score_deltas)
        )
        return -sum(
            np.log(probabilities[path])
            for probabilities, path in zip(perturbed, labels)
        )

    score_grad, transition_grad = chain.gradients(
        np.hstack(emissions), is_start, transitions, np.concatenate(labels)
    )
    loss_delta = (score_grad * np.hstack(score_deltas)).sum() + (
        transition_grad * transition_delta
    ).sum()
    assert (compute_loss(1) - compute_loss(-1)) / 2 == pytest.approx(
        loss_delta, rel=1e-4
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, text(generate_words(doc_id, 80, lang)), lang)
        for lang in SYLLABLES
        for doc_id in range(20)
    ]
    invalid_docs = [
        (None, None, "north"),
        (1, "123 ...", "digits"),
        *((*doc, None) for doc in make_edge_case_documents()),
    ]
    return fit_language_model(
        create_documents_df(spark, docs + invalid_docs, DOCUMENT_SCHEMA)
    )


def test_model_prefers_same_language_transitions(model):
    assert model.languages == ("east", "north", "south")
    assert (
        model.transitions.diagonal().min()
        > model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_code_switched_text_is_segmented_at_language_boundaries(spark, model):
    segments = [
        (text(generate_words("new", word_count, lang)), lang)
        for word_count, lang in ((20, "east"), (70, "south"), (10, "north"))
    ]
    content = " 😀 ".join(segment for segment, _ in segments).upper()
    prediction = identify_language(
        create_documents_df(spark, [(1, content)]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "south",
        pytest.approx(0.7, abs=0.02),
    )
    assert [
        (content[span.start : span.end].lower(), span.lang) for span in prediction.spans
    ] == segments


def test_identify_language_handles_edge_cases(spark, model):
    predictions_df = identify_language(
        create_documents_df(spark, [*make_edge_case_documents(), (1, "12 + 3 😀 — ́")]),
        model,
    )
    predictions = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (None, 1, 9001, 9002, 9003)
    ]
    assert (9004, "north", pytest.approx(1, abs=0.01)) in predictions and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert len(predictions) == len(make_edge_case_documents()) + 1
    assert_extra_columns_preserved(predictions_df, "lang_pred", "score", "spans")


def test_keep_languages_filters_by_majority_language(spark, model):
    mixed_text = text(*(generate_words("mixed", 30, lang) for lang in SYLLABLES))
    docs_df = create_documents_df(
        spark,
        [
            (1, text(generate_words("a", 30))),
            (2, text(generate_words("b", 30, "east"))),
            (3, mixed_text),
            (4, None),
        ],
    )
    assert rows(keep_languages(docs_df, model), "doc_id") == [(1,), (2,)]
    assert rows(keep_languages(docs_df, model, ["east"]), "doc_id") == [(2,)]
    assert_extra_columns_preserved(keep_languages(docs_df, model))


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([(1, "only one", "sole")], ("sole", 1))]
)
def test_model_predicts_when_trained_on_zero_or_one_language(spark, training, expected):
    model = fit_language_model(create_documents_df(spark, training, DOCUMENT_SCHEMA))
    assert rows(
        identify_language(create_documents_df(spark, [(1, "some words")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert rows(identify_language(create_documents_df(spark, []), model)) == []
