from __future__ import annotations

import numpy as np
import pytest

from martwright.llm.positive_unlabelled import (
    estimate_prior,
    fit_classifier,
    risk_slopes,
)
from martwright.llm.quality import fit_quality_model, score_quality
from tests.comparing import rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    text,
)


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positives = rng.normal(size=(3000, 4))
    unlabelled = rng.normal(size=(6000, 4)) + 2.5 * ~is_positive[:, None]
    estimated_prior = estimate_prior(positives, unlabelled[:4000], rng)
    probabilities = fit_classifier(
        positives, unlabelled[:4000], estimated_prior, rng
    ).probability(unlabelled[4000:])
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert ((probabilities > 0.5) == is_positive[4000:]).mean() > 0.97


def test_negative_risk_reverses_gradient_direction():
    confident_probs = np.full(4, 0.999)
    uncertain_probs = np.full(4, 0.5)
    assert [
        np.sign(gradient[0])
        for gradient in risk_slopes(0.5, uncertain_probs, uncertain_probs)
    ] == [-1, 1]
    assert [
        np.sign(gradient[0])
        for gradient in risk_slopes(0.5, confident_probs, uncertain_probs)
    ] == [1, -1]


def make_crawl_documents(doc_ids: range) -> list[tuple]:
    # Corrupt documents whose ID is a multiple of 4 to simulate low-quality text.
    corruptions = (
        " | ".join,
        lambda words: text(words[:3] * 30),
        lambda words: "!! ".join(words).upper(),
    )
    return [
        (
            n,
            (
                corruptions[n % 3](generate_words(n, 60))
                if n % 4 == 0
                else f"{text(generate_words(n, 30 + n % 50))}."
            ),
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = spark.createDataFrame(
        [*((n,) for n in range(1, 1200, 2)), (1,), (None,), (77_777,)], "doc_id long"
    )
    return fit_quality_model(
        create_documents_df(
            spark, make_crawl_documents(range(1200)) + make_edge_case_documents()
        ),
        trusted_df,
        sample_size=500,
    )


def test_unseen_corrupted_documents_score_low(spark, model):
    scores = rows(
        score_quality(
            create_documents_df(spark, make_crawl_documents(range(2000, 2200))), model
        ),
        "doc_id",
        "score",
    )
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert (
        np.mean([(score >= 0.3) == (doc_id % 4 != 0) for doc_id, score in scores])
        > 0.97
    )


def test_prior_accounts_for_unsampled_documents(spark):
    # Rows with a null ID are never sampled. All of these are corrupted, so 900 of the 2,400 rows are clean.
    unsampled_docs = [
        (None, content) for _, content in make_crawl_documents(range(2000, 6800, 4))
    ]
    trusted_df = spark.createDataFrame([(n,) for n in range(1, 1200, 2)], "doc_id long")
    model = fit_quality_model(
        create_documents_df(spark, make_crawl_documents(range(1200)) + unsampled_docs),
        trusted_df,
        sample_size=500,
    )
    assert model.prior == pytest.approx(0.375, abs=0.04)


def test_score_quality_handles_edge_cases(spark, model):
    scored_df = score_quality(
        create_documents_df(spark, make_edge_case_documents()), model
    )
    scores = rows(scored_df, "doc_id", "score")
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])
    assert_extra_columns_preserved(scored_df, "score")


def test_score_defaults_to_one_half_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_quality_model(empty_df, empty_df)
    assert rows(
        score_quality(create_documents_df(spark, [(1, "any")]), model), "score"
    ) == [(0.5,)]
    assert rows(score_quality(empty_df, model)) == []
