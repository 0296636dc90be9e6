from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.decontamination import (
    LeakCriteria,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from martwright.llm.latent import (
    Collection,
    LatentSpace,
    Passages,
    find_similar_pairs,
    fit_latent_space,
)
from martwright.llm.overlaps import CandidateFilter, Section, lcs_length
from martwright.llm.words import Words
from tests.comparing import rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_words,
    text,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(0, 4), max_size=80)


@settings(deadline=None, database=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        previous_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                previous_row[j] + 1
                if left_word == right_word
                else max(row[-1], previous_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_distributed_svd_matches_top_subspace_of_dense_svd(spark):
    rng = random.Random(0)
    topics = [[f"topic{topic}word{word}" for word in range(12)] for topic in range(4)]
    texts = [
        text(rng.sample(topics[i % 4], 8), generate_words(i, 2)) for i in range(300)
    ]
    passages = Collection(create_documents_df(spark, enumerate(texts)), width=10)
    space = fit_latent_space(passages, passages, rank=4, power_iterations=2)

    terms = Passages(pa.array(texts), 10, 10).terms
    matrix = np.zeros((len(terms), len(space.basis)))
    idf = np.ones(len(space.basis))
    matrix[np.arange(len(terms))[:, None], space.columns[terms]] = space.idf[terms]
    idf[space.columns[terms[terms > 0]]] = space.idf[terms[terms > 0]]
    top_components = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), full_matrices=False
    ).Vh[:4]
    assert np.linalg.svd(
        top_components @ (space.basis / idf[:, None])
    ).S == pytest.approx(1, abs=0.01)


def test_embeddings_match_dense_projection_with_out_of_vocabulary_words():
    texts = [text(generate_words(i, i % 40)) for i in range(900)]
    passages = Passages(pa.array(texts), 24, 12)
    rng = np.random.default_rng(0)
    idf = rng.uniform(1, 9, 1 << 18)
    columns = np.maximum(rng.integers(-50, 50, 1 << 18), 0)
    basis = np.pad(rng.normal(size=(49, 5)), ((1, 0), (0, 0)))
    expected = basis[columns[passages.terms]].sum(axis=1) / np.linalg.norm(
        idf[passages.terms], axis=1, keepdims=True
    )
    assert not expected.any(axis=1).all()
    assert LatentSpace(24, idf, columns, basis).images(passages) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("least", [-5, 0, 40, 400, 10_000])
def test_similar_pairs_match_full_matrix_product(least):
    rng = np.random.default_rng(0)
    embeddings, directions = (
        (rng.integers(-2, 3, (count, 3)) * rng.integers(0, 8, (count, 1))).astype(
            np.float32
        )
        for count in (1500, 700)
    )
    left_indices, right_indices, scores = map(
        np.concatenate,
        zip(([], [], []), *find_similar_pairs(embeddings, directions, least)),
    )
    order = np.lexsort((right_indices, left_indices))
    all_scores = embeddings @ directions.T
    assert np.array_equal(
        [left_indices[order], right_indices[order]], np.nonzero(all_scores >= least)
    )
    assert np.array_equal(scores[order], all_scores[all_scores >= least])


def tokenize_and_hash(content: str) -> tuple[Words, np.ndarray]:
    words = Words(pa.array([content]))
    return words, words.hashes()


def test_repeating_a_few_section_words_yields_no_candidate_span():
    _, question = tokenize_and_hash("a b c d e f g h i j")
    candidate_filter = CandidateFilter(
        [Section(question, question[-3:], span=30, needed=7, needed_with_answer=5)]
    )
    repeated_pairs = [
        text([pair] * 10, ["other"] * 70)
        for pair in ("a b", "c d", "e f", "g h", "i j")
    ]
    assert (
        list(candidate_filter.stretches(*tokenize_and_hash(text(repeated_pairs)))) == []
    )
    assert (
        len(
            list(
                candidate_filter.stretches(
                    *tokenize_and_hash(text(repeated_pairs, ["a b h i j"]))
                )
            )
        )
        == 1
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("abcdefg", min_size=1, max_size=9),
    st.text("abh", min_size=1, max_size=3),
    st.text("abcdefghxy"),
)
def test_candidate_filter_retains_best_match(question, answer, content):
    (_, question_hashes), (_, answer_hashes), (doc_words, doc_hashes) = (
        tokenize_and_hash(text(part)) for part in (question, answer, content)
    )
    section = Section(
        question_hashes,
        answer_hashes,
        len(question_hashes) + 5,
        -(-7 * len(question_hashes) // 10),
        -(-len(question_hashes) // 2),
    )
    matches = (
        section.best_match(candidate)
        for _, _, candidate in CandidateFilter([section]).stretches(
            doc_words, doc_hashes
        )
    )
    windows = [content[start : start + section.span] for start in range(len(content))]
    scores = [(lcs_length(question, window), answer in window) for window in windows]
    accepted = [
        (lcs / len(question_hashes), has_answer)
        for lcs, has_answer in scores
        if section.accepts(lcs, has_answer)
    ]
    assert max(filter(None, matches), default=None) == max(accepted, default=None)


def test_paraphrased_items_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(0)
    items = [
        generate_words(f"item {item_id}", rng.randint(15, 60)) for item_id in range(300)
    ]
    paraphrases = [
        replace_words(item, rng.sample(range(len(item)), len(item) // 5))
        for item in items
    ]
    injected_items = dict(enumerate(items + paraphrases))
    hot_item_id = min(range(300), key=lambda item_id: len(items[item_id]))
    injected_items |= {
        1200 + hot_item_id + 300 * i: items[hot_item_id] for i in range(600)
    }
    doc_ids = sorted({*injected_items, *range(1200)})
    docs = [
        (
            n,
            text(
                generate_words(n, rng.randint(0, 90)),
                injected_items.get(n, []),
                generate_words(~n, 50),
            ),
        )
        for n in doc_ids
    ]
    benchmark = spark.createDataFrame(
        [(item_id, text(item)) for item_id, item in enumerate(items)], ITEM_SCHEMA
    )
    found = set(
        rows(
            find_leaks(
                create_documents_df(spark, docs),
                benchmark,
                LeakCriteria(block_bytes=50_000),
            ),
            "doc_id",
            "item_id",
        )
    )
    leaks = {(n, n % 300) for n in injected_items}
    paraphrased_leaks = {(n, n % 300) for n in range(300, 600)}
    assert leaks - paraphrased_leaks <= found <= leaks and len(
        found & paraphrased_leaks
    ) >= 0.95 * len(paraphrased_leaks)


def brute_force_best_overlap(
    question: list[str], answer_words: list[str], doc_words: list[str]
) -> tuple[float, bool] | None:
    """Scan every window and return the best match's overlap and whether it contains the answer, or None if there is no leak."""
    span = len(question) + len(answer_words) + 2 * (24 + len(question) // 4)
    answer = text(answer_words or question[-6:])
    if 2 * lcs_length(question, doc_words) < len(question):
        return None
    windows = [doc_words[start : start + span] for start in range(len(doc_words))]
    matches = [
        (
            lcs_length(question, window) / len(question),
            f" {answer} " in f" {text(window)} ",
        )
        for window in windows
    ]
    return max(
        (match for match in matches if match[0] >= (0.5 if match[1] else 0.7)),
        default=None,
    )


def test_leaks_near_overlap_thresholds_match_brute_force(spark):
    # Generate synthetic items, with paraphrases just above and below the overlap thresholds.
    rng = random.Random(1)
    answers = [
        generate_words(f"answer {item_id}", item_id % 3) for item_id in range(60)
    ]
    items = [
        generate_words(f"item {item_id}", rng.choice([8, 9, 12, 15, 24, 40, 64]))
        for item_id in range(60)
    ]
    docs = [
        generate_words(~copy_index, 10) + items[copy_index % 2]
        for copy_index in range(300)
    ]
    for i in range(600):
        item, answer_words = items[i % 60], answers[i % 60]
        target_overlap, has_answer = rng.choice(
            [(0.5, True), (0.5, True), (0.6, True), (0.7, False)]
        )
        num_editable = len(item) - 6 * (has_answer and not answer_words)
        num_edits = min(
            int(len(item) * (1 - target_overlap)) + (rng.random() < 0.2), num_editable
        )
        paraphrase = replace_words(item, rng.sample(range(num_editable), num_edits), i)
        for word in generate_words(f"added {i}", rng.choice([0, 0, 5, 60])):
            paraphrase.insert(rng.randrange(num_editable), word)
        prefix, suffix = (
            generate_words((side, i), rng.choice([0, 30, 90])) for side in "ab"
        )
        docs.append(prefix + paraphrase + answer_words * has_answer + suffix)

    benchmark = [
        (item_id, text(item), text(answers[item_id]))
        for item_id, item in enumerate(items)
    ]
    corpus = create_documents_df(spark, enumerate(map(text, docs)))
    leaks = find_leaks(
        corpus, create_documents_df(spark, benchmark, f"{ITEM_SCHEMA}, answer string")
    )
    expected = [
        (doc_id, item_id, *match)
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        if (match := brute_force_best_overlap(item, answers[item_id], words))
    ]
    found = rows(leaks, "doc_id", "item_id", "overlap", "answer_found")
    assert len(found) == len(expected) > 700
    assert np.array(found) == pytest.approx(np.array(expected))


def test_flag_leaks_requires_answer_for_weak_match_and_handles_edge_cases(spark):
    question = generate_words("question", 40)
    long_doc_suffix = generate_words("long", 200_000)[-30:]
    weak_match = replace_words(question, range(24, 40))
    items = [
        (1, text(question), "Forty-two"),
        (None, text(long_doc_suffix), None),
        (3, None, None),
        (4, "least", ""),
    ]
    docs = [
        (1, text(weak_match, ["forty", "two!"])),
        (2, text(weak_match, ["forty", "three"])),
        *[(3, ",\n".join(question).upper())] * 2,
        (4, text(sorted(question))),
        (None, text(question)),
        *make_edge_case_documents(),
    ]
    flagged_df = flag_leaks(
        create_documents_df(spark, docs),
        create_documents_df(spark, items * 2, f"{ITEM_SCHEMA}, answer string"),
    )
    found = rows(flagged_df, "contaminated", "doc_id", "item_ids", "overlap")
    leaks = [(None, [1], 1), (1, [1], 0.6), (3, [1], 1), (3, [1], 1), (9004, [], 1)]
    assert [row[1:] for row in found if row[0]] == leaks
    assert [row[2:] for row in found if not row[0]] == [([], 0)] * (
        len(docs) - len(leaks)
    )
    assert_extra_columns_preserved(flagged_df, "contaminated", "overlap")


def test_short_items_require_exact_match_with_answer(spark):
    # The questions, answers and documents are synthetic.
    question = "Which river runs through old Skaløter town?"
    cjk_question = "哪一条河流经这座古老的小镇"
    items = [
        (1, question, "The Vedrik"),
        (2, cjk_question, None),
        (3, "name nine moons", None),
        (4, "kakony", "17"),
    ]
    docs = [
        (
            1,
            text(
                generate_words(1, 90),
                [question.upper(), "Answer: the Vedrik."],
                generate_words(2, 90),
            ),
        ),
        (2, f"{question} Nobody knows."),
        (3, text([question], generate_words(3, 90), ["the Vedrik"])),
        (4, "Which river runs right through old Skaløter town? The Vedrik"),
        (5, f"请问{cjk_question}呢"),
        (6, cjk_question[:-1]),
        (7, "Now name, nine moons!"),
        (8, "rename nine moons"),
        (9, "Kakony = 17"),
        (10, "kakony 170"),
    ]
    leaks = find_leaks(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, f"{ITEM_SCHEMA}, answer string"),
    )
    assert rows(leaks, "doc_id", "item_id", "overlap") == [
        (1, 1, 1),
        (5, 2, 1),
        (7, 3, 1),
        (9, 4, 1),
    ]


def test_drops_excerpt_of_long_item_but_keeps_short_phrase(spark):
    long_item = generate_words("essay", 3000)
    docs = [
        (
            length,
            text(
                generate_words(1, 40),
                long_item[1234 : 1234 + length],
                generate_words(2, 40),
            ),
        )
        for length in (15, 60)
    ]
    assert rows(
        drop_leaks(
            create_documents_df(spark, docs),
            create_documents_df(spark, [(1, text(long_item))], ITEM_SCHEMA),
        ),
        "doc_id",
    ) == [(15,)]


@pytest.mark.parametrize(
    "docs, items",
    [([], []), ([], [(1, text(generate_words(1, 20)))]), ([(1, "some text")], [])],
)
def test_empty_inputs_produce_no_leaks(spark, docs, items):
    assert (
        rows(
            drop_leaks(
                create_documents_df(spark, docs),
                create_documents_df(spark, items, ITEM_SCHEMA),
            ),
            "doc_id",
            "text",
        )
        == docs
    )
