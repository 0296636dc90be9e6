"""Test the report queries against a realistic corpus."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql.functions import explode

from martwright.llm import plain_sql, queries
from martwright.llm.__main__ import main
from martwright.llm.tables import read_table
from tests.comparing import assert_matches_sql, rows, run_sql
from tests.llm.test_secrets import find_secrets_by_backtracking


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.repeated_passage_removal, plain_sql.REPEATED_PASSAGE_REMOVAL),
        (queries.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS),
        (queries.exact_duplicate_groups, plain_sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["passages", "near", "exact"],
)
def test_duplicate_reports_match_reference_sql(spark, corpus, report, statement):
    assert_matches_sql(report(spark, corpus), corpus, statement)


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return dict(run_sql(corpus, "SELECT doc_id, text FROM documents")[1])


def test_document_shards_cli_includes_every_document_intact(
    spark, corpus, texts, tmp_path
):
    assert main(["document_shards", corpus, f"{tmp_path}/report"]) == 0
    report_rows = spark.read.parquet(f"{tmp_path}/report").collect()
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in report_rows} == expected
    assert {row.shard for row in report_rows} == set(range(24)) and all(
        row.grown_shard in (row.shard, 24) for row in report_rows
    )


def test_held_out_language_predictions_are_accurate(spark, corpus):
    predictions = (
        queries.document_languages(spark, corpus)
        .join(read_table(spark, corpus, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_held_out_quality_predictions_are_accurate_for_both_labels(spark, corpus):
    predictions_df = queries.document_quality(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, true_positive_rate) = rows(
        predictions_df.filter("held_out").groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.15 and true_positive_rate > 0.95


def test_document_secrets_reports_counts_digest_and_spans(spark, corpus, texts):
    report_rows = queries.document_secrets(spark, corpus).collect()
    assert (
        len(report_rows) == len(texts) and sum(row.n_assign for row in report_rows) > 0
    )
    for row in report_rows:
        spans = find_secrets_by_backtracking(texts[row.doc_id], whole=("assign",))
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [formatted_spans.count(kind) for kind in queries.BASE_SECRET_KINDS]
        assert row[1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    # These are fake test credentials.
    cases = [
        ("😀 Token: 'abcdefgh'", (1, 0, 0), "assign:2:18"),
        ("password = abcdefg", (0, 0, 0), ""),
        (f"api_key={'0a' * 16}", (1, 0, 1), "assign:0:40,hex:8:40"),
        (f"secret=AKIA{'EXAMPLE0' * 2}", (1, 1, 0), "assign:0:27,access:7:27"),
        (None, (0, 0, 0), ""),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
        "doc_id long, text string",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.document_secrets(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_contamination_matches_brute_force_substring_search(spark, corpus):
    normalise_sql = r"SELECT *, trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS words FROM"
    join_sql = f"({normalise_sql} documents) AS d JOIN ({normalise_sql} benchmark) AS b ON contains(d.words, b.words)"
    reference_sql = f"SELECT doc_id, item_id FROM {join_sql}"
    matches_df = queries.benchmark_contamination(spark, corpus).select(
        "doc_id", explode("item_ids")
    )
    assert rows(matches_df) == sorted(run_sql(corpus, reference_sql)[1]) != []


def test_source_mix_meets_each_target_within_tolerance(spark, corpus):
    totals = (
        queries.source_mix(spark, corpus)
        .groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    assert sum(row.target for row in totals) == pytest.approx(
        1.5 * sum(row.source_size for row in totals)
    )
    assert all(
        size == source_size and abs(sampled_size - target) <= 0.5
        for _, source_size, target, size, sampled_size in totals
    )
