from __future__ import annotations

from collections import Counter

import corpus_pipeline
from martwright.session import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_extra_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_words,
    text,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM_WORDS = generate_words("item", 30)


def tables(spark, data_dir, docs) -> str:
    create_documents_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, text(BENCHMARK_ITEM_WORDS))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 30
    docs = [
        (n, text(generate_words(n, 100 + n, lang)), lang, f"site{n % 4}")
        for n, lang in enumerate(languages)
    ]
    docs += [
        (100, "12345 ...", "north", "site0"),
        (
            101,
            text(*(generate_words("mixed", 30, lang) for lang in SYLLABLES)),
            None,
            "site0",
        ),
        (102, docs[0][1], "north", "site1"),
        (103, text(replace_words(split_words(docs[3][1]), [40])), "north", None),
        (
            104,
            text(
                generate_words(104, 50), BENCHMARK_ITEM_WORDS, generate_words(105, 50)
            ),
            "north",
            "site2",
        ),
        *(
            (*doc, None, None)
            for doc in make_edge_case_documents()
            if doc[0] in (None, 9001, 9002, 9003, 9004, 9007, 9008)
        ),
    ]
    data_dir = tables(spark, tmp_path, docs)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))

    id_counts = [
        Counter(doc_id for (doc_id,) in rows(df, "doc_id")) for df in stage_dfs
    ]
    assert id_counts[0] - id_counts[1] == Counter([100, 101, 9001, 9002, 9003, None])
    assert id_counts[1] - id_counts[2] == Counter([102, 103, 9007])
    assert id_counts[2] - id_counts[3] == Counter([104])
    words_before, words_after = (
        sum(len(split_words(content)) for (content,) in rows(df, "text"))
        for df in stage_dfs[3:5]
    )
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and words_before < words_after <= 2 * words_before
        and id_counts[5] == id_counts[4]
    )
    assert [df.columns for df in stage_dfs[1:]] == [stage_dfs[0].columns] * 4 + [
        stage_dfs[5].columns
    ]
    assert_extra_columns_preserved(stage_dfs[4])
    assert_extra_columns_preserved(stage_dfs[5], "shard", "slot")


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, tables(spark, tmp_path, []))
    assert result_df.columns[-2:] == ["shard", "slot"] and rows(result_df) == []
