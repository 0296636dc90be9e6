"""Per-document reports that run each corpus operator with its production parameters on the tables in a folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from martwright.llm import (
    decontamination,
    exact,
    jaccard,
    language,
    mixing,
    quality,
    repeats,
    secrets,
    sharding,
)
from martwright.llm.tables import read_table, text_or_empty

NUM_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MOST_COPIES = 2
MIN_QUALITY_SCORE = 0.3
BASE_SECRET_KINDS = ("assign", "access", "hex")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds` deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words removed per document as repeats of earlier 20-word passages, and hash the remaining text."""
    deduplicated = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more is added. Sizes include 8 bytes for the id."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(docs, NUM_SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its language spans. Training excludes the `held_out` 25%."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using those labelled good as positives. Training excludes the `held_out` 20%."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _in_fold(0, 5).alias("held_out")
    )
    trusted_ids = read_table(spark, folder, "labels").filter(
        (col("quality") == 1) & ~_in_fold(0, 5)
    )
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs.filter(~col("held_out")), trusted_ids)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select("doc_id", "held_out", "score", predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components, using an 80% Jaccard threshold on five-word shingles."""
    return jaccard.near_duplicate_components(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest for the three base kinds.

    Spans of the base kinds cover the whole match, so an assignment's span starts at the credential name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    rules = [
        replace(rule, whole_match=rule.kind in BASE_SECRET_KINDS)
        for rule in secrets.RULES
    ]
    return secrets.find_secrets(read_table(spark, folder, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "overlap"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MOST_COPIES,
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report the document retained from each group of exact duplicates, after whitespace normalisation."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))
