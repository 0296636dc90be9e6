"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents.parquet` and `benchmark.parquet`. Each stage reads the full output of the previous one and
passes its input columns through unchanged. All columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import decontamination, jaccard, language, mixing, sharding
from martwright.llm.queries import MIX_VOLUME, MOST_COPIES, NUM_SHARDS, SOURCE_WEIGHTS
from martwright.llm.tables import read_table, stepwise
from martwright.session import build_session, job_scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering half of its words.

    The language model is fitted on the rows labelled with `lang`. If there are none, every document is dropped.
    """
    return language.keep_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts with no words are never duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased. Null and empty texts are kept."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Null counts as a separate source. Texts with no words are dropped.
    """
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, volume=MIX_VOLUME, most_copies=MOST_COPIES)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Copies of a document get the same shard and distinct slots."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results in shared scratch storage."""
    return _prepared(read_table(spark, sf_dir, "documents"), sf_dir)


@stepwise
def _prepared(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with job_scratch(spark):
        sharding.write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
