"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Each text is split into chunks at content-defined boundaries. The chunks, bounded in size and deduplicated within each
task, are shuffled once to verify that every chunk id is unique to one chunk. Each document is then represented by its
*manifest*, the ordered list of its chunk ids, and two texts are equal if and only if their manifests are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from martwright.llm.tables import WHITESPACE, stepwise, text_or_empty
from martwright.operators.skew import lookup_join, salted_lookup_join
from martwright.session import materialize

# A segment ends at a sentence boundary or after 256 characters. Segment hashes determine the chunk boundaries.
_SEGMENT_PATTERN = r"(?s)[^.!?]{1,255}+.?|."
_SEGMENTS_PER_CHUNK = 16
_MAX_SEGMENTS_PER_CHUNK = 256
# Whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]"


@stepwise
def exact_duplicates(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group texts that are identical after collapsing whitespace runs to one space, keeping the smallest `doc_id`.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for every row.
    Null text is treated as empty. Exactly one row per group is kept, even if its id is duplicated; a row with a null
    id is kept only if all ids in its group are null. Other columns are ignored. Shorter chunk ids (`id_bits`) give
    smaller manifests but more hash collisions, which are detected and resolved.
    """
    chunked_docs = _chunk_documents(docs)
    manifests = materialize(
        _build_chunk_manifests(
            chunked_docs, _find_hash_collisions(chunked_docs, id_bits), id_bits
        ),
        "recipes",
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row")
    groups = manifests.groupBy("recipe_hash", "recipe").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    return salted_lookup_join(manifests, groups, ["recipe_hash", "recipe"]).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        "text_sha256",
    )


def _chunk_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_sha256` and `chunks`, where the chunks concatenate to the normalised text."""
    texts = docs.select(
        "doc_id",
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    segments = col("pieces")
    boundaries = col("ends")

    def is_chunk_boundary(offset: Column) -> Column:
        is_hash_boundary = (
            pmod(F.hash(get(segments, offset - 1)), lit(_SEGMENTS_PER_CHUNK)) == 0
        )
        return (
            (offset % _MAX_SEGMENTS_PER_CHUNK == 0)
            | (offset == size(segments))
            | is_hash_boundary
        )

    def build_chunk(end: Column, index: Column) -> Column:
        return array_join(
            F.slice(segments, boundaries[index] + 1, end - boundaries[index]), ""
        )

    return (
        texts.withColumn("pieces", regexp_extract_all("text", lit(_SEGMENT_PATTERN), 0))
        .withColumn(
            "ends", F.filter(sequence(lit(0), size(segments)), is_chunk_boundary)
        )
        .select(
            "doc_id",
            sha2("text", 256).alias("text_sha256"),
            transform(F.slice(boundaries, 2, size(boundaries)), build_chunk).alias(
                "chunks"
            ),
        )
    )


def _digest(chunk: Column, id_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(chunk), 64 - id_bits)


def _find_hash_collisions(chunked_docs: DataFrame, id_bits: int) -> DataFrame:
    """Return the distinct chunks whose digests collide, each with a disambiguating `variant` number."""
    # With a plain explode, Spark would chunk each text twice, first to filter out rows with no chunks.
    chunks = chunked_docs.select(explode_outer("chunks").alias("chunk")).dropna()
    hashed_chunks = chunks.withColumn("digest", _digest(col("chunk"), id_bits))
    digest_counts = (
        chunks.distinct()
        .groupBy(_digest(col("chunk"), id_bits).alias("digest"))
        .count()
    )
    colliding_digests = materialize(
        digest_counts.filter(col("count") > 1), "shared-digests"
    )
    if colliding_digests.isEmpty():
        return chunks.limit(0).withColumn("variant", lit(0))
    colliding_chunks = hashed_chunks.join(
        colliding_digests, "digest", "left_semi"
    ).distinct()
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    return materialize(
        colliding_chunks.select("chunk", variant.alias("variant")), "variants"
    )


def _build_chunk_manifests(
    chunked_docs: DataFrame, collisions: DataFrame, id_bits: int
) -> DataFrame:
    """Build a manifest and `row` id per document. A chunk id is its digest and variant (null unless it collides)."""
    indexed_docs = chunked_docs.withColumn("row", monotonically_increasing_id())
    chunks = indexed_docs.select(
        "row",
        "doc_id",
        "text_sha256",
        posexplode_outer("chunks").alias("place", "chunk"),
    )
    manifest_entry = struct(
        "place", _digest(col("chunk"), id_bits).alias("digest"), "variant"
    )
    chunks_with_variants = lookup_join(chunks, collisions, "chunk", "left")
    manifests = chunks_with_variants.groupBy("row", "doc_id", "text_sha256").agg(
        sort_array(collect_list(manifest_entry)).alias("recipe")
    )
    return manifests.withColumn("recipe_hash", xxhash64("recipe"))
