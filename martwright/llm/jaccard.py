"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

A document's shingle set holds its distinct n-grams of `width` words, after ASCII lowercasing. A shorter document has
its whole word sequence as its only shingle. Two documents are linked if their Jaccard similarity is at least `percent`.
Shingles are compared by 64-bit hash. Identical sets are deduplicated before the join; `token_groups` finds the links.

In all functions, a null or wordless text has an empty set and links to nothing. Rows with the same id and text get
the same result. Null ids sort last. An empty table produces no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from martwright.llm.components import find_component_roots
from martwright.llm.tables import (
    pack_row_struct,
    document_key,
    stepwise,
    text_or_empty,
    unpack_row_struct,
)
from martwright.llm.token_groups import (
    MAX_GROUP_MEMBERS,
    least_overlap,
    find_linked_pairs,
)
from martwright.llm.words import Words, to_list_array, map_texts, ngram_hashes
from martwright.operators.sieve import BloomFilter
from martwright.operators.skew import salted_lookup_join
from martwright.session import materialize

# The probe's sampling fraction, as a multiple of the largest fraction of unshared shingles a linked document can have.
_PROBE_MARGIN = 1.4


@stepwise
def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its component's smallest id) and `component_size`."""
    components = _assign_components(docs, width, percent, group_members)
    return components.select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Ties are broken arbitrarily."""
    keep_flags = _verdicts(docs, width, percent, group_members)
    keyed_docs = pack_row_struct(docs, key=document_key())
    bloom_filter = BloomFilter(keep_flags.select("key"))
    flagged_docs = salted_lookup_join(
        bloom_filter.passed(keyed_docs), keep_flags, "key", "left"
    )
    unaffected_rows = (
        bloom_filter.rejected(keyed_docs)
        .select("row")
        .union(flagged_docs.filter(isnull("stays")).select("row"))
    )
    if keep_flags.filter("stays").isEmpty():
        return unpack_row_struct(unaffected_rows)
    return unpack_row_struct(
        unaffected_rows.union(
            flagged_docs.filter("stays").dropDuplicates(["key"]).select("row")
        )
    )


def near_duplicate_links(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_members: int = MAX_GROUP_MEMBERS,
) -> tuple[DataFrame, DataFrame]:
    """Return all linked pairs of representatives (`left_id` <= `right_id`) and a membership table to expand them.

    The membership table maps every row's `doc_id` to its `representative_id`, the smallest id with the same set.
    """
    summaries, set_groups, sets = _deduplicate_shingle_sets(docs, width, percent)
    links = find_linked_pairs(sets, percent, True, group_members)
    pairs = links.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    ).distinct()
    for side in ("one", "other"):
        id_lookup = set_groups.select(
            col("node").alias(side), col("first.doc_id").alias(f"{side}_id")
        )
        pairs = salted_lookup_join(materialize(pairs, "links"), id_lookup, side)
    representatives = set_groups.select(
        "digest", col("first.doc_id").alias("representative_id")
    )
    return (
        pairs.select(
            least("one_id", "other_id").alias("left_id"),
            _greatest_or_null("one_id", "other_id").alias("right_id"),
        ),
        salted_lookup_join(summaries, representatives, "digest").select(
            "doc_id", "representative_id"
        ),
    )


def _greatest_or_null(left_col: str, right_col: str) -> Column:
    return when(
        isnotnull(left_col) & isnotnull(right_col), greatest(left_col, right_col)
    )


@stepwise
def _verdicts(
    docs: DataFrame, width: int, percent: int, group_members: int
) -> DataFrame:
    """Return the document keys with rows to drop. One row is kept if `stays` is true; otherwise all are dropped."""
    duplicates = _assign_components(docs, width, percent, group_members).filter(
        col("component_size") > 1
    )
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("first.key")).alias("stays")
    ).count()
    return key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")


def _assign_components(
    docs: DataFrame, width: int, percent: int, group_members: int
) -> DataFrame:
    """Return every row's summary with its component's size and representative document (`first`)."""
    summaries, set_groups, sets = _deduplicate_shingle_sets(docs, width, percent)
    roots = find_component_roots(find_linked_pairs(sets, percent, False, group_members))
    group_roots = set_groups.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    group_roots = materialize(
        group_roots.select("digest", "root", "first", "copies"), "rooted"
    )
    component_stats = group_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    return salted_lookup_join(
        summaries,
        salted_lookup_join(
            group_roots.select("digest", "root"), component_stats, "root"
        ),
        "digest",
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a summary per row, a group per distinct shingle set, and the full sets of the join candidates.

    Most documents have no near-duplicate. To prune them cheaply, the shingles in one part of the hash range (the
    *probe*) are counted across the corpus. A set is pruned if its unshared probe shingles alone rule out a link.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must lie between 1 and 100 percent"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        text_or_empty().alias("text"),
    )
    probe_fraction = min(_PROBE_MARGIN * (101 - percent) / 100, 1)
    schema = (
        "doc_id long, key string, n_shingles long, digest string, probe array<long>"
    )
    summaries = map_texts(
        texts, partial(_summarise_shingle_sets, width, probe_fraction), schema
    )
    summaries = materialize(
        summaries.withColumn("node", monotonically_increasing_id()), "summaries"
    )

    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "node")
    ).alias("first")
    set_groups = summaries.groupBy("digest", "n_shingles").agg(
        representative, F.count("*").alias("copies")
    )
    set_groups = materialize(set_groups.select("*", "first.node"), "classes")

    probes = summaries.join(set_groups, "node", "left_semi").select(
        "node", explode("probe").alias("shingle")
    )
    node_ranges = probes.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unshared_counts = (
        node_ranges.filter(col("node") == col("last")).groupBy("node").count()
    )
    max_overlap = col("n_shingles") - coalesce("count", lit(0))
    is_candidate = (col("n_shingles") > 0) & (
        max_overlap >= least_overlap(col("n_shingles"), percent)
    )
    candidates = materialize(
        set_groups.join(unshared_counts, "node", "left")
        .filter(is_candidate)
        .select("first.key", "node"),
        "wanted",
    )

    prefiltered_texts = BloomFilter(candidates.select("key")).passed(
        texts.drop("doc_id")
    )
    candidate_texts = (
        salted_lookup_join(prefiltered_texts, candidates, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    sets = map_texts(
        candidate_texts,
        partial(_compute_full_sets, width),
        "node long, size long, tokens array<long>",
    )
    return summaries.drop("probe", "node"), set_groups, materialize(sets, "sets")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles, sets = ngram_hashes(hashes, width), []
    for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
        if count < width:
            sets.append(ngram_hashes(hashes[start : start + count], count)[:1])
        else:
            sorted_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def _token_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


def _summarise_shingle_sets(
    width: int, probe_fraction: float, rows: pa.RecordBatch
) -> tuple:
    sets = shingle_sets(rows["text"], width)
    # Empty sets never link, so use the document key as the digest to keep them in separate groups.
    digests = [
        xxhash.xxh3_128_hexdigest(shingles) if len(shingles) else key
        for shingles, key in zip(sets, rows["key"].to_pylist())
    ]
    hash_threshold = np.uint64(min(int(probe_fraction * 2**64), 2**64 - 1))
    probes = _token_lists(
        [shingles[: shingles.searchsorted(hash_threshold)] for shingles in sets]
    )
    return (
        rows["doc_id"],
        rows["key"],
        [len(shingles) for shingles in sets],
        digests,
        probes,
    )


def _compute_full_sets(width: int, rows: pa.RecordBatch) -> tuple:
    sets = shingle_sets(rows["text"], width)
    return rows["node"], [len(shingles) for shingles in sets], _token_lists(sets)
