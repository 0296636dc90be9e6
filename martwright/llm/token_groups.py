"""An exact set-similarity self-join using a token-group matrix (based on Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its members' tokens. A
set's overlap with that union is an upper bound on its overlap with every member, so a group is verified only against
sets whose bound meets the threshold. The matrix is sparse and joined by token, so groups that share no prefix token
are never compared.

Each set is a row of `node` (its id), `size` and `tokens`. Two sets are *linked* if their Jaccard similarity is at
least `percent`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.operators.frames import alias_columns
from martwright.operators.skew import salted_lookup_join
from martwright.session import materialize

MAX_GROUP_MEMBERS = 256
TOKENS_PER_MEMBER = 512
_COLUMNS_PER_BATCH = 4096


def find_linked_pairs(
    sets: DataFrame,
    percent: int,
    all_pairs: bool,
    max_group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return node pairs (`one`, `other`): all links if `all_pairs`, else fewer with the same connected components.

    When only components are needed, the sets linked to their family's representative form a cluster (`clan`). Its
    groups need no pairwise comparison, so the cost is linear rather than quadratic in the number of near-duplicates.
    """
    groups = _build_groups(
        _build_profiles(sets, percent),
        percent,
        max_group_members,
        form_clans=not all_pairs,
    )
    group_pairs = materialize(
        _find_candidate_group_pairs(groups, percent), "group-pairs"
    )
    candidate_queries = materialize(
        _filter_candidate_queries(group_pairs, groups, percent), "qualifying"
    )
    candidates = salted_lookup_join(
        candidate_queries, groups.select("group", "union", "members"), "group"
    )
    report = _all_pairs if all_pairs else _spanning_pairs
    return candidates.mapInArrow(
        partial(_verify_candidates, percent, report), "one long, other long"
    )


def least_overlap(size: Column, percent: int) -> Column:
    """Return the minimum overlap a set of this size needs to meet the Jaccard threshold."""
    return _ceil_fraction(size, percent, 100)


def _ceil_fraction(size: Column, numerator: int, denominator: int) -> Column:
    return ceil(size * numerator / denominator)


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _build_profiles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets with enough shared tokens to meet the threshold, keeping only those `tokens`, rarest first.

    `family` is a blocking key: the set's minimum token among those of near-median frequency. This excludes both local
    edits and common boilerplate, so near-duplicates usually get the same key. `oddity` counts the set's other tokens.
    """
    occurrences = sets.select("node", "size", explode("tokens").alias("token"))
    token_counts = materialize(
        occurrences.groupBy("token").count().filter(col("count") > 1), "shared-tokens"
    )
    shared_by_node = salted_lookup_join(occurrences, token_counts, "token").groupBy(
        "node", "size"
    )
    ranked = shared_by_node.agg(
        sort_array(collect_list(struct("count", "token"))).alias("ranked")
    )
    median_count = col("ranked")[shiftright(F.size("ranked"), 1)]["count"]
    near_median = F.filter(
        "ranked",
        lambda entry: entry["count"].between(col("median") / 2, col("median") * 2),
    )
    profiles = (
        ranked.filter(F.size("ranked") >= least_overlap(col("size"), percent))
        .withColumn("median", median_count)
        .withColumn("ordinary", near_median["token"])
        .select(
            "node",
            "size",
            col("ranked.token").alias("tokens"),
            array_min("ordinary").alias("family"),
            (col("size") - F.size("ordinary")).alias("oddity"),
        )
    )
    return materialize(profiles, "profiles")


def _with_representatives(profiles: DataFrame, percent: int) -> DataFrame:
    """Add `head`: the family's representative (lowest `oddity`) if the set is linked to it, otherwise null."""
    member = struct("node", "size", "tokens")
    representatives = profiles.groupBy("family").agg(
        min_by(member, struct("oddity", "node")).alias("typical")
    )
    overlap = F.size(array_intersect("tokens", "typical.tokens")).cast("long")
    is_linked = _meets_jaccard_threshold(
        overlap, col("size") + col("typical.size"), percent
    ) | (col("node") == col("typical.node"))
    assigned = salted_lookup_join(profiles, representatives, "family").withColumn(
        "head", when(is_linked, col("typical.node"))
    )
    return materialize(assigned.drop("typical"), "clans")


def _build_groups(
    profiles: DataFrame, percent: int, max_group_members: int, form_clans: bool
) -> DataFrame:
    """Hash-partition each family into groups, each identified by one of its members.

    The id of the representative's group is also the cluster id (`clan`).

    Two linked sets share a token in both the probing prefix (`rare`) of the larger and the indexing prefix (`rarest`)
    of the smaller (the prefix filter of Xiao, Wang, Lin and Yu, 2008). Each group also stores the prefix unions.
    """
    sets = (
        _with_representatives(profiles, percent)
        if form_clans
        else profiles.withColumn("head", lit(None).cast("long"))
    )
    member_weight = greatest(F.size("tokens") / TOKENS_PER_MEMBER, lit(1))
    bucket_counts = sets.groupBy("family", "head").agg(
        ceil(F.sum(member_weight) / max_group_members).alias("parts")
    )
    bucket = pmod(xxhash64("node"), col("parts")).alias("part")

    def collect_union(tokens: Column) -> Column:
        return array_distinct(flatten(collect_list(tokens)))

    def get_prefix(suffix_length: Column) -> Column:
        return F.slice(
            "tokens", 1, greatest(F.size("tokens") - suffix_length, lit(0)).cast("int")
        )

    group_id = coalesce(
        F.min(when(col("node") == col("head"), col("node"))), F.min("node")
    )
    groups = (
        salted_lookup_join(sets, bucket_counts, ["family", "head"])
        .groupBy("family", "head", bucket)
        .agg(
            group_id.alias("group"),
            collect_list(struct("node", "size", "tokens")).alias("members"),
            count("*").alias("n_members"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            sort_array(collect_union(col("tokens"))).alias("union"),
            collect_union(get_prefix(least_overlap(col("size"), percent) - 1)).alias(
                "rare"
            ),
            collect_union(
                get_prefix(_ceil_fraction(col("size"), 2 * percent, 100 + percent) - 1)
            ).alias("rarest"),
        )
    )
    return materialize(groups.withColumn("clan", coalesce("head", "group")), "groups")


def _find_candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs of a query group (`asking`) and the target `group` to compare it with."""

    def build_inverted_index(tokens_col: str) -> DataFrame:
        postings = groups.select(
            explode(tokens_col).alias("token"), "clan", "smallest", "largest"
        )
        return postings.groupBy("token", "clan").agg(
            *alias_columns(smallest=F.min("smallest"), largest=F.max("largest"))
        )

    prefix_index = build_inverted_index("rarest").toDF(
        "token", "other", "other_smallest", "other_largest"
    )
    prefix_matches = salted_lookup_join(
        materialize(build_inverted_index("rare"), "matrix"), prefix_index, "token"
    ).filter(
        (col("clan") != col("other"))
        & (col("other_smallest") <= col("largest"))
        & (col("other_largest") >= least_overlap(col("smallest"), percent))
    )
    cluster_pairs = prefix_matches.select(
        greatest("clan", "other").alias("clan"), least("clan", "other").alias("other")
    ).distinct()
    query_groups = groups.select("clan", col("group").alias("asking"), "n_members")
    inter_cluster = cluster_pairs.join(query_groups, "clan").join(
        groups.select(col("clan").alias("other"), "group"), "other"
    )
    intra_cluster = query_groups.filter(
        (col("n_members") > 1) | (col("asking") != col("clan"))
    )
    return inter_cluster.select("asking", "group").union(
        intra_cluster.select("asking", "clan")
    )


def _filter_candidate_queries(
    group_pairs: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """For each group pair, keep the query sets whose overlap with the target's token union could meet the threshold."""
    with_targets = salted_lookup_join(
        group_pairs, groups.select("group", "union", "smallest", "largest"), "group"
    )
    queries = groups.select(
        col("group").alias("asking"), col("members").alias("queries")
    )

    def can_meet_threshold(query: Column) -> Column:
        max_overlap = least(
            F.size(array_intersect("union", query["tokens"])), col("largest")
        )
        min_member_size = greatest("smallest", least_overlap(query["size"], percent))
        return max_overlap >= _ceil_fraction(
            query["size"] + min_member_size, percent, 100 + percent
        )

    with_queries = salted_lookup_join(
        materialize(with_targets, "asked"), queries, "asking"
    )
    return with_queries.select(
        "group", F.filter("queries", can_meet_threshold).alias("queries")
    ).filter(F.size("queries") > 0)


def _verify_candidates(
    percent: int, report: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [np.empty((2, 0), np.int64)]
        for queries, members, token_union in zip(
            batch["queries"], batch["members"], batch["union"]
        ):
            queries, members = queries.values, members.values
            size_sums = np.add.outer(
                queries.field("size").to_numpy(), members.field("size").to_numpy()
            )
            links = _meets_jaccard_threshold(
                _compute_overlap_matrix(
                    queries, members, token_union.values.to_numpy()
                ),
                size_sums,
                percent,
            )
            pairs.append(
                report(
                    links,
                    queries.field("node").to_numpy(),
                    members.field("node").to_numpy(),
                )
            )
        left, right = np.concatenate(pairs, axis=1)
        yield pa.record_batch(
            {"one": left[left != right], "other": right[left != right]}
        )


def _compute_overlap_matrix(
    queries: pa.StructArray, members: pa.StructArray, token_union: np.ndarray
) -> np.ndarray:
    """Compute all exact query-member overlaps by multiplying their incidence matrices over the group's tokens."""

    def get_coordinates(sets: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        tokens = sets.field("tokens").flatten().to_numpy()
        rows = np.repeat(np.arange(len(sets)), sets.field("tokens").value_lengths())
        columns = np.minimum(np.searchsorted(token_union, tokens), len(token_union) - 1)
        return (
            rows[token_union[columns] == tokens],
            columns[token_union[columns] == tokens],
        )

    def build_dense_block(
        num_rows: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (num_rows, min(_COLUMNS_PER_BATCH, len(token_union) - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        matrix[rows[in_block], columns[in_block] - start] = 1
        return matrix

    query_coords = get_coordinates(queries)
    member_coords = get_coordinates(members)
    return sum(
        (
            build_dense_block(len(queries), *query_coords, start)
            @ build_dense_block(len(members), *member_coords, start).T
        ).astype(np.int64)
        for start in range(0, len(token_union), _COLUMNS_PER_BATCH)
    )


def _all_pairs(
    links: np.ndarray, queries: np.ndarray, members: np.ndarray
) -> np.ndarray:
    rows, columns = np.nonzero(links)
    return np.stack([queries[rows], members[columns]])


def _spanning_pairs(
    links: np.ndarray, queries: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Pair each node with the minimum node id in its connected component of `links`, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    query_labels, member_labels = queries, members
    while True:
        query_labels = np.minimum(
            query_labels, np.where(links, member_labels, sentinel).min(axis=1)
        )
        new_member_labels = np.minimum(
            member_labels, np.where(links.T, query_labels, sentinel).min(axis=1)
        )
        if (new_member_labels == member_labels).all():
            return np.block([[queries, members], [query_labels, member_labels]])
        member_labels = new_member_labels
