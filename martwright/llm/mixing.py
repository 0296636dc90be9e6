"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a word budget. The source is repeated in full as many times as the budget allows, and the remainder
is filled with whole documents: documents are counted by exact length, a bounded knapsack sets a quota per length, and
a seeded ordering selects the documents. Only a source's length histogram is processed in a single task, and a source
of n words has fewer than sqrt(2n) distinct lengths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martwright.llm.numbering import with_row_numbers, slice_sizes, assign_slices
from martwright.llm.tables import (
    WHITESPACE,
    pack_row_struct,
    text_or_empty,
    unpack_row_struct,
)
from martwright.operators.frames import literal_rows
from martwright.operators.ordered import nulls_last, row_number, scan
from martwright.operators.skew import lookup_join
from martwright.session import materialize

# Reserve budget for this many average-length documents, so the knapsack has enough combinations to choose from.
_HEADROOM_DOCUMENTS = 16
_QUOTA_SCHEMA = "source string, size long, documents long, source_size long, target double, passes long, quota long"

Weights = DataFrame | Mapping[str | None, float]


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+"))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = materialize(
        docs.select(col("source").cast("string"), lit(0).alias("all")).distinct(),
        "sources",
    )
    ranked = scan(sources, "all", nulls_last("source"), {"place": row_number()})
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[((col("place") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    most_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    The total budget, `volume` times the corpus size, is split across sources by `weights` (a mapping, or a DataFrame
    of `source` and `weight`). Each target is capped at `most_copies` times the source's size, and the excess is
    redistributed to the other sources. The size selected from each source is as close to its target as the knapsack
    can get. Sizes default to word counts; pass `size` to use token counts instead.

    Null is treated as a separate source, and sources without a weight get no budget. Null and empty texts have size 0
    and are never selected. Duplicate rows are counted individually. The result is deterministic for the same rows and
    `seed`, regardless of partitioning. Existing columns with these four names are replaced; others are preserved.
    """
    if isinstance(weights, Mapping):
        weights = literal_rows(
            docs.sparkSession, {"source": "string", "weight": "double"}, weights.items()
        )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    group_key = struct(col("source").cast("string").alias("source"), size.alias("size"))
    sliced = assign_slices(
        pack_row_struct(
            docs, group=group_key, draw=xxhash64(lit(seed), "doc_id", text_or_empty())
        )
    )

    slice_counts = materialize(slice_sizes(sliced), "length-counts")
    length_counts = slice_counts.groupBy("group.source", "group.size").agg(
        F.sum("count").alias("documents")
    )
    budgets = lookup_join(
        length_counts,
        _compute_targets(length_counts, weights, volume, most_copies),
        "source",
    )

    def allocate_quotas(histogram: pa.Table) -> pa.Table:
        return _allocate_source_quotas(histogram.sort_by("size"), seed)

    quotas = budgets.groupBy("source").applyInArrow(allocate_quotas, _QUOTA_SCHEMA)
    ranked = with_row_numbers(
        sliced,
        slice_counts.join(
            quotas.withColumn("group", struct("source", "size")), "group"
        ),
        "rank",
    )
    copies = col("passes") + (col("rank") < col("quota")).cast("long")
    return unpack_row_struct(
        ranked.withColumn("copies", copies), "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: Weights, size: Column | None = None, **options: float
) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy that `plan_mix` assigns it with the same options."""
    required_cols = {name: col(name) for name in ("doc_id", "text", "source")}
    inputs = pack_row_struct(
        docs, size=word_count() if size is None else size, **required_cols
    )
    planned = plan_mix(inputs, weights, size=col("size"), **options)
    return unpack_row_struct(
        planned.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _compute_targets(
    length_counts: DataFrame, weights: DataFrame, volume: float, most_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until the capped targets sum to the budget."""
    source_sizes = length_counts.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(source_sizes, source_weights, "source", "left"), "source-sizes"
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size").cast("double") * most_copies

    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        scale_expr = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        num_capped, next_scale = sources.agg(count_if(is_capped), scale_expr).first()
        if num_capped <= prev_num_capped or next_scale is None:
            return sources.select(
                "source", "source_size", least(weight * scale, cap).alias("target")
            )
        scale, prev_num_capped = next_scale, num_capped


def _allocate_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Add the number of full `passes` and the `quota` of extra documents to one source's length histogram."""
    lengths = histogram["size"].to_numpy()
    doc_counts = histogram["documents"].to_numpy()
    passes, remainder = divmod(
        round(histogram["target"][0].as_py()),
        max(histogram["source_size"][0].as_py(), 1),
    )
    quota = allocate_budget(
        lengths, doc_counts * (lengths > 0), remainder, np.random.default_rng(seed)
    )
    return histogram.append_column("passes", [passes * (lengths > 0)]).append_column(
        "quota", [quota]
    )


def allocate_budget(
    lengths: np.ndarray, doc_counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select so that their total length approximates `budget`.

    Most of the budget is allocated proportionally across lengths. This preserves the source's length distribution
    and keeps the knapsack small regardless of the source's size.
    """
    total = int(lengths @ doc_counts)
    if not budget or not total:
        return np.zeros_like(doc_counts)
    headroom = lengths.max() + _HEADROOM_DOCUMENTS * total // doc_counts.sum()
    cumulative_quota = (
        np.cumsum(doc_counts) * (max(budget - headroom, 0) / total) + rng.random()
    )
    base_quota = np.minimum(
        np.diff(cumulative_quota.astype(np.int64), prepend=0), doc_counts
    )
    return base_quota + solve_bounded_knapsack(
        lengths,
        doc_counts - base_quota,
        max(budget - int(lengths @ base_quota), 0),
        rng,
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, max_counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return counts, up to `max_counts`, whose total length is closest to `budget`. Ties go to the lower total."""
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any count. Sums over twice the budget are worse than 0.
    max_sum = min(2 * budget, budget + int(lengths.max()))
    bundles = []
    for length_idx in rng.permutation(np.flatnonzero(max_counts * lengths)):
        remaining = min(max_counts[length_idx], max_sum // lengths[length_idx])
        count = 1
        while remaining:
            bundles.append((length_idx, min(count, remaining)))
            remaining = remaining - min(count, remaining)
            count = 2 * count
    # Process small bundles first so that the solution uses many different lengths.
    bundles.sort(key=lambda bundle: bundle[1])

    reachable = np.arange(max_sum + 1) == 0
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_idx, (length_idx, count) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_length = lengths[length_idx] * count
        new_sums = bundle_length + np.flatnonzero(
            reachable[:-bundle_length] & ~reachable[bundle_length:]
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    remaining_sum = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(max_counts)
    while remaining_sum:
        length_idx, count = bundles[last_bundle[remaining_sum]]
        selected_counts[length_idx] += count
        remaining_sum -= lengths[length_idx] * count
    return selected_counts
