"""Substring deduplication with repeated-phrase automata.

A *window* is `width` consecutive words of one document. All repeated windows are found in four steps:

1. **Route.** A window's *seed* is its half-window with the smallest hash, so equal windows have equal seeds, and only
   about one position in six yields a seed (winnowing: Schleimer, Wilkerson and Aiken, 2003). Each repeated seed is
   assigned a *routing key* (`home`). Documents are joined to the seeds and split into *segments* (`stretches`): runs
   of windows with the same routing key. Windows outside the segments are unique.
2. **Confirm.** The windows in each segment are counted. Repeated windows that always occur consecutively are merged
   into a *passage*, so every occurrence of a repeated window is part of an occurrence of its passage.
3. **Compile.** Passages are partitioned by routing key into shards of bounded size, each an Aho-Corasick automaton.
4. **Locate.** Each segment is scanned by its shard's automaton, which reports every exact match.

Each segment is scanned only against the one shard that can match it, so the work is linear for any number of shards.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from martwright.llm.tables import stepwise, text_or_empty
from martwright.llm.words import (
    Words,
    to_list_array,
    map_texts,
    concat_ranges,
    ngram_hashes,
)
from martwright.operators.skew import lookup_join, salted_lookup_join
from martwright.session import materialize

# An automaton uses about 50 times as much memory as its passages.
SHARD_BYTES = 1 << 20
# A shard whose segment bytes exceed this multiple of the shard size is compiled and scanned by several tasks.
SEGMENT_BYTES_PER_SHARD_BYTE = 16
# A seed this frequent occurs in so many contexts that its passages might not fit in one shard.
HOT_SEED_THRESHOLD = 50_000

# Sentinel routing key for hot seeds: each of their windows is routed by its own hash instead.
_SCATTERED = 0


@stepwise
def locate_repeats(
    docs: DataFrame,
    width: int = 20,
    shard_bytes: int = SHARD_BYTES,
    busy_seed: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Return one row per occurrence of a repeated passage: `doc_id`, `passage` id, `start`, `end` and `is_first`.

    Word offsets are zero-based and `end` is exclusive. Nulls and duplicate rows are handled as in `remove_repeats`.
    """
    return _find_occurrences(_prepare_texts(docs), width, shard_bytes, busy_seed).drop(
        "handle"
    )


@stepwise
def remove_repeats(
    docs: DataFrame,
    width: int = 20,
    shard_bytes: int = SHARD_BYTES,
    busy_seed: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the same document or in a lower `doc_id`.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words joined by single spaces) for each row.
    Repeats are detected in the original input, not in the remaining text. Null text has no words, and texts shorter
    than `width` keep all their words. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and different texts with the same id are ordered by hash. Other columns are ignored.
    """
    texts = _prepare_texts(docs)
    duplicates = _find_occurrences(texts, width, shard_bytes, busy_seed).filter(
        ~col("is_first")
    )
    spans = duplicates.groupBy("handle", "doc_id").agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    with_spans = salted_lookup_join(
        texts, materialize(spans, "cuts"), ["handle", "doc_id"], "left"
    )
    return map_texts(
        with_spans,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.withColumn("handle", xxhash64("doc_id", "text"))


def _find_occurrences(
    texts: DataFrame, width: int, shard_bytes: int, busy_seed: int
) -> DataFrame:
    if width < 1:
        raise ValueError("a window needs at least one word")
    stretches = _build_segments(texts, width, busy_seed)
    matches = materialize(
        _run_automata(
            _find_repeated_passages(stretches, width), stretches, shard_bytes
        ),
        "occurrences",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "handle", "start")
    first_matches = matches.groupBy("passage").agg(F.min(sort_key).alias("first"))
    return (
        salted_lookup_join(matches, first_matches, "passage")
        .withColumn("is_first", sort_key == col("first"))
        .drop("first")
    )


def _build_segments(texts: DataFrame, width: int, busy_seed: int) -> DataFrame:
    """Split documents into segments by routing key (step 1).

    A seed's routing key is the minimum `handle` containing it, so the seeds of a duplicated text mostly share a key.
    """
    seeds = map_texts(
        texts, partial(_count_seeds, width), "seed long, handle long, times long"
    )
    seeds = materialize(seeds, "seeds")
    seed_counts = seeds.groupBy("seed").agg(
        F.sum("times").alias("times"), F.min("handle").alias("least")
    )
    routing_key = when(col("times") < busy_seed, col("least")).otherwise(_SCATTERED)
    routing_keys = materialize(
        seed_counts.filter(col("times") > 1).select("seed", routing_key.alias("home")),
        "homes",
    )
    repeated_seeds = salted_lookup_join(seeds.drop("times"), routing_keys, "seed")
    routes = repeated_seeds.groupBy("handle").agg(
        collect_set(struct("seed", "home")).alias("routes")
    )

    with_routes = salted_lookup_join(texts, materialize(routes, "routes"), "handle")
    schema = "home long, text string, places array<struct<doc_id: long, handle: long, start: long>>"
    stretches = map_texts(with_routes, partial(_extract_segments, width), schema)
    # Co-locate duplicates so that most window counts are pre-aggregated before the shuffle.
    clustered = stretches.hint("rebalance", "home").sortWithinPartitions("home")
    return materialize(
        clustered.withColumn("stretch", monotonically_increasing_id()), "stretches"
    )


def _find_repeated_passages(stretches: DataFrame, width: int) -> DataFrame:
    """Merge repeated windows into passages (step 2).

    A window is merged with the next if it is always followed by the same word and both have the same count.
    All windows of a passage occur in the same segments, and the segment with the lowest id supplies the text.
    """
    schema = "home long, window long, times long, stretch long, place long, least_next int, most_next int"
    weighted = stretches.select(
        "home", "stretch", "text", size("places").cast("long").alias("copies")
    )
    partial_counts = map_texts(weighted, partial(_count_windows, width), schema)
    window_counts = partial_counts.groupBy("home", "window").agg(
        F.sum("times").alias("times"),
        F.min("stretch").alias("stretch"),
        min_by("place", "stretch").alias("place"),
        (F.min("least_next") != F.max("most_next")).alias("forks"),
    )
    by_segment = window_counts.filter(col("times") > 1).groupBy("stretch")
    repeated_windows = by_segment.agg(
        collect_list(struct("place", "times", "forks")).alias("windows")
    )
    with_windows = stretches.select("stretch", "home", "text").join(
        materialize(repeated_windows, "windows"), "stretch"
    )
    passages = map_texts(
        with_windows,
        partial(_extract_passages, width),
        "home long, words long, text string",
    )
    return materialize(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )


def _run_automata(
    passages: DataFrame, stretches: DataFrame, shard_bytes: int
) -> DataFrame:
    """Compile each shard's passages into an automaton and scan its segments (steps 3 and 4).

    A heavily duplicated passage skews its shard's input, so such shards are scanned in several parts.
    """
    text_bytes = octet_length("text").cast("long")
    n_shards = passages.agg(ceil(F.sum(text_bytes) / shard_bytes)).first()[0] or 1
    shard = pmod(xxhash64("home"), lit(n_shards)).alias("shard")
    load = F.sum(text_bytes * size("places"))
    part_counts = stretches.groupBy(shard).agg(
        ceil(load / (shard_bytes * SEGMENT_BYTES_PER_SHARD_BYTE)).alias("parts")
    )
    skewed_shards = materialize(part_counts.filter(col("parts") > 1), "divided-shards")
    n_parts = coalesce("parts", lit(1))

    def group_by_shard_part(rows: DataFrame, part: Column) -> GroupedData:
        sharded = lookup_join(rows.select("*", shard), skewed_shards, "shard", "left")
        return sharded.select(*rows.columns, shard, part.alias("part")).groupBy(
            "shard", "part"
        )

    replicated_passages = group_by_shard_part(
        passages, explode(sequence(lit(0), n_parts - 1))
    )
    salted_segments = group_by_shard_part(stretches, pmod(xxhash64("stretch"), n_parts))
    schema = "doc_id long, handle long, passage long, start long, end long"
    return replicated_passages.cogroup(salted_segments).applyInArrow(
        _locate_passages, schema
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """Reduce over a forward sliding window of `span` values, truncated at the end of the array."""
    result = values.copy()
    for shift in range(1, min(span, len(values))):
        ufunc(result[:-shift], values[shift:], out=result[:-shift])
    return result


def _compute_seeds(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the half-window hash and window seed starting at each word, and the number of half-windows per window."""
    half_width = (width + 1) // 2
    half_hashes = ngram_hashes(hashes, half_width).view(np.int64)
    span = width - half_width + 1
    return half_hashes, _sliding_reduce(np.minimum, half_hashes, span), span


def _count_seeds(width: int, rows: pa.RecordBatch) -> tuple:
    words = Words(rows["text"])
    half_hashes, seeds, span = _compute_seeds(words.hashes(), width)
    seeds[words.remaining() < width] = np.iinfo(np.int64).min
    # No window containing a half-window has a seed above its hash, so it is a seed if their maximum equals that hash.
    seed_positions = np.flatnonzero(
        _sliding_reduce(np.maximum, seeds[::-1].copy(), span)[::-1] == half_hashes
    )
    seeds = half_hashes[seed_positions]
    handles = rows["handle"].to_numpy()[words.owners[seed_positions]]
    _, unique_idx, counts = np.unique(
        seeds ^ handles, return_index=True, return_counts=True
    )
    doc_order = np.argsort(unique_idx)
    return (
        seeds[unique_idx[doc_order]],
        handles[unique_idx[doc_order]],
        counts[doc_order],
    )


def _extract_segments(width: int, rows: pa.RecordBatch) -> tuple:
    words = Words(rows["text"])
    hashes = words.hashes()
    _, seeds, _ = _compute_seeds(hashes, width)
    repeated_seeds, seed_keys = (
        field.to_numpy() for field in rows["routes"].flatten().sort(by="seed").flatten()
    )
    seed_idx = np.minimum(
        np.searchsorted(repeated_seeds, seeds), len(repeated_seeds) - 1
    )
    windows = np.flatnonzero(
        (repeated_seeds[seed_idx] == seeds) & (words.remaining() >= width)
    )
    routing_keys = seed_keys[seed_idx[windows]]
    if (routing_keys == _SCATTERED).any():
        routing_keys = np.where(
            routing_keys == _SCATTERED,
            ngram_hashes(hashes, width).view(np.int64)[windows],
            routing_keys,
        )

    boundaries = _group_starts(
        windows - np.arange(len(windows)), routing_keys, words.owners[windows]
    )
    starts = windows[boundaries]
    lengths = np.diff(boundaries, append=len(windows)) + width - 1
    # Deduplicate identical segments, such as a hot seed's windows, into one row that lists all their locations.
    texts = words.joined(concat_ranges(starts, lengths), lengths).dictionary_encode()
    _, unique_idx, counts = np.unique(
        texts.indices, return_index=True, return_counts=True
    )
    starts = starts[np.argsort(texts.indices.to_numpy(), kind="stable")]
    row_idx = words.owners[starts]
    locations = (
        rows.select(["doc_id", "handle"])
        .take(row_idx)
        .append_column("start", starts - words.firsts[row_idx])
    )
    return (
        routing_keys[boundaries[unique_idx]],
        texts.dictionary,
        to_list_array(locations.to_struct_array(), counts),
    )


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any key differs from its previous value."""
    return np.flatnonzero(
        np.any([np.diff(key, prepend=~key[:1]) for key in keys], axis=0)
    )


def _count_windows(width: int, rows: pa.RecordBatch) -> tuple:
    rows = rows.sort_by("stretch")
    words = Words(rows["text"])
    hashes = words.hashes()
    remaining = words.remaining()
    window_hashes = ngram_hashes(hashes, width).view(np.int64)
    starts = np.flatnonzero(remaining >= width)
    starts = starts[np.argsort(window_hashes[starts])]
    boundaries = _group_starts(window_hashes[starts])
    first_starts = np.minimum.reduceat(starts, boundaries)
    row_idx = words.owners[first_starts]
    # Treat the end of a segment as two different next words, so that no passage extends past it.
    has_next = remaining[starts] > width
    next_hashes = hashes.take(starts + width, mode="clip").astype(np.int32)
    return (
        rows["home"].take(row_idx),
        window_hashes[first_starts],
        np.add.reduceat(rows["copies"].to_numpy()[words.owners[starts]], boundaries),
        rows["stretch"].take(row_idx),
        first_starts - words.firsts[row_idx],
        np.minimum.reduceat(np.where(has_next, next_hashes, 0), boundaries),
        np.maximum.reduceat(np.where(has_next, next_hashes, 1), boundaries),
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list values and the parent row index of each value."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )


def _extract_passages(width: int, rows: pa.RecordBatch) -> tuple:
    words = Words(rows["text"])
    windows, row_idx = _flatten_lists(rows["windows"])
    starts = words.firsts[row_idx] + windows.field("place")
    order = np.argsort(starts)
    starts, counts, is_branch = (
        np.asarray(values)[order] for values in (starts, *windows.flatten()[1:])
    )
    boundaries = _group_starts(
        starts - np.arange(len(starts)), counts, np.cumsum(is_branch) - is_branch
    )
    lengths = np.diff(boundaries, append=len(starts)) + width - 1
    return (
        rows["home"].take(row_idx[boundaries]),
        lengths,
        words.joined(concat_ranges(starts[boundaries], lengths), lengths),
    )


def _locate_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    # Pad with spaces so that passages match only on word boundaries.
    automaton = ahocorasick.Automaton()
    for passage_id, n_words, text in zip(
        *(passages[name].to_pylist() for name in ("passage", "words", "text"))
    ):
        automaton.add_word(f" {text} ", (passage_id, n_words))
    automaton.make_automaton()

    matches = []
    for row_idx, text in enumerate(stretches["text"] if len(automaton) else ()):
        padded, end, cursor = f" {text} ", 0, 1
        for last_space, (passage_id, n_words) in automaton.iter(padded):
            end += padded.count(" ", cursor, last_space + 1)
            cursor = last_space + 1
            matches.append((row_idx, passage_id, end - n_words, end))
    matches = np.array(matches, np.int64).reshape(-1, 4)
    locations, match_idx = _flatten_lists(
        stretches["places"].combine_chunks().take(matches[:, 0])
    )
    (doc_id, handle, offset), (_, passage_id, start, end) = (
        locations.flatten(),
        matches[match_idx].T,
    )
    columns = [doc_id, handle, passage_id, start + offset, end + offset]
    return pa.table(columns, names=["doc_id", "handle", "passage", "start", "end"])


def _remove_spans(rows: pa.RecordBatch) -> tuple:
    words = Words(rows["text"])
    spans, row_idx = _flatten_lists(rows["cuts"])
    n_starts, n_ends = (
        np.bincount(words.firsts[row_idx] + offset, minlength=len(words) + 1)
        for offset in spans.flatten()
    )
    retained_idx = np.flatnonzero(np.cumsum(n_starts - n_ends)[:-1] == 0)
    n_retained = np.bincount(words.owners[retained_idx], minlength=len(rows))
    return (
        rows["doc_id"],
        words.counts,
        words.counts - n_retained,
        words.joined(retained_idx, n_retained),
    )
