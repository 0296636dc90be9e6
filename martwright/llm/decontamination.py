"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into passages and embedded in a shared latent space. When a document passage has high
cosine similarity to an item passage, the surrounding words are checked for the item's answer and scored by longest
common subsequence, which tolerates substitutions, insertions and deletions. Case and punctuation are ignored.
Retrieval can miss paraphrases that replace rare words, so every window with enough of an item's words to meet the
criteria is also checked. The leaks found therefore depend only on the criteria, not on the latent space.

The corpus is always streamed. The benchmark is the query set and is sent to tasks in blocks of bounded size. Each block
has its own latent space, with enough dimensions to distinguish its passages, and takes three passes over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from martwright.llm.latent import (
    Collection,
    LatentSpace,
    Passages,
    find_similar_pairs,
    fit_latent_space,
)
from martwright.llm.overlaps import ExactMatchSection, CandidateFilter, Section
from martwright.llm.tables import (
    pack_row_struct,
    document_key,
    stepwise,
    text_or_empty,
    unpack_row_struct,
)
from martwright.llm.words import Words, map_texts
from martwright.operators.frames import union_by_name
from martwright.operators.skew import lookup_join
from martwright.session import materialize

_PASSAGES_PER_DIMENSION = 3
_LEAST_RANK = 64
_MOST_RANK = 640
# The best possible match: full word overlap, with the answer found.
_EXACT_MATCH = 1.0, True
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}]"
_LEAKS_SCHEMA = "key string, doc_id long, item_id long, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that define a benchmark leak.

    A document leaks an item if a single window contains, in order, at least `least_overlap` of the item's words, or
    `least_overlap_with_answer` of them plus the answer. An item without an `answer` is treated as a completion task
    whose answer is its last `closing_words` words. Items shorter than `least_words` would fuzzy-match by chance, so
    they must appear verbatim, with their answer if they have one. For these items, each character of an unspaced script
    counts as a word. The only ones that never match are single words without an answer; in an unspaced script, that
    means fewer than `least_words` characters.
    Items longer than `section_words` are evaluated in sections of that length, so a partial leak is enough.
    A window spans the section and any explicit answer, plus `passage_words` and a quarter section on either side.
    Passages with cosine similarity of at least `least_cosine` are checked first, but a leak may score below it.
    """

    least_overlap: float = 0.7
    least_overlap_with_answer: float = 0.5
    closing_words: int = 6
    least_words: int = 8
    section_words: int = 64
    passage_words: int = 24
    least_cosine: float = 0.35
    block_bytes: int = 200_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and leaked item: `doc_id`, `item_id`, `cosine`, `overlap` and `answer_found`.

    `benchmark` has `item_id`, `text` and optionally `answer`. Null or empty texts and empty tables, on either side,
    produce no matches. Ids may be null. Duplicate rows are each reported. Other columns are ignored.
    """
    return _leaks(docs, benchmark, criteria).drop("key")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add a `contaminated` flag, the sorted leaked `item_ids` and their maximum `overlap` to every row.

    Clean rows have no items and overlap 0. Columns with these names are replaced. See `find_leaks` for edge cases.
    """
    leaks_by_doc = (
        _leaks(docs, benchmark, criteria)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.max("overlap").alias("best"),
        )
    )
    flags = {
        "contaminated": isnotnull("best"),
        "item_ids": coalesce("items", array()),
        "overlap": coalesce("best", lit(0.0)),
    }
    return unpack_row_struct(
        lookup_join(
            pack_row_struct(docs, key=document_key()), leaks_by_doc, "key", "left"
        ).withColumns(flags),
        *flags,
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. See `find_leaks` for edge cases."""
    contaminated_keys = _leaks(docs, benchmark, criteria).select("key").distinct()
    return unpack_row_struct(
        lookup_join(
            pack_row_struct(docs, key=document_key()),
            contaminated_keys,
            "key",
            "left_anti",
        )
    )


@stepwise
def _leaks(docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    corpus = Collection(texts, criteria.passage_words)

    total_bytes = F.sum(octet_length("text") + octet_length("answer") + 8)
    num_blocks = items.agg(ceil(total_bytes / criteria.block_bytes)).first()[0] or 1
    block_id = pmod(xxhash64(*items.columns), lit(num_blocks))
    searchers = (
        _build_searcher(corpus, items.filter(block_id == i), criteria)
        for i in range(num_blocks)
    )
    return union_by_name(
        [
            materialize(map_texts(texts, searcher.leaks, _LEAKS_SCHEMA), "leaks")
            for searcher in searchers
        ]
    )


def _build_searcher(
    corpus: Collection, block: DataFrame, criteria: LeakCriteria
) -> _LeakSearcher:
    items = Collection(block, corpus.width)
    rank = min(max(items.size // _PASSAGES_PER_DIMENSION, _LEAST_RANK), _MOST_RANK)
    return _LeakSearcher(
        fit_latent_space(corpus, items, rank), block.toArrow(), criteria
    )


def _build_section(
    words: np.ndarray,
    question: np.ndarray,
    explicit_answer: np.ndarray,
    criteria: LeakCriteria,
) -> Section:
    """Build a `Section` for these `words` of a question, with its answer, window size and match thresholds."""
    thresholds = criteria.least_overlap, min(
        criteria.least_overlap, criteria.least_overlap_with_answer
    )
    min_matches = (
        np.searchsorted(np.arange(1, len(words) + 1) / len(words), thresholds) + 1
    )
    answer = (
        explicit_answer if len(explicit_answer) else question[-criteria.closing_words :]
    )
    return Section(
        words,
        answer,
        len(words) + len(explicit_answer) + 2 * _slack_words(words, criteria),
        *min_matches.tolist(),
    )


def _slack_words(words: np.ndarray, criteria: LeakCriteria) -> int:
    return criteria.passage_words + len(words) // 4


class _LeakSearcher:
    """Searches documents for one block of benchmark items, using that block's latent space."""

    def __init__(self, space: LatentSpace, items: pa.Table, criteria: LeakCriteria):
        passages = Passages(items["text"].combine_chunks(), space.width, space.width)
        self.space = space
        self.criteria = criteria
        self.item_ids = items["item_id"].combine_chunks()
        in_long_item = passages.words.counts[passages.owners] >= criteria.least_words
        embeddings = space.images(passages)
        # Projection preserves only part of a passage's norm. Rescale so that an exact copy still has cosine 1.
        query_vectors = embeddings / np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), 1e-9
        )
        self.directions = query_vectors[in_long_item]
        self.short_directions = query_vectors[~in_long_item]
        self.short = _ShortItemMatcher(items, passages.words.counts, criteria)
        self.short_owners = passages.owners[~in_long_item]
        questions = np.split(passages.hashes, passages.words.firsts[1:])
        answers = _hashes_by_text(Words.folded(items["answer"].combine_chunks()))

        # Map each passage to its enclosing section. Adjacent passages may share a section.
        item_indices = passages.owners[in_long_item]
        starts = passages.starts[in_long_item]
        max_words = criteria.section_words
        section_starts = np.clip(
            starts - (max_words - space.width) // 2,
            0,
            np.maximum(passages.words.counts[item_indices] - max_words, 0),
        )
        section_keys, self.section_of = np.unique(
            np.column_stack([item_indices, section_starts]), axis=0, return_inverse=True
        )
        self.items = section_keys[:, 0].tolist()
        self.offsets = starts - section_starts
        self.sections = [
            _build_section(
                questions[item][start : start + max_words],
                questions[item],
                answers[item],
                criteria,
            )
            for item, start in section_keys
        ]
        self.screen = CandidateFilter(self.sections)

    def leaks(self, batch: pa.RecordBatch) -> tuple:
        passages = Passages(
            batch["text"], self.space.width, max(self.space.width // 2, 1)
        )
        embeddings = self.space.images(passages)
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for row, start, item_passage, cosine in self._candidates(passages, embeddings):
            words = passages.hashes[passages.words.firsts[row] :][
                : passages.words.counts[row]
            ]
            leak_key = row, self.items[self.section_of[item_passage]]
            current_best = best_matches.get(leak_key, ())
            if current_best < (*_EXACT_MATCH, cosine) and (
                match := self._evidence(words, start, item_passage)
            ):
                best_matches[leak_key] = max(current_best, (*match, cosine))
        for row, section, window in self.screen.stretches(
            passages.words, passages.hashes
        ):
            leak_key = row, self.items[section]
            current_best = best_matches.get(leak_key, ())[:2]
            if (
                current_best < _EXACT_MATCH
                and (match := self.sections[section].best_match(window))
                and match > current_best
            ):
                best_matches[leak_key] = *match, _max_cosine(
                    passages,
                    embeddings,
                    row,
                    self.directions[self.section_of == section],
                )
        for row, item in self.short.leaks(batch["text"]):
            best_matches[row, item] = *_EXACT_MATCH, _max_cosine(
                passages,
                embeddings,
                row,
                self.short_directions[self.short_owners == item],
            )

        row_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        overlaps, answer_found, cosines = (
            [scores[field] for scores in best_matches.values()] for field in range(3)
        )
        documents = batch.select(["key", "doc_id"]).take(row_indices)
        return (
            *documents.columns,
            self.item_ids.take(item_indices),
            cosines,
            overlaps,
            answer_found,
        )

    def _evidence(
        self, words: np.ndarray, start: int, item_passage: int
    ) -> tuple[float, bool] | None:
        """Align an item passage with a document's `words` at `start`; return (overlap, answer found) if it leaks."""
        section = self.sections[self.section_of[item_passage]]
        window_start = (
            start
            - self.offsets[item_passage]
            - _slack_words(section.words, self.criteria)
        )
        return section.best_match(
            words[max(window_start, 0) : window_start + section.span]
        )

    def _candidates(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document row, start word offset, item passage index, cosine) for each pair of similar passages."""
        for doc_passages, item_passages, cosines in find_similar_pairs(
            embeddings, self.directions, self.criteria.least_cosine
        ):
            columns = (
                passages.owners[doc_passages],
                passages.starts[doc_passages],
                item_passages,
                cosines,
            )
            yield from zip(*(column.tolist() for column in columns))


class _ShortItemMatcher:
    """Matches a block's short items verbatim, selecting them by the `word_counts` of all its items."""

    def __init__(
        self, items: pa.Table, word_counts: np.ndarray, criteria: LeakCriteria
    ):
        questions, answers = (
            _hashes_by_text(_tokenise(items[name].combine_chunks()))
            for name in ("text", "answer")
        )
        self.items, self.quotations = [], []
        for item in np.flatnonzero(
            (word_counts > 0) & (word_counts < criteria.least_words)
        ).tolist():
            words, answer = questions[item], answers[item]
            if (
                word_counts[item] > 1
                or len(answer)
                or len(words) >= criteria.least_words
            ):
                span = len(words) + len(answer) + 2 * _slack_words(words, criteria)
                self.quotations.append(
                    ExactMatchSection(
                        words,
                        answer if len(answer) else words,
                        span,
                        len(words),
                        len(words),
                    )
                )
                self.items.append(item)
        self.screen = CandidateFilter(self.quotations)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) for each window that contains an item verbatim."""
        if self.items:
            words = _tokenise(texts)
            for row, section, window in self.screen.stretches(words, words.hashes()):
                if self.quotations[section].best_match(window):
                    yield row, self.items[section]


def _tokenise(texts: pa.Array) -> Words:
    """Split texts into normalised words, treating each character of an unspaced script as a word."""
    return Words.folded(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _max_cosine(
    passages: Passages, embeddings: np.ndarray, row: int, query_vectors: np.ndarray
) -> float:
    """Return the maximum cosine similarity between one document's passages and any of `query_vectors`."""
    start, end = np.searchsorted(passages.owners, [row, row + 1])
    return float((embeddings[start:end] @ query_vectors.T).max())


def _hashes_by_text(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes(), words.firsts[1:])
