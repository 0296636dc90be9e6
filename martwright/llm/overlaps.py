"""Approximate matching: find every window of a text that contains enough of a section's words in order.

A window missing at most `n` of a section's words must contain at least `m` of any `n + m` of them. Counting only the
rarest words (prefix filtering) therefore prunes nearly all of a text with no false negatives. The remaining
candidates are verified window by window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from martwright.llm.words import Words, concat_ranges

# The candidate filter identifies a word by its hash modulo this. Collisions only produce extra candidates.
_NUM_HASH_SLOTS = 1 << 19
# The `m` above for the weakest match. Trades filtering cost against verification cost without affecting results.
_MIN_HITS = 3
_HITS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Section:
    """Matches a window of `span` words with `needed` of `words` in order, or `needed_with_answer` plus `answer`."""

    words: np.ndarray
    answer: np.ndarray
    span: int
    needed: int
    needed_with_answer: int

    def accepts(self, num_matched: int, has_answer: bool) -> bool:
        return num_matched >= (self.needed_with_answer if has_answer else self.needed)

    def best_match(self, candidate: np.ndarray) -> tuple[float, bool] | None:
        """Return (overlap ratio, has answer) for the best matching window in `candidate`, or None if none matches."""
        words = self.words.tolist()
        max_lcs = lcs_length(words, candidate.tolist())
        if max_lcs < self.needed_with_answer:
            return None
        answer_starts = _find_occurrences(self.answer, candidate)
        if not self.accepts(max_lcs, len(answer_starts) > 0):
            return None
        shared_positions = np.flatnonzero(np.isin(candidate, self.words))
        # Advancing a window to its first shared word or answer never worsens the match, so only check those starts.
        starts = np.union1d(shared_positions, answer_starts)
        shared_lo, shared_hi = np.searchsorted(
            shared_positions, [starts, starts + self.span]
        )
        answer_lo, answer_hi = np.searchsorted(
            answer_starts, [starts, starts + self.span - len(self.answer) + 1]
        )
        windows = zip(
            (shared_hi - shared_lo).tolist(),
            (answer_hi > answer_lo).tolist(),
            shared_lo.tolist(),
        )

        best = (0, False)
        shared_words = candidate[shared_positions].tolist()
        for count, has_answer, offset in sorted(windows, reverse=True):
            upper_bound = min(count, max_lcs), has_answer
            if upper_bound > best and self.accepts(*upper_bound):
                match = (
                    lcs_length(words, shared_words[offset : offset + count]),
                    has_answer,
                )
                best = max(best, match) if self.accepts(*match) else best
        return (best[0] / len(words), best[1]) if best[0] else None


class ExactMatchSection(Section):
    """A section that requires an exact match, with the answer in the same window."""

    def best_match(self, candidate: np.ndarray) -> tuple[float, bool] | None:
        starts = _find_occurrences(self.words, candidate)
        answer_starts = _find_occurrences(self.answer, candidate)
        answer_bounds = (
            starts + len(self.words) - self.span,
            starts + self.span - len(self.answer) + 1,
        )
        lo, hi = np.searchsorted(answer_starts, answer_bounds)
        return (1.0, True) if (hi > lo).any() else None


class CandidateFilter:
    """Prunes texts to candidate spans where a section could match. Every matching window lies within a candidate."""

    def __init__(self, sections: Sequence[Section]):
        self.words = _PackedPhrases([section.words for section in sections])
        self.answers = _PackedPhrases([section.answer for section in sections])
        limits = [
            (section.span, section.needed, section.needed_with_answer)
            for section in sections
        ]
        self.spans, needed, needed_with_answer = (
            np.array(limits, np.int64).reshape(-1, 3).T
        )
        self.hits_with_answer = np.minimum(needed_with_answer, _MIN_HITS)
        self.hits = self.hits_with_answer + needed - needed_with_answer
        self.spare, self.spare_with_answer = (
            self.words.lengths - needed,
            self.words.lengths - needed_with_answer,
        )
        self.counted = self.spare_with_answer + self.hits_with_answer

    def stretches(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, section index, slice of the word `hashes`) for each candidate span."""
        index = _PositionalIndex(
            hashes, np.concatenate([self.words.slots, self.answers.slots])
        )
        section_ids, slots = self.words.rarest(index.counts, self.counted)
        _, answer_slots = self.answers.rarest(index.counts, np.ones_like(self.counted))
        text_ends = words.firsts + words.counts
        hit_counts = np.bincount(section_ids, index.counts[slots], len(self.spans))
        batch_ids = (np.cumsum(hit_counts) // _HITS_PER_BATCH)[section_ids]
        for batch_id in np.unique(batch_ids):
            hit_sections, positions = index.hits(
                section_ids[batch_ids == batch_id], slots[batch_ids == batch_id]
            )
            text_ids = words.owners[positions]
            ends = np.minimum(positions + self.spans[hit_sections], text_ends[text_ids])
            relaxed_idx = np.flatnonzero(
                _has_min_hits(hit_sections, positions, ends, self.hits_with_answer)
            )
            meets_strict_threshold = _has_min_hits(
                hit_sections, positions, ends, self.hits
            )[relaxed_idx]

            hit_sections, positions, text_ids, ends = (
                arr[relaxed_idx] for arr in (hit_sections, positions, text_ids, ends)
            )
            starts = np.maximum(
                positions - self.spans[hit_sections] + 1, words.firsts[text_ids]
            )
            mask = meets_strict_threshold | index.occurs(
                answer_slots[hit_sections], starts, ends
            )
            merged = _merge_overlapping_spans(
                text_ids[mask], hit_sections[mask], starts[mask], ends[mask]
            )
            has_coverage = self._varied(index, *merged[1:])
            for text_id, section_id, start, end in zip(
                *(arr[has_coverage].tolist() for arr in merged)
            ):
                yield text_id, section_id, hashes[start:end]

    def _varied(
        self,
        index: _PositionalIndex,
        section_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Check that each span covers enough of its section's words, since its hits may be repeats of only a few."""
        has_answer = self.answers.within(
            index, section_ids, starts, ends, np.zeros_like(section_ids)
        )
        max_missing = np.where(
            has_answer, self.spare_with_answer[section_ids], self.spare[section_ids]
        )
        return self.words.within(index, section_ids, starts, ends, max_missing)


class _PackedPhrases:
    """Word sequences concatenated into a flat array of hash slots."""

    def __init__(self, phrases: Sequence[np.ndarray]):
        self.slots = _hash_slots(np.concatenate([np.zeros(0, np.uint64), *phrases]))
        self.lengths = np.array([len(phrase) for phrase in phrases], np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(np.arange(len(phrases)), self.lengths)

    def rarest(
        self, counts: np.ndarray, num_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (phrase, slot) pairs for each phrase's `num_words` rarest words according to `counts`."""
        by_count = np.lexsort((counts[self.slots], self.owners))
        selected = by_count[concat_ranges(self.firsts, num_words)]
        return np.divmod(
            np.unique(self.owners[selected] * _NUM_HASH_SLOTS + self.slots[selected]),
            _NUM_HASH_SLOTS,
        )

    def within(
        self,
        index: _PositionalIndex,
        phrase_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_missing: np.ndarray,
    ) -> np.ndarray:
        """Check whether each span is missing at most `max_missing` of its phrase's words, ignoring order."""
        missing = np.zeros_like(max_missing)
        active = np.arange(len(phrase_ids))
        offset = 0
        while len(
            active := active[
                (offset < self.lengths[phrase_ids[active]])
                & (missing[active] <= max_missing[active])
            ]
        ):
            missing[active] += ~index.occurs(
                self.slots[self.firsts[phrase_ids[active]] + offset],
                starts[active],
                ends[active],
            )
            offset += 1
        return missing <= max_missing


class _PositionalIndex:
    """Inverted index of the frequency and positions of each of `query_slots` in a sequence of word hashes."""

    def __init__(self, hashes: np.ndarray, query_slots: np.ndarray):
        slots = _hash_slots(hashes)
        positions = np.flatnonzero(np.isin(slots, query_slots, kind="table"))
        self.size = len(hashes) + 1
        self.counts = np.bincount(slots[positions], minlength=_NUM_HASH_SLOTS)
        self.entries = np.sort(slots[positions] * self.size + positions)

    def hits(
        self, section_ids: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (section, slot) pairs and return the sorted (section, position) pairs."""
        entries = self.entries[
            concat_ranges(
                np.searchsorted(self.entries, slots * self.size), self.counts[slots]
            )
        ]
        return np.divmod(
            np.sort(
                entries
                + np.repeat((section_ids - slots) * self.size, self.counts[slots])
            ),
            self.size,
        )

    def occurs(
        self, slots: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        lo, hi = np.searchsorted(self.entries, slots * self.size + [starts, ends])
        return hi > lo


def lcs_length(words: Sequence[int], other_words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit vector for each DP row (Allison and Dix, 1986)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = row = (1 << len(words)) - 1
    for matches in filter(None, map(position_masks.get, other_words)):
        matches &= row
        row = (row + matches | row - matches) & full_mask
    return len(words) - row.bit_count()


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _NUM_HASH_SLOTS - 1).astype(np.int64)


def _find_occurrences(phrase: np.ndarray, words: np.ndarray) -> np.ndarray:
    starts = np.arange(len(words) - len(phrase) + 1)
    for offset, word in enumerate(phrase):
        starts = starts[words[starts + offset] == word]
    return starts


def _has_min_hits(
    section_ids: np.ndarray,
    positions: np.ndarray,
    ends: np.ndarray,
    min_hits: np.ndarray,
) -> np.ndarray:
    """For each of the sorted hits, check whether its section has at least `min_hits` hits in [position, end)."""
    last_idx = np.arange(len(positions)) + min_hits[section_ids] - 1
    is_same_section = (last_idx < len(positions)) & (
        section_ids.take(last_idx, mode="clip") == section_ids
    )
    return is_same_section & (positions.take(last_idx, mode="clip") < ends)


def _merge_overlapping_spans(
    text_ids: np.ndarray, section_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans of the same section. The spans must be sorted."""
    is_first = np.ones(len(text_ids), bool)
    is_first[1:] = (section_ids[1:] != section_ids[:-1]) | (starts[1:] >= ends[:-1])
    return (
        text_ids[is_first],
        section_ids[is_first],
        starts[is_first],
        ends[np.roll(is_first, -1)],
    )
