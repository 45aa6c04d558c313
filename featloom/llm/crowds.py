"""Vectorized match pruning for repetitive texts, which can match on hundreds of diagonals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import compress, count

import numpy as np

from featloom.llm.chaining import Match, max_matching_words
from featloom.llm.slack import LONG_SEARCH_EDITS, AlignmentSlack

# Below this threshold, aligning matches individually is faster.
MIN_BULK_MATCHES = 8
MATCH_BATCH_SIZE = 512
UNREACHED = -(1 << 28)


def find_prunable_matches(
    words: np.ndarray,
    source: np.ndarray,
    matches: Sequence[Match],
    min_identity: float,
    max_gap_edits: int,
    min_words: int,
    seed_words: int,
) -> tuple[set[Match], set[Match]]:
    """Return the exact matches ``Aligner.align`` cannot extend to ``min_words``, and those ``around`` would reject.

    Both sets are conservative and may be incomplete, so skipping them saves alignments without losing a passage.
    """
    too_short, without_passage = set(), set()
    if len(matches) < MIN_BULK_MATCHES:
        return too_short, without_passage
    max_edit_rate = 1 - min_identity + 1e-9
    shared_words = max_matching_words(words.tolist(), source.tolist())
    params = (
        max_edit_rate,
        max_gap_edits,
        seed_words,
        int(max_edit_rate * 2 * min_words),
        shared_words,
    )
    backward = _RunEqualityIndex(words[::-1], source[::-1])
    forward = _RunEqualityIndex(words, source)
    slack = AlignmentSlack(words, source, max_edit_rate)
    may_recover_left, may_recover_right = (
        partial(slack.may_recover, is_backward) for is_backward in (True, False)
    )
    for batch_start in range(0, len(matches), MATCH_BATCH_SIZE):
        batch = matches[batch_start : batch_start + MATCH_BATCH_SIZE]
        start, end, source_start, source_end, _ = np.array(batch, np.int32).T
        words_needed = min_words - (end - start)
        left, left_ends = _compute_extension_bounds(
            backward,
            may_recover_left,
            len(words) - start,
            len(source) - source_start,
            words_needed,
            *params,
        )
        right, right_ends = _compute_extension_bounds(
            forward, may_recover_right, end, source_end, words_needed, *params
        )
        too_short.update(compress(batch, left + right < words_needed))

        has_passage = np.zeros(len(batch), bool)
        right_edits = np.arange(len(right_ends))[:, None]
        for left_edits in np.flatnonzero((left_ends[:, 0] >= 0).any(axis=1)):
            spans = left_ends[left_edits] + right_ends + (end - start)
            has_passage |= (
                (spans[:, 0] >= min_words)
                & (left_edits + right_edits <= max_edit_rate * spans.max(axis=1))
            ).any(axis=0)
        without_passage.update(compress(batch, ~has_passage))
    return too_short, without_passage


class _RunEqualityIndex:
    """A prefix-doubling index over both texts concatenated. Runs of 1, 2, 4, ... words share a rank only if equal.

    Word IDs are non-negative, so the negative sentinel after each text terminates every matching run.
    """

    def __init__(self, words: np.ndarray, source: np.ndarray):
        self.size = len(words)
        self.source_size = len(source)
        self._numbers = []
        run_keys = np.concatenate([words, [-1], source, [-2]], dtype=np.int64)
        while True:
            ranks = np.unique(run_keys, return_inverse=True)[1]
            run_keys = ranks * len(ranks) + np.roll(ranks, -(1 << len(self._numbers)))
            self._numbers.append(ranks.astype(np.int32))
            if not np.isin(ranks[: self.size], ranks[self.size :], kind="table").any():
                break

    def lengths(
        self,
        places: np.ndarray,
        source_places: np.ndarray,
        mask: np.ndarray,
        limit: int,
    ) -> np.ndarray:
        """Return the common prefix length at each position pair in ``mask``. Counting may stop at or past ``limit``."""
        source_places = source_places + (self.size + 1)
        words = self._numbers[0]
        is_equal = mask & (
            words.take(places, mode="clip") == words.take(source_places, mode="clip")
        )
        doc_pos = places[is_equal]
        source_pos = source_places[is_equal]
        matched = 0
        for level, ranks in reversed(
            list(enumerate(self._numbers[: limit.bit_length()]))
        ):
            matched += (
                ranks.take(doc_pos + matched) == ranks.take(source_pos + matched)
            ) << level
        lengths = np.zeros(places.shape, np.int32)
        lengths[is_equal] = matched
        return lengths


def _compute_extension_bounds(
    index: _RunEqualityIndex,
    may_recover: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray],
    starts: np.ndarray,
    source_starts: np.ndarray,
    words_needed: np.ndarray,
    max_edit_rate: float,
    max_gap_edits: int,
    seed_words: int,
    patience: int,
    shared_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the aligner's wavefront search in bulk, with one row per start position and one column per diagonal.

    Return the maximum extension in words, and the furthest passage endpoint indexed by (edits, text, start position).
    Neither is tracked further once it reaches the ``words_needed`` for its match.
    """
    num_starts = len(starts)
    size = index.size
    source_size = index.source_size
    max_extension = np.zeros(num_starts, np.int32)
    furthest = []
    is_resolved = np.zeros(num_starts, bool)
    best_score, last_end, last_equal, last_gain = np.zeros((4, num_starts), np.int32)
    best_gain = np.zeros(num_starts)
    active = np.arange(num_starts)
    wavefront = np.zeros((num_starts, 1), np.int32)
    for edits in count():
        diags = np.arange(-edits, edits + 1, dtype=np.int32)
        start = starts[active, None]
        source_start = source_starts[active, None] + diags
        is_reached = wavefront >= 0
        offset = np.maximum(wavefront, 0)
        offset += index.lengths(start + offset, source_start + offset, is_reached, size)
        end = start + offset
        source_end = source_start + offset
        min_offset = offset + np.minimum(diags, 0)

        gains = np.where(is_reached, max_edit_rate * min_offset - edits, -1)
        max_gain = gains.max(axis=1)
        # Floating-point rounding breaks ties between equal gains, so keep all tied candidates.
        is_best = gains >= np.maximum(best_gain[active], max_gain)[:, None] - 1e-10
        max_extension[active] = np.maximum(
            max_extension[active], (offset * is_best).max(axis=1)
        )
        best_gain[active], last_gain[active[is_best.any(axis=1)]] = (
            np.maximum(best_gain[active], max_gain),
            edits,
        )

        is_equal = (
            index.lengths(end - 1, source_end - 1, is_reached & (min_offset > 0), 1) > 0
            if edits
            else is_reached
        )
        seed_starts = end - seed_words, source_end - seed_words
        after_seed = (
            index.lengths(
                *seed_starts, is_equal & (min_offset >= seed_words), seed_words
            )
            >= seed_words
        )
        scores = min_offset + (np.abs(diags) - 2 * edits)
        is_end = is_equal & (after_seed | (scores >= best_score[active, None]))
        best_score[active] = np.maximum(
            best_score[active], (scores * is_end).max(axis=1)
        )
        last_equal[active[is_equal.any(axis=1)]] = last_end[
            active[is_end.any(axis=1)]
        ] = edits
        ends = np.where(is_end, offset, UNREACHED)
        furthest.append(np.full((2, num_starts), UNREACHED, np.int32))
        furthest[-1][:, active] = ends.max(axis=1), (ends + diags).max(axis=1)

        has_source = source_end < source_size
        advanced = np.where(is_reached & (end < size), offset + 1, -1)
        wavefront = np.full((len(active), len(diags) + 2), -1, np.int32)
        wavefront[:, :-2] = advanced
        np.maximum(
            wavefront[:, 1:-1],
            np.where(has_source, advanced, -1),
            out=wavefront[:, 1:-1],
        )
        np.maximum(
            wavefront[:, 2:],
            np.where(is_reached & has_source, offset, -1),
            out=wavefront[:, 2:],
        )

        # A passage cannot match more words than the texts share, which caps its edit budget.
        is_within_budget = (1 - max_edit_rate) * (
            edits + 1
        ) <= max_edit_rate * shared_words
        may_end = is_within_budget & (
            edits < np.minimum(last_end + patience, last_equal + max_gap_edits)
        )
        is_resolved |= (furthest[-1][0] >= words_needed) & (
            edits <= max_edit_rate * furthest[-1].max(axis=0)
        )
        if edits >= LONG_SEARCH_EDITS and (may_end & ~is_resolved)[active].any():
            is_resolved[active] |= ~(
                is_reached & may_recover(start, offset, diags, edits)
            ).any(axis=1)
        may_gain = (edits < last_gain + max_gap_edits) & (max_extension < words_needed)
        should_continue = ((may_end & ~is_resolved) | may_gain)[active]
        active = active[should_continue]
        wavefront = wavefront[should_continue]
        if not len(active):
            return max_extension, np.array(furthest)
