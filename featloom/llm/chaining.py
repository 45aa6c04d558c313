"""Collinear chaining and alignment of the matches between one document segment and one source."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import count, islice, product
from typing import NamedTuple

import numpy as np

from featloom.llm.slack import LONG_SEARCH_EDITS, AlignmentSlack

Words = Sequence[int]
# A candidate passage endpoint, as (document words, source words, edits) counted from the edge of a match.
Endpoint = tuple[int, int, int]


class Match(NamedTuple):
    """An alignment of document words ``start..end`` to ``source_start..source_end`` with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def columns(self) -> int:
        """The length of the longer of the two spans."""
        return max(self.end - self.start, self.source_end - self.source_start)


class MaxFenwickTree:
    """A Fenwick tree of ``(score, index)`` entries for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def offer(self, place: int, entry: tuple[float, int]) -> None:
        """Insert an entry at the zero-based position ``place``."""
        place += 1
        while place < len(self._tree) and entry > self._tree[place]:
            self._tree[place] = entry
            place += place & -place

    def best_before(self, place: int) -> tuple[float, int]:
        """Return the maximum entry in ``0..place - 1``, or an entry with index -1 if there is none."""
        best = self._tree[0]
        while place:
            best = max(best, self._tree[place])
            place -= place & -place
        return best


def chain_matches(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition the matches into collinear chains, highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The gap cost
    separates into one term for the earlier match and one for the later. A single sweep over the document thus finds
    each match's best predecessor as a prefix maximum over the source ends of the matches that have already ended.
    """
    indices = range(len(matches))
    source_ends = sorted({match.source_end for match in matches})
    tree = MaxFenwickTree(len(source_ends))
    pending = sorted(indices, key=lambda idx: -matches[idx].end)
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for idx in sorted(indices, key=matches.__getitem__):
        match = matches[idx]
        while (earlier := matches[pending[-1]]).end <= match.start:
            adjusted_score = scores[pending[-1]] + gap_cost * (
                earlier.end + earlier.source_end
            )
            tree.offer(
                bisect_left(source_ends, earlier.source_end),
                (adjusted_score, pending.pop()),
            )
        adjusted_score, predecessor = tree.best_before(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores[idx] = match.end - match.start + max(gain, 0)
        predecessors[idx] = predecessor if gain > 0 else -1

    chains, unassigned = [], set(indices)
    for idx in sorted(indices, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        chains += [chain[::-1]] if chain else []
    return chains


def max_matching_words(words: Words, source: Words) -> int:
    """Return an upper bound on the number of matching words in any alignment of the two texts."""
    doc_counts = Counter(words)
    source_counts = Counter(source)
    return sum(
        min(doc_counts[word], source_counts[word])
        for word in doc_counts.keys() & source_counts.keys()
    )


class _Wavefront(NamedTuple):
    """Endpoints with the same edit count. ``furthest`` is their element-wise maximum."""

    ends: list[Endpoint]
    furthest: Endpoint


class _ExtensionState:
    """The endpoints found so far on one side of a match, each scored as its longer span minus twice its edits."""

    def __init__(
        self,
        words: Words,
        source: Words,
        start: int,
        source_start: int,
        ends: Iterator[list[Endpoint]],
    ):
        self._origin = (words, source, start, source_start)
        self._ends = ends
        self.levels = []
        self.score = 0
        self.is_open = True

    def advance(self) -> list[_Wavefront]:
        """Advance by one edit and return the new wavefront in a list, which is empty if there are no endpoints."""
        endpoints = next(self._ends, None) if self.is_open else None
        self.is_open = endpoints is not None
        if not endpoints:
            return []
        furthest = tuple(map(max, zip(*endpoints)))
        self.levels.append(_Wavefront(endpoints, furthest))
        self.score = max(self.score, max(furthest[:2]) - 2 * furthest[2])
        return self.levels[-1:]

    def hope(self, edits: int) -> int:
        """Return an upper bound on the score with at least ``edits`` edits, as every word is shared or edited."""
        return self._shared - edits

    @cached_property
    def _shared(self) -> int:
        words, source, start, source_start = self._origin
        return max_matching_words(words[start:], source[source_start:])


class Aligner:
    """Turns chains of exact matches between two word sequences into passages, counting their edits."""

    def __init__(
        self, words: Words, source: Words, min_identity: float, max_gap_edits: int
    ):
        self._words, self._source = words, source
        self._reversed = words[::-1], source[::-1]
        self._edit_share = 1 - min_identity + 1e-9
        self._max_gap_edits = max_gap_edits
        self._slack = AlignmentSlack(words, source, self._edit_share)

    def align(self, chain: Sequence[Match]) -> Iterator[Match]:
        """Yield the passages along a chain, splitting at each gap that would drop identity below the minimum."""
        passage = self.extend(chain[0], self._max_gap_edits, 0)
        for match in chain[1:]:
            if match.end <= passage.end:
                continue
            passage = self._bridge(passage, match) or self.extend(
                passage, 0, self._max_gap_edits
            )
            if match.end > passage.end:
                yield passage
                passage = self.extend(match, self._max_gap_edits, 0)
        yield self.extend(passage, 0, self._max_gap_edits)

    def extend(
        self, match: Match, left_patience: int = 0, right_patience: int = 0
    ) -> Match:
        """Extend a match in both directions while the added words outweigh the edits. Each side stops once its
        patience (edits without improvement) runs out, so a patience of 0 adds only matching words.
        """
        reversed_starts = (
            len(self._words) - match.start,
            len(self._source) - match.source_start,
        )
        left = self._best_reach(*self._reversed, *reversed_starts, left_patience)
        right = self._best_reach(
            self._words, self._source, match.end, match.source_end, right_patience
        )
        edits = match.edits + left[2] + right[2]
        source_span = match.source_start - left[1], match.source_end + right[1]
        return Match(match.start - left[0], match.end + right[0], *source_span, edits)

    def around(self, match: Match, min_words: int, seed_words: int) -> Match | None:
        """Return the best passage of at least ``min_words`` words that contains an exact match, or None.

        Unlike ``align``, which enforces identity at every step, this compares all endpoint pairs, so edits may cluster
        anywhere. Each side extends one edit at a time, and only while its score bound could still beat the best pair.
        """
        reversed_starts = (
            len(self._words) - match.start,
            len(self._source) - match.source_start,
        )
        patience = int(self._edit_share * 2 * min_words)
        left_state, right_state = (
            _ExtensionState(*args, self._ends(*args, seed_words, patience))
            for args in (
                (*self._reversed, *reversed_starts),
                (self._words, self._source, match.end, match.source_end),
            )
        )
        best, best_rank = None, (float("-inf"),)

        def is_candidate(left: Endpoint, right: Endpoint) -> bool:
            doc_length = match.columns + left[0] + right[0]
            edits = left[2] + right[2]
            columns = max(doc_length, match.columns + left[1] + right[1])
            is_passage = doc_length >= min_words and edits <= self._edit_share * columns
            return is_passage and (columns - 2 * edits, columns) >= best_rank[:2]

        def prune(
            wavefront: _Wavefront, other: _Wavefront
        ) -> list[tuple[int, Endpoint]]:
            return [
                (idx, end)
                for idx, end in enumerate(wavefront.ends)
                if is_candidate(end, other.furthest)
            ]

        for edits in count():
            wavefront_pairs = list(product(left_state.advance(), right_state.levels))
            wavefront_pairs += product(left_state.levels, right_state.advance())
            for before, after in reversed(wavefront_pairs):
                if not is_candidate(before.furthest, after.furthest):
                    continue
                for (left_idx, left), (right_idx, right) in product(
                    prune(before, after), prune(after, before)
                ):
                    source_span = (
                        match.source_start - left[1],
                        match.source_end + right[1],
                    )
                    passage = Match(
                        match.start - left[0],
                        match.end + right[0],
                        *source_span,
                        left[2] + right[2],
                    )
                    rank = (
                        passage.columns - 2 * passage.edits,
                        passage.columns,
                        -left[2],
                        -left_idx,
                        -right_idx,
                    )
                    if rank > best_rank and is_candidate(left, right):
                        best, best_rank = passage, rank
            for side, other in ((left_state, right_state), (right_state, left_state)):
                if best and side.is_open and edits >= self._max_gap_edits:
                    other_bound = (
                        max(other.score, other.hope(edits + 1))
                        if other.is_open
                        else other.score
                    )
                    side.is_open = (
                        match.columns + side.hope(edits + 1) + other_bound
                        >= best_rank[0]
                    )
            if not (left_state.is_open or right_state.is_open) or (
                edits > self._max_gap_edits and edits >= self._most_edits
            ):
                return best

    @cached_property
    def _most_edits(self) -> int:
        """An upper bound on a passage's edits: every word is shared or edited, however long either text is."""
        shared = max_matching_words(self._words, self._source)
        max_length = max(len(self._words), len(self._source))
        return next(
            edits - 1
            for edits in count(1)
            if edits > self._edit_share * min(shared + edits, max_length)
        )

    def _ends(
        self,
        words: Words,
        source: Words,
        start: int,
        source_start: int,
        seed_words: int,
        patience: int,
    ) -> Iterator[list[Endpoint]]:
        """Yield the candidate endpoints for 0, 1, 2, ... edits: positions after a seed, or where matching words
        offset the preceding edits. Stop ``patience`` edits after the last endpoint, or once no passage with this
        many edits could reach the minimum identity."""
        best_score = last_end = last_equal = 0
        is_backward = words is not self._words
        for edits, wavefront in enumerate(
            _wavefronts(words, source, start, source_start)
        ):
            previous_best, ends = best_score, []
            for diag, offset in wavefront.items():
                end = start + offset
                source_end = source_start + offset + diag
                min_offset = min(offset, offset + diag)
                if edits and not (
                    min_offset and words[end - 1] == source[source_end - 1]
                ):
                    continue
                last_equal = edits
                score = min_offset + abs(diag) - 2 * edits
                suffixes = (
                    words[end - seed_words : end],
                    source[source_end - seed_words : source_end],
                )
                if score >= previous_best or (
                    min_offset >= seed_words and suffixes[0] == suffixes[1]
                ):
                    best_score = max(best_score, score)
                    last_end = edits
                    ends.append((offset, offset + diag, edits))
            yield ends
            if edits >= min(last_end + patience, last_equal + self._max_gap_edits):
                break
            if edits >= LONG_SEARCH_EDITS:
                diags = np.fromiter(wavefront, int)
                offsets = np.fromiter(wavefront.values(), int)
                is_over_budget = edits > self._edit_share * offsets.max()
                if (
                    is_over_budget
                    and not self._slack.may_recover(
                        is_backward, start, offsets, diags, edits
                    ).any()
                ):
                    break

    def _bridge(self, passage: Match, match: Match) -> Match | None:
        if match.source_end <= passage.source_end:
            return None
        words = self._words[passage.end : match.end]
        source = self._source[passage.source_end : match.source_end]
        for edits, wavefront in enumerate(
            islice(_wavefronts(words, source, 0, 0), self._max_gap_edits + 1)
        ):
            if wavefront.get(len(source) - len(words)) == len(words):
                merged = passage._replace(
                    end=match.end,
                    source_end=match.source_end,
                    edits=passage.edits + edits,
                )
                return (
                    self.extend(merged)
                    if merged.edits <= self._edit_share * merged.columns
                    else None
                )
        return None

    def _best_reach(
        self, words: Words, source: Words, start: int, source_start: int, patience: int
    ) -> Endpoint:
        best_score, best = 0.0, (0, 0, 0)
        for edits, wavefront in enumerate(
            _wavefronts(words, source, start, source_start)
        ):
            for diag, offset in wavefront.items():
                if (
                    score := self._edit_share * min(offset, offset + diag) - edits
                ) > best_score:
                    best_score = score
                    best = (offset, offset + diag, edits)
            if edits >= best[2] + patience:
                break
            if not edits and not self._may_gain(
                words, source, start + best[0], source_start + best[1], patience
            ):
                break
        return best

    def _may_gain(
        self, words: Words, source: Words, start: int, source_start: int, patience: int
    ) -> bool:
        """Check for a shared n-gram nearby. Edits improve the score only if a run of matching words follows."""
        ngram_size = min(int(1 / self._edit_share), patience)
        doc_ngrams, source_ngrams = (
            zip(
                *[
                    text[pos + i : pos + i + patience * ngram_size + 1]
                    for i in range(ngram_size)
                ]
            )
            for text, pos in ((words, start), (source, source_start))
        )
        return not ngram_size or not set(doc_ngrams).isdisjoint(source_ngrams)


def _wavefronts(
    words: Words, source: Words, start: int, source_start: int
) -> Iterator[dict[int, int]]:
    """For 0, 1, 2, ... edits, yield the furthest document offset per diagonal (source minus document offset)."""
    remaining = len(words) - start
    source_remaining = len(source) - source_start
    wavefront, is_interior = {0: 0}, True
    while wavefront:
        for diag, offset in wavefront.items():
            limit = (
                remaining
                if remaining + diag < source_remaining
                else source_remaining - diag
            )
            while (
                offset < limit
                and words[start + offset] == source[source_start + offset + diag]
            ):
                offset += 1
            wavefront[diag], is_interior = offset, is_interior and offset < limit
        yield wavefront
        if is_interior:
            # Until the end of either text is reached, every edit is valid on every diagonal.
            advanced = [offset + 1 for offset in wavefront.values()]
            next_offsets = map(
                max, [*advanced, 0, 0], [0, *advanced, 0], [0, 0, *wavefront.values()]
            )
            wavefront = dict(enumerate(next_offsets, next(iter(wavefront)) - 1))
            continue
        next_wavefront = {}
        for diag, offset in wavefront.items():
            has_source = offset + diag < source_remaining
            if offset < remaining:
                if next_wavefront.get(diag - 1, -1) <= offset:
                    next_wavefront[diag - 1] = offset + 1
                if has_source and next_wavefront.get(diag, -1) <= offset:
                    next_wavefront[diag] = offset + 1
            if has_source and next_wavefront.get(diag + 1, -1) < offset:
                next_wavefront[diag + 1] = offset
        wavefront = next_wavefront
