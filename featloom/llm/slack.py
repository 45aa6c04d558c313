"""Upper bounds on alignment slack (unused edit budget), used to prune searches that can no longer succeed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# Most searches terminate within this many edits, which is cheaper than comparing all pairs of words.
LONG_SEARCH_EDITS = 40
ROUNDING_TOLERANCE = 1e-6


class AlignmentSlack:
    """Bounds alignment slack: ``max_edit_ratio`` times the longer side's length, minus the edit count.

    A valid passage has non-negative slack. Two texts that each repeat a variant of the same line can stay similar
    throughout without ever meeting the threshold. A search over them keeps losing slack, and can be pruned once the
    best preceding and following alignments cannot cover the deficit.
    """

    def __init__(
        self, words: Sequence[int], source: Sequence[int], max_edit_ratio: float
    ):
        self._words = words
        self._source = source
        self._edit_share = max_edit_ratio

    def may_recover(
        self,
        is_backward: bool,
        start: np.ndarray | int,
        length: np.ndarray,
        diagonal: np.ndarray,
        edits: int,
    ) -> np.ndarray:
        """Check whether a partial alignment could still be part of a valid passage.

        It aligns ``length`` words from ``start`` with ``length + diagonal`` source words at a cost of ``edits``.
        In a backward search, positions are counted from the end of the text.
        """
        prefix_slack = self._most[is_backward]
        suffix_slack = self._most[not is_backward][::-1]
        slack = self._edit_share * (length + np.maximum(diagonal, 0)) - edits
        return (
            prefix_slack[start] + slack + suffix_slack.take(start + length, mode="clip")
            >= -ROUNDING_TOLERANCE
        )

    @cached_property
    def _most(self) -> list[np.ndarray]:
        words = np.asarray(self._words)
        source = np.asarray(self._source)
        return [
            _max_slack(words[::step], source[::step].copy(), self._edit_share)
            for step in (1, -1)
        ]


def _max_slack(
    words: np.ndarray, source: np.ndarray, max_edit_ratio: float
) -> np.ndarray:
    """Return the maximum slack of any alignment ending at each position in ``words``, over all source positions.

    Runs a single-row local alignment for two cases, treating each text as the longer side.
    """
    word_cost = np.array([[1 - max_edit_ratio], [1]])
    source_costs = word_cost[::-1] * np.arange(len(source) + 1)
    row = np.zeros((2, len(source) + 1))
    max_slack = np.zeros(len(words) + 1)
    for position, word in enumerate(words, 1):
        diagonal_scores = row[:, :-1] + (max_edit_ratio - (source != word))
        row = np.maximum(row - word_cost, 0)
        np.maximum(row[:, 1:], diagonal_scores, out=row[:, 1:])
        row = np.maximum.accumulate(row + source_costs, axis=1) - source_costs
        max_slack[position] = row.max()
    return max_slack
