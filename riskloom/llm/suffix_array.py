"""Suffix array over one shard of documents, with vectorized search for many word sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.words import TokenizedTexts, is_run_start

NO_WORD = -1


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` words match the suffix array range ``[low, high)``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Word-level suffix array over a batch of texts, sorted by at least the first ``depth`` words.

    Each text ends in a unique sentinel token, so matches never cross text boundaries. ``order``
    holds the sorted positions, which ``locate`` maps to a text index and a word offset.
    """

    def __init__(self, words: TokenizedTexts, depth: int):
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self._tokens = np.insert(
            words.ids.astype(np.int64), words.bounds[1:], sentinels
        )
        self._text_starts = words.bounds[:-1] + np.arange(len(words.counts))
        self.order = _sort_suffixes(self._tokens, depth)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's text index and its word offset within that text."""
        text_indices = np.searchsorted(self._text_starts, positions, "right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def search(self, query_tokens: np.ndarray) -> Iterator[SuffixMatches]:
        """Narrow the match range of every query suffix one word at a time, until none matches.

        ``query_tokens`` holds word ids, with ``NO_WORD`` for unknown words and after each text.
        """
        suffixes = np.flatnonzero(query_tokens != NO_WORD)
        length = 0
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        while len(suffixes):
            targets = query_tokens[suffixes + length]
            low = self._first_at_least(low, high, length, targets)
            high = self._first_at_least(low, high, length, targets + 1)
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            yield SuffixMatches(length, suffixes, low, high)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Run a lower-bound binary search in ranges whose suffixes share ``offset`` leading words."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._tokens[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane 2007)."""
    size = len(tokens)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.append(tokens + 1, 0)
    prefix_len = 1
    while len(tied) and prefix_len < max(depth, 2):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + prefix_len, size)]
        key_order = keys.argsort()
        suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_len = 2 * prefix_len
    return order
