"""A word-level suffix array over one shard of training text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from stallbook.llm.words import Words

_ABSENT = -1


class Matches(NamedTuple):
    """Query suffixes whose first `length` words occur in the shard at `SuffixArray.positions[low:high]`."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array whose `positions` holds the starting word index of each suffix, in sorted suffix order.

    Each text ends with a unique sentinel, so matches cannot cross text boundaries.
    """

    def __init__(self, words: Words):
        dict_encoded = words.spellings().dictionary_encode()
        num_texts = len(words.bounds) - 1
        self._dictionary = dict_encoded.dictionary
        self._first_word = num_texts
        self._symbols = np.insert(
            dict_encoded.indices.to_numpy() + num_texts,
            words.bounds[1:],
            np.arange(num_texts),
        )
        self._order = sort_suffixes(self._symbols)
        self.positions = (np.cumsum(self._symbols >= num_texts) - 1)[self._order]

    def search(self, queries: Words, max_exhaustive_length: int) -> Iterator[Matches]:
        """Binary-search every suffix of `queries`, narrowing its range one word at a time until it is empty.

        All matches of up to `max_exhaustive_length` words are reported. Beyond that, a suffix is pruned once it only
        occurs inside matches of the preceding suffix, which keeps the search linear for long matches.
        """
        word_ids = pc.index_in(queries.spellings(), self._dictionary)
        symbols = pc.add(word_ids, self._first_word).fill_null(_ABSENT).to_numpy()
        words_left = np.repeat(queries.bounds[1:], queries.counts()) - np.arange(
            len(queries)
        )
        suffixes = np.flatnonzero(symbols != _ABSENT)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self._order))
        length = 0
        while len(suffixes):
            targets = np.where(
                words_left[suffixes] > length,
                symbols.take(suffixes + length, mode="clip"),
                _ABSENT,
            )
            occurrences = high - low
            low = self._first_not_below(targets, length, low, high)
            high = self._first_not_below(targets + 1, length, low, high)
            length += 1
            is_active = low < high
            if length > max_exhaustive_length:
                is_active[1:] &= (np.diff(suffixes) != 1) | (
                    (high - low)[:-1] != occurrences[1:]
                )
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]
            yield Matches(length, suffixes, low, high)

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each target symbol in its range of suffixes sharing a prefix of length `depth`."""
        low, high = low.copy(), high.copy()
        active_ranges = np.flatnonzero(low < high)
        while len(active_ranges):
            middle = (low[active_ranges] + high[active_ranges]) >> 1
            is_below = (
                self._symbols[self._order[middle] + depth] < targets[active_ranges]
            )
            low[active_ranges[is_below]] = middle[is_below] + 1
            high[active_ranges[~is_below]] = middle[~is_below]
            active_ranges = active_ranges[low[active_ranges] < high[active_ranges]]
        return low


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling and return their start indices. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied, so typical prose needs just two or three passes.
    """
    order = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied, prefix_length = order.copy(), 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] << 32 | rank.take(starts + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        starts = starts[sort_indices]
        keys = keys[sort_indices]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return order
