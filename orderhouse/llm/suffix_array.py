"""A suffix array over word numbers, in numpy.

Holds one shard of a corpus: the words of several documents, one after the
other, with ``END`` behind each document.
"""

import numpy as np

# Stands between documents; no word has this number.
END = np.int64(np.iinfo(np.int64).min)


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word, the same throughout one Python process."""
    return np.maximum(np.fromiter(map(hash, words), np.int64, len(words)), END + 1)


class SuffixArray:
    """All suffixes of ``words`` in order, by their first ``depth`` words at least."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words = np.append(words, END)
        size = len(self.words)
        order = np.argsort(self.words, kind="stable")
        slots, keys = np.arange(size), self.words[order]
        rank = np.empty(size + 1, np.int64)
        rank[size] = -1
        known = 1
        while True:
            # Equal keys stand next to each other; the first one's slot is the rank of all.
            first = np.append(True, keys[1:] != keys[:-1])
            group = slots[first][np.cumsum(first) - 1]
            rank[order[slots]] = group
            tied = ~first | ~np.append(first[1:], True)
            slots = slots[tied]
            if known >= depth or not len(slots):
                break
            # Double the known length: order ties by the rank of what follows.
            rest = order[slots]
            keys = rank[rest] * (size + 1) + rank[np.minimum(rest + known, size)] + 1
            by_key = np.argsort(keys, kind="stable")
            order[slots], keys = rest[by_key], keys[by_key]
            known *= 2
        self.order = order

    def _compare(self, places: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """-1, 0 or 1: how the text at ``places`` stands to the phrases of equal length."""
        result = np.zeros(len(places), np.int8)
        open_ = np.arange(len(places))
        for i in range(phrases.shape[1]):
            text = self.words[np.minimum(places[open_] + i, len(self.words) - 1)]
            phrase = phrases[open_, i]
            result[open_] = (text > phrase).astype(np.int8) - (text < phrase)
            open_ = open_[text == phrase]
            if not len(open_):
                break
        return result

    def _bound(self, phrases: np.ndarray, after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.order))
        while (low < high).any():
            middle = (low + high) // 2
            order = self._compare(self.order[np.minimum(middle, len(self.order) - 1)], phrases)
            right = ((order < 0) | (after_equal & (order == 0))) & (low < high)
            low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
        return low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases (a row each): the phrase's row and the place in ``words``."""
        low = self._bound(phrases, False)
        there = np.flatnonzero(low < len(self.order))
        there = there[self._compare(self.order[low[there]], phrases[there]) == 0]
        low = low[there]
        counts = self._bound(phrases[there], True) - low
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(there, counts), self.order[np.repeat(low, counts) + inside]
