"""A compressed FM-index over the word ids of one shard (Ferragina and Manzini, 2000).

The index stores neither the texts nor their suffix array. It holds the longest common prefix (LCP)
array and the Burrows-Wheeler transform. The transform is stored in a wavelet tree that gives frequent
words short paths, so each word takes about its entropy in bits. All methods are vectorized, with one
query per array element.
"""

import numpy as np

_END_OF_TEXT = 0


class BitVector:
    """A packed bit vector with a precomputed rank at the start of each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self.words)
        self.before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_masks = ~(-1 << (positions & 63))
        return self.before.take(word_indices) + np.bitwise_count(
            self.words.take(word_indices) & low_masks.view(np.uint64)
        )


class WaveletTree:
    """A wavelet tree over symbols below ``alphabet_size``. Each node splits its symbol range evenly by frequency."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        alphabet_size = max(alphabet_size, 2)
        self.smaller = np.append(
            0, np.cumsum(np.bincount(symbols, minlength=alphabet_size))
        )
        # Give unused symbols a small weight, so that a long run of them does not degenerate into a chain.
        weights = 4 * self.smaller + np.arange(alphabet_size + 1)
        low = np.array([0])
        high = np.array([alphabet_size])
        num_nodes = 1
        levels = []
        while len(low):
            splits = np.searchsorted(weights, (weights[low] + weights[high]) // 2).clip(
                low + 1, high - 1
            )
            sizes = self.smaller[high] - self.smaller[low]
            bits = symbols >= np.repeat(splits.astype(symbols.dtype), sizes)
            low = np.append(low, splits)
            high = np.append(splits, high)
            is_internal = high - low > 1
            children = (
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, 0)
                .reshape(2, -1)
                .T
            )
            levels.append((splits, sizes, children.ravel(), bits))
            symbols = np.append(symbols.compress(~bits), symbols.compress(bits))
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            num_nodes = num_nodes + np.count_nonzero(is_internal)
        splits, sizes, children, bits = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self.splits = np.int32(splits)
        self.children = np.int32(children)
        self.offsets = np.cumsum(sizes) - sizes
        self.ones_before = self.bits.rank(self.offsets)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before every position in the corresponding column of ``positions``."""
        ranks, active, nodes = (
            np.empty_like(positions),
            np.arange(len(symbols)),
            np.zeros(len(symbols), np.intp),
        )
        while len(active):
            goes_right = symbols >= self.splits.take(nodes)
            ones = self.bits.rank(
                positions + self.offsets.take(nodes)
            ) - self.ones_before.take(nodes)
            positions, nodes = np.where(
                goes_right, ones, positions - ones
            ), self.children.take(2 * nodes + goes_right)
            if not nodes.all():
                finished, pending = np.flatnonzero(nodes == 0), np.flatnonzero(nodes)
                ranks[:, active.take(finished)] = positions.take(finished, 1)
                active, nodes, symbols, positions = (
                    arr.take(pending, -1) for arr in (active, nodes, symbols, positions)
                )
        return ranks


class LcpTree:
    """A range-minimum segment tree over the LCP array."""

    def __init__(self, lengths: np.ndarray):
        self.rows = len(lengths)
        self.leaves = 1 << len(lengths).bit_length()
        self.minima = np.zeros(
            2 * self.leaves, np.min_scalar_type(lengths.max(initial=0))
        )
        self.minima[self.leaves :][: self.rows] = lengths
        for width in (
            self.leaves >> level for level in range(1, self.leaves.bit_length())
        ):
            children = self.minima[2 * width : 4 * width]
            self.minima[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent of each suffix interval: that of the string's longest prefix with more occurrences.

        The second array holds the lengths of those prefixes.
        """
        lengths = self.minima[intervals + self.leaves].max(axis=0)
        parents = np.zeros_like(intervals) + [[0], [self.rows]]
        non_root = np.flatnonzero(lengths)
        for side, step in enumerate((-1, 1)):
            parents[side, non_root] = self._nearest_below(
                intervals[side, non_root], lengths[non_root], step
            )
        return parents, lengths

    def _nearest_below(
        self, rows: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        nodes = rows + self.leaves
        active = np.arange(len(rows))
        while len(active := active[self.minima[nodes[active]] >= thresholds[active]]):
            adjacent = nodes[active] + step
            nodes[active] = adjacent >> (adjacent & 1 == (step < 0))
        active = np.arange(len(rows))
        while len(active := active[nodes[active] < self.leaves]):
            near_child = 2 * nodes[active] + (step < 0)
            nodes[active] = near_child + step * (
                self.minima[near_child] >= thresholds[active]
            )
        return nodes - self.leaves


class FmIndex:
    """An FM-index over texts concatenated in ``words`` (ids below ``vocab_size``) and delimited by ``offsets``.

    A text flagged in ``is_repeated`` is stored once but counted twice.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        vocab_size: int,
        is_repeated: np.ndarray,
    ):
        symbols = np.insert(words.astype(np.int32) + 1, offsets[1:], _END_OF_TEXT)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(symbols)
        self.transform = WaveletTree(symbols[suffix_array - 1], vocab_size + 1)
        self.prefixes = LcpTree(lcp)
        self.repeated = BitVector(
            np.repeat(is_repeated, np.diff(offsets) + 1)[suffix_array]
        )

    def extend(self, intervals: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Run one backward search step: prepend a word to each pattern and return the new intervals (two rows)."""
        return self.transform.smaller.take(words + 1) + self.transform.rank(
            words + 1, intervals
        )

    def occurrences(self, intervals: np.ndarray) -> np.ndarray:
        """Count the occurrences of each interval's pattern."""
        starts, ends = intervals + self.repeated.rank(intervals)
        return ends - starts

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, least: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match that starts at each query word and occurs at least ``least`` times.

        All texts are scanned together, right to left (Ohlebusch et al., 2010). If a word cannot be
        prepended to the current match, the match is shortened and the word is retried.
        """
        statistics = np.zeros(len(words), np.int32)
        has_words = np.diff(offsets) > 0
        starts, positions = offsets[:-1][has_words], offsets[1:][has_words] - 1
        lengths = np.zeros(len(positions), np.int64)
        intervals = lengths + [[0], [self.prefixes.rows]]
        while len(positions):
            extended = self.extend(intervals, words[positions])
            is_match = self.occurrences(extended) >= least
            should_advance = is_match | (lengths == 0)
            lengths += 1
            extended[:, ~is_match], lengths[~is_match] = self.prefixes.enclosing(
                intervals[:, ~is_match]
            )
            statistics[positions] = lengths
            positions = positions - should_advance
            active = np.flatnonzero(positions >= starts)
            starts, positions, lengths, intervals = (
                arr.take(active, -1) for arr in (starts, positions, lengths, extended)
            )
        return statistics


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Each end-of-text marker is treated as a distinct symbol."""
    is_end = symbols == _END_OF_TEXT
    ranks = np.where(
        is_end, np.cumsum(is_end), symbols + np.count_nonzero(is_end)
    ).astype(np.int32)
    suffix_array = np.argsort(ranks)
    is_group_start = np.zeros(len(symbols), bool)
    rank_history = []
    while not is_group_start.all():
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes = suffix_array[tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks.take(
            suffixes + (1 << len(rank_history)), mode="clip"
        )
        sort_order = np.argsort(keys)
        suffix_array[tied], is_group_start[tied] = (
            suffixes[sort_order],
            np.diff(keys[sort_order], prepend=-1) != 0,
        )
        rank_history.append(ranks)
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start[tied])

    lcp = np.zeros(len(symbols), np.int64)
    for level, ranks in reversed(list(enumerate(rank_history))):
        lcp[1:] += (
            ranks[suffix_array[:-1] + lcp[1:]] == ranks[suffix_array[1:] + lcp[1:]]
        ) * (1 << level)
    return suffix_array, lcp
