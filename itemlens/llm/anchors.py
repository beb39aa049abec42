"""Split texts into passages so that identical word windows fall into passages with the same anchor.

A window's *anchor* is the hash of one shorter word n-gram inside it, selected by content alone
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually select the same
n-gram and together form a *passage*. Every window belongs to exactly one passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemlens.kernels.rows import to_list_array
from itemlens.llm.buffers import flatten_to_bytes, mixed, expand_group_indices

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Passages(NamedTuple):
    """Each passage's text index, starting word offset, window count, anchor, and whether the anchor repeats in it."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    has_anchor_twice: np.ndarray


class TokenizedTexts(NamedTuple):
    """Texts stored as a flat array of ``vocabulary`` indices (``numbers``), delimited by ``offsets``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        token_ids = encoded.indices.to_numpy()
        blanks = np.flatnonzero(token_ids == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(token_ids, blanks),
            offsets - np.searchsorted(blanks, offsets),
        )

    def excerpts(
        self, text_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> TokenizedTexts:
        """Extract the given token spans as separate texts."""
        span_ids, positions = expand_group_indices(lengths)
        token_ids = self.numbers[
            (self.offsets[text_ids] + starts)[span_ids] + positions
        ]
        return TokenizedTexts(
            self.vocabulary, token_ids, np.append(0, np.cumsum(lengths))
        )

    def texts(self) -> pa.Array:
        """Decode each text, joining its words with single spaces."""
        token_lists = to_list_array(self.numbers, np.diff(self.offsets))
        words = self.vocabulary.cast(pa.string()).take(token_lists.values)
        return pc.binary_join(pa.ListArray.from_arrays(token_lists.offsets, words), " ")

    def passages(self, window_size: int, ngram_size: int) -> Passages:
        """Group windows of ``window_size`` words by anchor n-gram into passages of at most ``window_size`` windows."""
        hashes = self._stretch_hashes(ngram_size)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(window_size - ngram_size + 1):
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        anchor_positions = (rolling_min & _POSITION_MASK).view(np.int64)
        anchors = hashes[anchor_positions].view(np.int64)

        is_run_start = np.diff(anchors, prepend=0) != 0
        is_run_start[self.offsets[self.offsets < len(is_run_start)]] = True
        starts = np.flatnonzero(is_run_start)
        text_ids = np.searchsorted(self.offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, len(is_run_start))[1:],
            self.offsets[text_ids + 1] - window_size + 1,
        )
        run_ids, chunk_indices = expand_group_indices(
            np.maximum(-((starts - ends) // window_size), 0)
        )
        starts = starts[run_ids] + chunk_indices * window_size
        text_ids = text_ids[run_ids]
        window_counts = np.minimum(ends[run_ids] - starts, window_size)
        has_repeated_anchor = (
            anchor_positions[starts] != anchor_positions[starts + window_counts - 1]
        )
        return Passages(
            text_ids,
            starts - self.offsets[text_ids],
            window_counts,
            anchors[starts],
            has_repeated_anchor,
        )

    def _stretch_hashes(self, ngram_size: int) -> np.ndarray:
        data, offsets = flatten_to_bytes(self.vocabulary)
        byte_hashes = mixed(
            (expand_group_indices(np.diff(offsets))[1] + 1 << 8 | data).view(np.uint64)
        )
        hashes = mixed(
            np.diff(np.append(np.uint64(0), np.cumsum(byte_hashes))[offsets])
        )[self.numbers]
        for shift in _doubling_shifts(ngram_size):
            hashes = mixed(hashes[:-shift]) + hashes[shift:]
        return hashes


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``length`` by repeatedly combining it with a shifted copy."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]
