"""Fuzzy join keys for 64-bit fingerprints, based on the perfect Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, and decodes to that
codeword's 12-bit index. Decoding a word and each of its single-bit flips gives at most six indices.
Two words within distance 2 share one of these variants, and therefore an index. The same holds for
several segments combined, provided each key varies the index of at most one segment.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from itemlens.errors import InvalidInputError

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each of a fingerprint's three segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class KeyLayout(NamedTuple):
    """Specifies which fingerprint segments a key stores verbatim and which it stores as codeword indices."""

    exact: tuple[int, ...]
    decoded: tuple[int, ...]


def build_key_layouts(max_distance: int) -> list[KeyLayout]:
    """Return layouts such that two fingerprints within ``max_distance`` bits share a key in at least one.

    By the pigeonhole principle, two differing bits leave one of the three segments unchanged. With three
    or four differing bits, at most two remain after excluding the segment that differs most.
    """
    if not 0 <= max_distance <= 4:
        raise InvalidInputError("Golay keys cover distances of 0 to 4 bits.")
    other_segments = ((1, 2), (0, 2), (0, 1))
    return [
        KeyLayout((segment,) if max_distance <= 2 else (), decoded)
        for segment, decoded in enumerate(other_segments)
    ]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


class SyndromeDecoder:
    """Finds the codewords near a word using a syndrome lookup table."""

    def __init__(self):
        patterns = (
            bits
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
        # Each syndrome has one error pattern of weight <= 3, listed first, and either five of weight 4 or none.
        counts = np.bincount(compute_syndromes(errors))
        error_indices = (np.cumsum(counts) - counts)[:, None] + np.arange(6) % counts[
            :, None
        ]
        self._errors = errors[np.argsort(compute_syndromes(errors), kind="stable")][
            error_indices
        ]

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word: the nearest, then those at distance 4 (if none, the nearest again)."""
        return (words[:, None] ^ self._errors[compute_syndromes(words)]) >> _CHECK_BITS

    def keys(
        self, fingerprints: np.ndarray, layouts: list[KeyLayout]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each fingerprint with its distinct keys, at most eleven per layout."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        indices = [self.nearby(segment) for segment in segments]
        key_columns = []
        for layout_id, layout in enumerate(layouts):
            base_key = np.full(len(fingerprints), layout_id)
            for segment in layout.exact:
                base_key = base_key << _WORD_BITS | segments[segment]
            for segment in layout.decoded:
                base_key = base_key << _INDEX_BITS | indices[segment][:, 0]
            for slot, segment in enumerate(reversed(layout.decoded)):
                key_columns.append(
                    base_key[:, None]
                    ^ (indices[segment] ^ indices[segment][:, :1]) << slot * _INDEX_BITS
                )
        keys = np.sort(np.hstack(key_columns))
        rows, cols = np.nonzero(np.diff(keys, prepend=-1))
        return fingerprints[rows], keys[rows, cols]
