"""A Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives from
the universe, the third stores the members that pass the second, and so on until a level has no
false positives. A key is a member if it passes an odd number of levels before being rejected.

Each level is sized to yield no more false positives than it has keys, so the cascade grows with the member
count but only logarithmically with the universe. Bits are set and tested on the executors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, expr

from itemlens.errors import InvalidInputError
from itemlens.llm.buffers import mixed
from itemlens.staging import Staged, stage

# Enough for 100 million member keys.
MAX_BYTES = 256 << 20
_MAX_LEVELS = 64
_MAX_FALSE_POSITIVE_RATE = 1 / 64


def digest(key: str) -> str:
    """Return a SQL expression for the 128-bit hash of a key."""
    return f"named_struct('low', xxhash64({key}), 'high', xxhash64(1, {key}))"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its index in the cascade, number of hashes per key, and bit array of 64-bit words."""

    number: int
    probes: int
    words: Broadcast

    @classmethod
    def of(
        cls,
        keys: Staged,
        level_index: int,
        false_positive_rate: float,
        remaining_bytes: int,
    ) -> "Level":
        """Build a filter containing every ``digest`` in ``keys``, sized for the target ``false_positive_rate``."""
        num_hashes = math.ceil(-math.log2(false_positive_rate))
        num_words = max(math.ceil(keys.rows * num_hashes / math.log(2) / 64), 1)
        if 8 * num_words > remaining_bytes:
            raise InvalidInputError(
                f"A list of {keys.rows} keys needs over {MAX_BYTES} bytes; apply it in parts."
            )

        @arrow_udf("array<bigint>")
        def hash_to_positions(digests: pa.Array) -> pa.Array:
            positions = _bit_positions(
                *_split_digests(digests), level_index, num_hashes, num_words
            ).astype(np.int64)
            return pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * num_hashes, positions.ravel()
            )

        bits_df = keys.frame.select(explode(hash_to_positions("digest")).alias("place"))
        masks = (
            bits_df.groupBy(expr("place DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[masks[0].to_numpy()] = masks[1].to_numpy()
        return cls(
            level_index,
            num_hashes,
            keys.spark.sparkContext.broadcast(words.view(np.uint64)),
        )

    def accepts(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return whether each digest has all of its bits set in the filter."""
        words = self.words.value
        positions = _bit_positions(low, high, self.number, self.probes, len(words))
        return (words[positions >> 6] >> (positions & 63) & 1).all(1)


@dataclass(frozen=True)
class Cascade:
    """A membership test that is exact for keys in the universe it was built from."""

    levels: tuple[Level, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_fpp: float = _MAX_FALSE_POSITIVE_RATE,
    ) -> "Cascade":
        """Build a cascade from two ``digest`` columns. Duplicates are allowed, and the universe may include members.

        The universe is scanned twice, but only the keys that pass the first level are shuffled.
        """
        included = stage(members_df.select("digest").distinct())
        excluded_df = universe_df.select("digest")
        num_excluded = excluded_df.selectExpr(
            "approx_count_distinct(digest.low)"
        ).first()[0]
        levels = []
        while included.rows:
            if len(levels) == _MAX_LEVELS:
                raise InvalidInputError(
                    f"A mistake rate of {max_fpp} is too high for the cascade to end."
                )
            false_positive_rate = min(included.rows / max(num_excluded, 1), max_fpp)
            remaining_bytes = MAX_BYTES - sum(
                level.words.value.nbytes for level in levels
            )
            levels.append(
                Level.of(included, len(levels), false_positive_rate, remaining_bytes)
            )
            false_positives_df = excluded_df.where(
                cls((levels[-1],)).contains(array("digest"))[0]
            )
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().exceptAll(
                    included.frame
                )
            included, excluded_df, num_excluded = (
                stage(false_positives_df),
                included.frame,
                included.rows,
            )
        return cls(tuple(levels))

    def contains(self, digests: Column) -> Column:
        """Return a membership flag for each digest in a non-null array column."""

        @arrow_udf("array<boolean>")
        def is_member(digest_lists: pa.Array) -> pa.Array:
            low, high = _split_digests(digest_lists.flatten())
            membership = np.zeros(len(low), bool)
            candidates = np.arange(len(low))
            for level in self.levels:
                candidates = candidates[
                    level.accepts(low[candidates], high[candidates])
                ]
                membership[candidates] ^= True
            offsets = digest_lists.offsets.to_numpy()
            return pa.ListArray.from_arrays(offsets - offsets[0], membership)

        return is_member(digests)


def _split_digests(digests: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in digests.flatten()]


def _bit_positions(
    low: np.ndarray, high: np.ndarray, level_index: int, num_hashes: int, num_words: int
) -> np.ndarray:
    """Return bit positions with shape (key, hash), using different salts for each level."""
    salts = mixed(
        np.arange(num_hashes, dtype=np.uint64) + np.uint64(1 + (level_index << 8))
    )
    return mixed(mixed(low[:, None] + salts) ^ high[:, None]) % np.uint64(
        64 * num_words
    )
