"""Deterministic pseudo-random columns derived from a row's key.

Each value is a hash of the seed, a label and the key, so it is stable across repartitioning and
task retries. Different labels produce independent values.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53

# (fixed prefix, start position in the digest, length) for each group of a version 4 UUID.
_UUID_GROUPS = (("", 1, 8), ("", 9, 4), ("4", 14, 3), ("8", 18, 3), ("", 21, 12))


class SeededRandom:
    """Generates reproducible random columns for rows identified by `keys`."""

    def __init__(self, seed: int, *keys: Column | str) -> None:
        self._seed = F.lit(seed).cast("bigint")
        self._keys = keys

    def _bits(self, label: str) -> Column:
        return F.xxhash64(self._seed, F.lit(label), *self._keys)

    def fraction(self, label: str) -> Column:
        """Return a uniform random number in [0, 1)."""
        return (
            F.shiftrightunsigned(self._bits(label), 64 - _MANTISSA_BITS)
            / 2.0**_MANTISSA_BITS
        )

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return F.pmod(self._bits(label), F.lit(high - low + 1)) + low

    def choice(self, label: str, values: Sequence) -> Column:
        """Sample one of `values` uniformly."""
        return F.get(
            F.lit(list(values)), self.integer(label, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, label: str, weights: Mapping) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
            raise ValueError(
                "weights must not be negative, and at least one must be positive"
            )
        cum_weights = list(accumulate(weights.values()))
        sample = self.fraction(label) * cum_weights[-1]
        index = sum(
            ((sample >= bound).cast("int") for bound in cum_weights[:-1]), F.lit(0)
        )
        return F.get(F.lit(list(weights)), index)

    def uuid(self, label: str) -> Column:
        """Return a version 4 UUID whose 120 hashed bits avoid collisions over trillions of rows."""
        digest = F.md5(F.concat_ws("/", self._seed, F.lit(label), *self._keys))
        groups = (
            F.concat(F.lit(prefix), F.substring(digest, *span))
            for prefix, *span in _UUID_GROUPS
        )
        return F.concat_ws("-", *groups)
