"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", IEEE S&P 2017).

The first level stores the member keys, the second the non-members that pass the first, the third the members that
pass the second, and so on until a level has no false positives. Lookups are then exact for every key seen at
build time, using a few bits per member. Spark aggregates the bit array of each level, and a lookup is a single
column expression.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from viewtally.workspace import staging

# The first level checks the whole universe, so it targets about 1 false positive in 400. Later levels check few keys.
FIRST_LEVEL_BITS_PER_KEY = 16
LATER_LEVEL_BITS_PER_KEY = 8
MIN_LEVEL_BITS = 4096

_NUM_HASHES = 4


@dataclass(frozen=True)
class _Level:
    number: int
    size: int
    words: Column

    @classmethod
    def of(cls, keys: DataFrame, level_index: int, num_bits: int) -> "_Level":
        """Build a Bloom filter of ``num_bits`` bits from the ``key`` column."""
        positions = keys.select(
            explode(array(*_places(col("key"), level_index, num_bits))).alias("place")
        )
        bitmask = bit_or(expr("shiftleft(1L, int(place % 64))"))
        words = [0] * (num_bits // 64 + 1)
        for index, word in (
            positions.groupBy(shiftright("place", 6)).agg(bitmask).collect()
        ):
            words[index] = word
        # Catalyst constant-folds this into one array literal. Building it from a list of literals would be very slow.
        return cls(
            level_index,
            num_bits,
            split(lit(",".join(map(str, words))), ",").cast("array<bigint>"),
        )

    def passes(self, key: Column) -> Column:
        """Check whether this level might contain the key. False positives are possible, but false negatives are not."""
        bit_checks = [
            getbit(
                self.words[shiftright(position, 6).cast("int")],
                (position % 64).cast("int"),
            )
            == 1
            for position in _places(key, self.number, self.size)
        ]
        return reduce(and_, bit_checks)


class BloomCascade:
    """Distinguishes ``members`` from all other keys in ``universe``. Both must have a non-null ``key`` column.

    The universe may contain duplicates and member keys. Only keys that pass the first level are shuffled. That level
    uses two bytes per member, and no later level may be larger. If a very large universe produces too many false
    positives to meet that limit, the first level is rebuilt at twice the size, reducing them by a factor of 16.
    """

    def __init__(
        self,
        members: DataFrame,
        universe: DataFrame,
        min_level_bits: int = MIN_LEVEL_BITS,
    ):
        key = col("key")
        num_bits = max(members.count() * FIRST_LEVEL_BITS_PER_KEY, min_level_bits)
        with staging(members.sparkSession) as stage:
            while True:
                self.levels = [_Level.of(members, 0, num_bits)]
                false_positives = stage(
                    universe.filter(self.levels[0].passes(key))
                    .distinct()
                    .join(members, "key", "left_anti")
                )
                if (
                    count := false_positives.count()
                ) * LATER_LEVEL_BITS_PER_KEY <= num_bits:
                    break
                num_bits *= 2
            probe_keys = members
            while count:
                level = _Level.of(
                    false_positives,
                    len(self.levels),
                    max(count * LATER_LEVEL_BITS_PER_KEY, min_level_bits),
                )
                self.levels.append(level)
                false_positives, probe_keys = (
                    stage(probe_keys.filter(level.passes(key))),
                    false_positives,
                )
                count = false_positives.count()

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member: it passes the first level and is not a false positive."""
        return reduce(
            lambda is_false_positive, level: level.passes(key) & ~is_false_positive,
            reversed(self.levels),
            lit(False),
        )


def _places(key: Column, level_index: int, num_bits: int) -> list[Column]:
    return [
        pmod(xxhash64(lit(level_index * _NUM_HASHES + seed), key), lit(num_bits))
        for seed in range(_NUM_HASHES)
    ]
