"""A cascade of Bloom filters: exact set membership as a column expression.

The first level holds the listed keys. The second holds the other keys of the universe that pass the
first, the third the listed keys that pass the second, and so on until a level makes no mistake
(Larisch et al., "CRLite", 2017). Only built-in functions are used, to build it and to ask it.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    transform,
    when,
    xxhash64,
)

from dockwise.errors import DockwiseError
from dockwise.runtime import reliable_checkpoint

# A level travels inside the plan. This many 64-bit words are 16 MB, for about ten million keys.
MAX_WORDS = 1 << 21

# Each level costs a few jobs to build, so it is made large enough to shrink the next one a lot.
_MAX_FALSE_POSITIVE_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """One level: the bits in 64-bit words, and the seeds of its hash functions."""

    words: list[int]
    seeds: range

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, first_seed: int
    ) -> Self:
        """Build a filter of the `count` values in the column `key`."""
        size = math.ceil(-count * math.log(error_rate) / math.log(2) ** 2 / 64)
        if size > MAX_WORDS:
            raise DockwiseError(
                f"{count} keys are too many for one cascade; split the list."
            )
        seeds = range(first_seed, first_seed + round(-math.log2(error_rate)))
        positions = transform(
            lit(list(seeds)), lambda seed: _bit_index(col("key"), seed, size)
        )
        bits = keys.select(explode(positions).alias("bit"))
        mask = call_function("shiftleft", lit(1).cast("bigint"), col("bit") % 64)
        words = [0] * size
        for index, word in (
            bits.groupBy(shiftright("bit", 6)).agg(bit_or(mask)).collect()
        ):
            words[index] = word
        return cls(words, seeds)

    def might_hold(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        # Sent as one text, which Catalyst folds into a constant array.
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_set(seed: Column) -> Column:
            bit = _bit_index(key, seed, len(self.words))
            return getbit(words[shiftright(bit, 6)], bit % 64) == 1

        return forall(lit(list(self.seeds)), is_set)


def _bit_index(key: Column, seed: Column, words: int) -> Column:
    return pmod(xxhash64(seed, key), lit(64 * words)).cast("int")


@dataclass(frozen=True)
class BloomFilterCascade:
    """Levels that alternately hold listed keys and the false positives of the level before."""

    levels: list[BloomFilter]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> Self:
        """Build from distinct listed keys and every key that will be asked, each a column `key`.

        The universe may repeat keys. It is scanned twice; only what passes the first level is
        shuffled, once for each task that sees it.
        """
        levels: list[BloomFilter] = []
        held, others = listed, universe
        other_count = universe.agg(approx_count_distinct("key")).first()[0]
        while count := held.count():
            error_rate = min(_MAX_FALSE_POSITIVE_RATE, count / max(other_count, 1))
            first_seed = levels[-1].seeds.stop if levels else 0
            levels.append(BloomFilter.of(held, count, error_rate, first_seed))
            passing = others.where(levels[-1].might_hold(col("key"))).distinct()
            held, others, other_count = (
                reliable_checkpoint(passing.exceptAll(held)),
                held,
                count,
            )
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed. The first level that lacks the key decides."""
        answer = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            answer = when(level.might_hold(key), answer).otherwise(depth % 2 == 1)
        return answer
