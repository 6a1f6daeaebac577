"""A Bloom filter as a column expression, used to prune non-matching rows before a join."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    get,
    getbit,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from nightporter.sources.scratch import materialize

_NUM_HASHES = 3
_MAX_WORDS = 1 << 17


def _bit_positions(value: Column, num_words: int) -> list[tuple[Column, Column]]:
    hashes = [xxhash64(lit(seed), value) for seed in range(_NUM_HASHES)]
    return [
        (pmod(h, num_words).cast("int"), shiftrightunsigned(h, 58).cast("int"))
        for h in hashes
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A callable membership test backed by ``cells``, an array of ``size`` 64-bit words.

    ``cells`` is a scalar subquery. A literal would be repeated for every use in every plan
    description, all of which are held in driver memory. Spark does not allow subqueries inside
    lambdas: select ``cells`` as a column first, and pass that column to the call.
    """

    cells: Column
    size: int

    def __call__(self, value: Column, cells: Column | None = None) -> Column:
        cells, positions = self.cells if cells is None else cells, _bit_positions(
            value, self.size
        )
        return reduce(
            and_, [getbit(get(cells, index), bit) == 1 for index, bit in positions]
        )


def build_bloom_filter(keys: DataFrame, max_words: int = _MAX_WORDS) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame, for testing values of the same type.

    Allocates one 64-bit word per key, up to ``max_words``. Additional keys raise the false positive
    rate, so an exact join must follow. ``keys`` is read twice.
    """
    num_words = max(1, min(keys.count(), max_words))
    positions = inline(
        array(*[struct(*pos) for pos in _bit_positions(keys[0], num_words)])
    )
    bit_masks = keys.select(positions.alias("cell", "bit")).selectExpr(
        "cell", "shiftleft(1L, bit) bits"
    )
    zero_words = keys.sparkSession.range(0, num_words, 1, 1).selectExpr("int(id)", "0L")
    words = (
        bit_masks.union(zero_words).groupBy("cell").agg(bit_or("bits").alias("bits"))
    )
    bit_array = words.selectExpr(
        "sort_array(collect_list(struct(cell, bits))).bits cells"
    )
    return BloomFilter(materialize(bit_array).scalar(), num_words)
