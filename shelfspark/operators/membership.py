"""A Bloom filter, to drop rows that cannot match before they are shuffled, sorted or hashed."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.conditions import ColumnOrName
from shelfspark.operators.salting import SaltedJoin

# Each block has eight 64-bit words, and a key sets one bit per word. At this load the false
# positive rate is about 1%.
KEYS_PER_BLOCK = 48
MAX_BROADCAST_BLOCKS = 2**20

_HASH = "_filter_hash"
_BLOCK = "_filter_block"
_PASSES = "_filter_passes"
_WORD_BIT_MASKS = {
    f"_filter_word{word}": f"shiftleft(1L, int(shiftrightunsigned({_HASH}, {6 * word}) & 63))"
    for word in range(8)
}


class BloomKeyFilter:
    """A blocked Bloom filter over a table's keys, using about eleven bits per key.

    The filter is sized from an approximate distinct count, so the false positive rate is the same
    at any scale. There are no false negatives, but the caller must still join or group on the
    actual key. Build and probe keys must have the same types, and the table is scanned twice.

    Up to ``max_broadcast_blocks`` (by default 64 MB, or 50 million keys), the filter is broadcast
    and probed without a shuffle. A larger filter stays partitioned by block, and probing it takes
    one shuffle join, with hot keys salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: ColumnOrName,
        max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    ):
        (approx_key_count,) = rows.agg(
            F.approx_count_distinct(F.xxhash64(*keys))
        ).first()
        self.blocks = max(1, ceil(approx_key_count / KEYS_PER_BLOCK))
        self.is_partitioned = self.blocks > max_broadcast_blocks
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _WORD_BIT_MASKS.items()
        )
        self._words = self._place(rows, keys).groupBy(_BLOCK).agg(*word_aggs)

    def mark(self, rows: DataFrame, flag_col: str, *keys: ColumnOrName) -> DataFrame:
        """Add the boolean ``flag_col``, which is false only for keys that are definitely absent."""
        probe_df = self._place(rows, keys)
        if self.is_partitioned:
            joined_df = SaltedJoin.sampled(probe_df, _BLOCK).attach(
                probe_df, self._words, "left"
            )
        else:
            joined_df = probe_df.join(F.broadcast(self._words), _BLOCK, "left")
        return joined_df.withColumn(flag_col, _all_bits_set()).drop(
            _HASH, _BLOCK, *_WORD_BIT_MASKS
        )

    def keep(self, rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Return the rows whose keys may be present in the filter."""
        return self.mark(rows, _PASSES, *keys).where(_PASSES).drop(_PASSES)

    def _place(self, rows: DataFrame, keys: tuple[ColumnOrName, ...]) -> DataFrame:
        hashed_df = rows.withColumn(_HASH, F.xxhash64(*keys))
        return hashed_df.withColumn(_BLOCK, F.pmod(F.xxhash64(_HASH), self.blocks))


def _all_bits_set() -> Column:
    predicate = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _WORD_BIT_MASKS.items()
    )
    return F.expr(f"coalesce({predicate}, false)")
