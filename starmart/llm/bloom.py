"""A bounded-size Bloom filter for pruning unmatched rows before a join's shuffle."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

from starmart.storage.scratch import materialize

# A hash's low bits select one 64-bit word, and the six-bit fields at these offsets select the bits in it.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def _bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    ]
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )


class BloomFilter:
    """A Bloom filter over a materialized table's 64-bit ``key_hash`` values, in at most ``2 ** max_size_log2`` words.

    It has no false negatives. Exceeding its capacity only raises the false positive rate.
    """

    def __init__(
        self,
        table: DataFrame,
        key_hash: Column,
        words_per_key: float,
        max_size_log2: int = 22,
    ):
        self._size = 1 << min(
            int(table.count() * words_per_key).bit_length(), max_size_log2
        )
        by_word = table.groupBy(key_hash.bitwiseAND(self._size - 1).alias("word_no"))
        self._words = materialize(
            by_word.agg(bit_or(_bit_mask(key_hash)).alias("word"))
        )

    def mark(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false only for rows whose key is definitely not in the table."""
        indexed = df.withColumn("word_no", key_hash.bitwiseAND(self._size - 1))
        joined = indexed.join(broadcast(self._words), "word_no", "left")
        mask = _bit_mask(key_hash)
        return joined.withColumn(
            output_col, col("word").bitwiseAND(mask).eqNullSafe(mask)
        ).drop("word_no", "word")

    def to_numpy(self) -> np.ndarray:
        """Collect the filter's words into a dense array for ``probe_bloom_filter``."""
        nonzero_words = self._words.toArrow()
        words = np.zeros(self._size, np.int64)
        words[nonzero_words["word_no"].to_numpy()] = nonzero_words["word"].to_numpy()
        return words


def probe_bloom_filter(words: np.ndarray, key_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit hashes that may be in the filter."""
    probed_words = words.take(key_hashes & (len(words) - 1))
    indices = np.flatnonzero(probed_words != 0)
    for offset in _HASH_BIT_OFFSETS:
        indices = indices[
            (probed_words[indices] >> ((key_hashes[indices] >> offset) & 63)) & 1 == 1
        ]
    return indices
