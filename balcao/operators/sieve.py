"""Bloom filter for pruning rows that cannot match a set of keys, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from balcao.session import materialize

# Maximum number of rows a Bloom filter broadcasts. Two million keys give a false positive rate of about 5%.
BLOOM_FILTER_WORDS = 2**18


class BloomFilter:
    """A Bloom filter over a DataFrame's ``keys``, stored as a small table of 64-bit words. Null is a valid key.

    Rows with equal keys always get the same result, so an exact operation on the candidates can skip the other rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._types = {key: df.schema[key].dataType for key in keys}
        hash_expr = f"xxhash64({', '.join(keys)})"
        self._word = expr(f"pmod(shiftright({hash_expr}, 18), {BLOOM_FILTER_WORDS})")
        self._mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        self._words = materialize(
            df.groupBy(self._word.alias("_word")).agg(bit_or(self._mask).alias("_bits"))
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, the complement of :meth:`candidates`."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if any(
            df.schema[key].dataType != data_type
            for key, data_type in self._types.items()
        ):
            raise TypeError(
                f"Both sides must have the same types for {', '.join(self._types)}, to hash alike."
            )
        might_contain = (col("_word") == self._word) & (
            col("_bits").bitwiseAND(self._mask) == self._mask
        )
        return df.join(broadcast(self._words), might_contain, how)
