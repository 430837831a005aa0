"""Selective joins accelerated by a blocked Bloom filter (Putze, Sanders and Singler, 2007).

Each key hashes to one 512-bit block and sets one bit in each of its eight words. The filter is stored as one row
per block, so a probe is a single lookup. Only rows that pass the filter are shuffled into the exact hash join.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column, is_true
from ledgermill.session import materialize

BITS_PER_KEY = 16
# Caps the broadcast filter at 32 MiB. Exceeding its capacity only sends more false positives to the exact join.
MAX_BLOCKS = 2**19
_WORD_INDICES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDICES)


def _bit_mask(word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))")


class BloomFilteredTable:
    """A lookup table, exposed as ``rows``, with a Bloom filter on its unique join column ``key``.

    Null keys never match. Probe-side DataFrames may have any schema.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        bits_per_key: int = BITS_PER_KEY,
        max_blocks: int = MAX_BLOCKS,
    ):
        keyed_df = table.filter(F.isnotnull(key)).select(
            F.col(key).alias("key"), F.struct("*").alias("match")
        )
        self._table, metrics = materialize(keyed_df, "keys", keys=F.count("*"))
        self.rows = self._table.select("match.*")
        required_blocks = max(metrics.get("keys", 0) * bits_per_key / _BLOCK_BITS, 1)
        self.block_count = 2 ** min(
            math.ceil(math.log2(required_blocks)), max_blocks.bit_length() - 1
        )
        word_aggs = (F.bit_or(_bit_mask(i)).alias(f"word_{i}") for i in _WORD_INDICES)
        self._blocks = self._placed(self._table).groupBy("block").agg(*word_aggs)

    def _placed(self, keyed_df: DataFrame) -> DataFrame:
        block_index = F.xxhash64(F.lit("block"), "key").bitwiseAND(self.block_count - 1)
        return keyed_df.withColumns(
            {"block": block_index, "bits": F.xxhash64(F.lit("bits"), "key")}
        )

    def _probe(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        join_key = column(key).cast(self._table.schema["key"].dataType)
        hashed_df = self._placed(
            df.select(F.struct("*").alias("row"), join_key.alias("key"))
        )
        all_bits_set = reduce(
            and_,
            (F.col(f"word_{i}").bitwiseAND(_bit_mask(i)) != 0 for i in _WORD_INDICES),
        )
        is_candidate = is_true(all_bits_set & F.isnotnull("key"))
        return hashed_df.join(F.broadcast(self._blocks), "block", "left").select(
            "row", "key", is_candidate.alias("possible")
        )

    def _join(self, probed_df: DataFrame, how: str) -> DataFrame:
        return probed_df.filter("possible").join(
            self._table.hint("shuffle_hash"), "key", how
        )

    def possible(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows that pass the Bloom filter: all true matches plus any false positives."""
        return self._probe(df, key).filter("possible").select("row.*")

    def matching(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Inner join on ``key``, returning the input row as struct ``row`` and the table row as struct ``match``."""
        return self._join(self._probe(df, key), "inner").drop("possible")

    def look_up(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Like :meth:`matching`, but as a left join: ``match`` is null for unmatched rows.

        ``df`` is scanned twice, once for definite misses and once for candidate matches.
        """
        probed_df = self._probe(df, key)
        misses_df = probed_df.filter("NOT possible")
        return (
            self._join(probed_df, "left")
            .unionByName(misses_df, allowMissingColumns=True)
            .drop("possible")
        )

    def lacking(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows whose key isn't in the table (left anti join)."""
        return self.look_up(df, key).filter("match IS NULL").select("row.*")
