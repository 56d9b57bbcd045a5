"""Size estimation for tables and key sets, so that only data known to be small is broadcast."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Up to this many keys are pushed down as an IN filter; larger sets are pushed down as a range filter.
_MAX_PUSHDOWN_KEYS = 500

# The Bloom filter is a table of 64-bit words. Hitting the size cap only sends more false positives to the exact join.
_KEYS_PER_WORD, _MAX_WORDS = 4, 2**19


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether all that ``rows`` is computed from is within ``spark.sql.autoBroadcastJoinThreshold``.

    This starts no job, and an unknown size counts as huge. Spark's estimate of ``rows`` itself is not used, because it
    takes every array for a single value.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return n_bytes <= _get_broadcast_threshold(rows.sparkSession)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the right side of a join if ``is_broadcastable``, or a sort-merge hint otherwise.

    Spark estimates a narrow projection of a wide table as a proportional fraction of its compressed file size.
    Without a hint, that underestimate would make it broadcast tens of millions of rows.
    """
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


class KeySet:
    """The distinct non-null keys of a batch, with cached statistics, used to filter much larger tables.

    Key sets within the broadcast threshold never shuffle the table. A predicate on the first key column is also pushed
    down to the scan to skip files and pages with no matching values. ``keys`` is re-evaluated on every use.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.dropna().distinct()

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key."""
        keys = self._keys.hint("broadcast" if self._is_small else "merge")
        return df.filter(self._may_match).join(keys, keys.columns, "left_semi")

    def rows_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match no key. For large key sets, only Bloom filter matches are shuffled."""
        if self._is_small:
            return df.join(broadcast(self._keys), self._keys.columns, "left_anti")
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self._keys.schema)
        )
        word_index = pmod(
            shiftright(key_hash, 18),
            lit(min(self._measures.n // _KEYS_PER_WORD + 1, _MAX_WORDS)),
        )
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bitmask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
        )
        bloom_filter_df = self._keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        probed_df = df.join(
            broadcast(bloom_filter_df), word_index == col("_word"), "left"
        )
        is_candidate = (
            self._may_match & (col("_bits").bitwiseAND(bitmask) == bitmask)
        ).eqNullSafe(True)
        candidates_df, unmatched_df = (
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (is_candidate, ~is_candidate)
        )
        return candidates_df.join(
            self._keys.hint("merge"), self._keys.columns, "left_anti"
        ).unionByName(unmatched_df)

    @cached_property
    def _measures(self) -> Row:
        first_column = self._keys.columns[0]
        concat_expr = f"concat_ws('', {', '.join(self._keys.columns)})"
        size_expr = f"coalesce(sum(octet_length({concat_expr})), 0) AS n_bytes"
        return self._keys.selectExpr(
            "count(*) AS n",
            size_expr,
            f"min({first_column}) AS low",
            f"max({first_column}) AS high",
        ).first()

    @property
    def _is_small(self) -> bool:
        return is_broadcastable(
            self._keys
        ) or self._measures.n_bytes <= _get_broadcast_threshold(self._keys.sparkSession)

    @cached_property
    def _may_match(self) -> Column:
        first_column = col(self._keys.columns[0])
        if self._measures.n <= _MAX_PUSHDOWN_KEYS:
            return first_column.isin([key[0] for key in self._keys.collect()])
        return first_column.between(self._measures.low, self._measures.high)
