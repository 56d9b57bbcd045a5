"""Detect hot keys and mitigate data skew in joins and aggregations.

Nearly all searches, travellers and companies have few rows, so a window or a plain join is the cheapest way to process
them. However, a single key may account for a third of the table. ``SkewDetector`` finds these hot keys so operators can
route their rows to a separate path that distributes them across the cluster. Both paths are exact; the choice affects
only performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from farepick.functions.sql import aggregate, extend, to_aliased_columns, quoted
from farepick.schema import ID
from farepick.sources.sizes import is_broadcastable
from farepick.sources.workspace import materialize

GROUP_LIMIT_CONF_KEY = "spark.farepick.maxGroupRows"
DEFAULT_GROUP_LIMIT = 150_000

_MAX_BROADCAST_KEYS = 1_000_000
_SAMPLED_ROWS_AT_LIMIT = 200
_ROWS_PER_TASK = 100_000
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4
_SALT = "_salt"
_HOT_KEY = "_hot_key"
_HOT_SIZE = "_hot_size"

Transform = Callable[[DataFrame], DataFrame]


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_CONF_KEY, str(DEFAULT_GROUP_LIMIT)))


def _get_max_salts(spark: SparkSession) -> int:
    return _SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


class SkewDetector:
    """Lazily detect a DataFrame's hot keys by sampling one column at a time.

    Create it from the raw input and pass it to downstream operators, so they do not recompute their own input just to
    detect skew.
    """

    def __init__(self, rows: DataFrame, group_limit: int | None = None):
        self._rows = rows
        self._limit = group_limit or get_group_limit(rows.sparkSession)
        self._hot_keys: dict[str, DataFrame | None] = {}
        self._n_rows = 0.0

    def hot_keys(self, column: str) -> DataFrame | None:
        """Return the keys (including null) over the group limit and their estimated sizes, or None if there are none.

        The result has at most ``n_rows / group_limit`` rows and carries a broadcast hint if it is small enough.
        """
        if column not in self._hot_keys:
            fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / self._limit)
            sampled_keys = self._rows.selectExpr(
                f"{quoted(column)} AS {_HOT_KEY}"
            ).sample(fraction, seed=0)
            sizes = aggregate(
                sampled_keys, [_HOT_KEY], {_HOT_SIZE: f"count(*) / {fraction}D"}
            )
            max_size, n_rows = (
                sizes.selectExpr(f"max({_HOT_SIZE})", f"sum({_HOT_SIZE})")
                .fillna(0)
                .first()
            )
            self._n_rows = self._n_rows or n_rows
            if max_size <= self._limit:
                self._hot_keys[column] = None
            else:
                hot_keys = materialize(sizes.filter(f"{_HOT_SIZE} > {self._limit}"))
                self._hot_keys[column] = (
                    broadcast(hot_keys)
                    if hot_keys.count() <= _MAX_BROADCAST_KEYS
                    else hot_keys
                )
        return self._hot_keys[column]

    def has_hot_keys(self, column: str) -> bool:
        """Return whether any key in ``column`` exceeds the group limit."""
        return self.hot_keys(column) is not None

    def split(self, rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with non-skewed keys and those with hot keys. Requires at least one hot key."""
        return self._join_hot_keys(rows, column, "left_anti"), self._join_hot_keys(
            rows, column, "left_semi"
        )

    def without(self, column: str) -> SkewDetector:
        """Return a detector for the rows that remain after excluding the hot keys in ``column``."""
        detector = SkewDetector(self._rows, self._limit)
        detector._hot_keys = self._hot_keys | {column: None}
        detector._n_rows = self._n_rows
        return detector

    def dealt(self, rows: DataFrame, column: str) -> DataFrame:
        """Repartition by ``column``, scaling the partition count with the row count to keep partition sizes stable.

        Spark sizes partitions by compressed bytes, but each sort holds all of a partition's rows uncompressed.
        Calling this again with the same key adds no shuffle.
        """
        self.hot_keys(column)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = parallelism * math.ceil(
            self._n_rows / _ROWS_PER_TASK / parallelism
        )
        return (
            rows.repartition(n_partitions, column)
            if n_partitions > parallelism
            else rows.repartition(column)
        )

    def route(
        self, rows: DataFrame, column: str, ordinary: Transform, oversized: Transform
    ) -> DataFrame:
        """Apply ``oversized`` to rows with hot keys and ``ordinary`` to the rest, then union the results."""
        if not self.has_hot_keys(column):
            return ordinary(rows)
        non_skewed_rows, skewed_rows = self.split(rows, column)
        return ordinary(non_skewed_rows).unionByName(oversized(skewed_rows))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        column: str,
        how: str = "left",
        spread_by: str = ID,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, broadcasting it if it is small enough and using ``shuffle_join`` otherwise."""
        if is_broadcastable(lookup):
            return rows.join(broadcast(lookup), column, how)
        return self.shuffle_join(rows, lookup, column, how, spread_by)

    def shuffle_join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        column: str,
        how: str = "left",
        spread_by: str = ID,
    ) -> DataFrame:
        """Sort-merge join ``rows`` to ``lookup``, salting hot keys with a hash of ``spread_by``.

        The number of salts for a hot key is proportional to its row count. All other keys get one salt.
        """
        if not self.has_hot_keys(column):
            return rows.join(lookup.hint("merge"), column, how)
        target_n_salts = (
            f"coalesce(ceil({_SALTS_PER_TASK} * {_HOT_SIZE} / {self._limit}), 1)"
        )
        n_salts = f"least({target_n_salts}, {_get_max_salts(rows.sparkSession)})"
        salt_exprs = (
            f"pmod(hash({spread_by}), {n_salts})",
            f"explode(sequence(0, {n_salts} - 1))",
        )
        salted_rows, replicated_lookup = (
            extend(self._join_hot_keys(df, column, "left"), {_SALT: salt_expr}).drop(
                _HOT_KEY, _HOT_SIZE
            )
            for df, salt_expr in zip((rows, lookup), salt_exprs)
        )
        return salted_rows.join(
            replicated_lookup.hint("merge"), [column, _SALT], how
        ).drop(_SALT)

    @contextmanager
    def kept_by(self, rows: DataFrame, column: str) -> Iterator[DataFrame]:
        """Cache rows for reuse within the context, partitioned and sorted by ``column`` unless it has hot keys."""
        cached_rows = (
            rows
            if self.has_hot_keys(column)
            else self.dealt(rows, column).sortWithinPartitions(column)
        ).persist()
        try:
            yield cached_rows
        finally:
            cached_rows.unpersist()

    def _join_hot_keys(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        return rows.join(
            self.hot_keys(column), expr(f"{quoted(column)} <=> {_HOT_KEY}"), how
        )


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str = ID,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key. The join is null-safe and tolerates skew in any key.

    The lookup table is materialized, then broadcast if it is small enough. Otherwise, every input row is salted, and
    each lookup row is replicated only for the salts its key actually uses. To compute those salts more cheaply, pass
    ``keys_from``, a DataFrame with the same join keys and ``spread_by`` values as ``rows``.
    """
    join_key_exprs = {"_key": f"struct({', '.join(map(quoted, keys))})"}
    lookup = extend(materialize(lookup), join_key_exprs).drop(*keys)
    if is_broadcastable(lookup):
        lookup = broadcast(lookup)
    else:
        join_key_exprs[_SALT] = (
            f"pmod(hash({spread_by}), {_get_max_salts(rows.sparkSession)})"
        )
        salted_keys = (
            (rows if keys_from is None else keys_from)
            .select(*to_aliased_columns(join_key_exprs))
            .distinct()
        )
        lookup = materialize(salted_keys.join(lookup, "_key"))
    return (
        extend(rows, join_key_exprs)
        .join(lookup, list(join_key_exprs), "left")
        .drop(*join_key_exprs)
    )


def window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Add group aggregates to each row using a window. Windows with the same first key share one shuffle."""
    window = f"OVER (PARTITION BY {', '.join(map(quoted, keys))})"
    repartitioned = skew.dealt(rows, keys[0]) if skew else rows.repartition(keys[0])
    return extend(
        repartitioned, {name: f"{sql} {window}" for name, sql in aggregates.items()}
    )


def spread_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute ``window_aggregates`` for groups of any size using a parallel aggregation and ``skew_safe_join``."""
    return skew_safe_join(rows, aggregate(rows, keys, aggregates), keys)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    skew: SkewDetector,
) -> DataFrame:
    """Add group aggregates to each row, using a join for hot values of the first key and a window for the rest."""
    return skew.route(
        rows,
        keys[0],
        ordinary=lambda df: window_aggregates(df, keys, aggregates, skew),
        oversized=lambda df: spread_aggregates(df, keys, aggregates),
    )
