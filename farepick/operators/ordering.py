"""Row numbers, running totals and order statistics for groups or tables that are too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepick.functions.sql import aggregate, extend
from farepick.operators.skew import SkewDetector
from farepick.sources.workspace import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_BUCKETS_PER_PASS = 4_096
_ROWS_PER_RUN = 100_000


def ensure_sorted_runs(df: DataFrame, key: str) -> DataFrame:
    """Ensure rows form long ascending runs of a numeric key, shuffling only if the existing runs are too short."""

    def count_descents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {"n_rows": [len(keys)], "n_drops": [(keys[1:] < keys[:-1]).sum()]}
            )

    counts_df = df.select(key).mapInArrow(
        count_descents, "n_rows bigint, n_drops bigint"
    )
    n_rows, n_descents = counts_df.groupBy().sum().fillna(0).first()
    if n_descents * _ROWS_PER_RUN <= n_rows:
        return df
    return df.repartitionByRange(n_rows // _ROWS_PER_RUN + 1, key).sortWithinPartitions(
        key
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sums over the preceding rows of each group (``before``) and over the whole group (``overall``).

    ``order`` lists ascending sort expressions and must be unique within a group. Empty ``keys`` treats the table as
    one group. Rows are range-partitioned and materialized to keep the partition boundaries stable. Each partition
    is then summed independently and offset by the totals of the preceding partitions.
    """
    overall = overall or {}
    partitioned_df = df.repartitionByRange(*(F.expr(expr) for expr in [*keys, *order]))
    partitioned_df = materialize(
        extend(partitioned_df, {"_range": "spark_partition_id()"})
    )
    partitioned_df = extend(
        partitioned_df, {"_piece": f"struct({', '.join([*keys, '_range'])})"}
    ).drop("_range")

    group_window = (
        f"PARTITION BY {', '.join(f'_piece.{key}' for key in keys)}" if keys else ""
    )
    offsets_df = aggregate(
        partitioned_df,
        ["_piece"],
        {name: f"sum({expr})" for name, expr in {**before, **overall}.items()},
    )
    offsets_df = offsets_df.selectExpr(
        "_piece",
        *(
            f"sum({name}) OVER ({group_window} ORDER BY _piece._range {_PRECEDING_ROWS_FRAME}) AS {name}"
            for name in before
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}" for name in overall),
    )
    partition_window = f"OVER (PARTITION BY _piece ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"
    total_exprs = {
        name: f"coalesce({name}, 0) + coalesce(sum({expr}) {partition_window}, 0)"
        for name, expr in before.items()
    }
    return extend(partitioned_df.join(offsets_df, "_piece"), total_exprs).drop("_piece")


def add_prefix_sums(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_exprs: Mapping[str, str],
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Add exclusive prefix sums per group, range-partitioning oversized groups. ``order`` must have no ties."""
    window = (
        f"OVER (PARTITION BY {key} ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"
    )
    window_exprs = {
        name: f"coalesce(sum({expr}) {window}, 0)" for name, expr in value_exprs.items()
    }
    return (skew or SkewDetector(df)).route(
        df,
        key,
        ordinary=lambda subset_df: extend(subset_df, window_exprs),
        oversized=lambda subset_df: add_running_totals(
            subset_df, [key], order, value_exprs
        ),
    )


def add_row_numbers(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    output_column: str,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Add 0-based row numbers within each group, ascending by ``order``, which must have no ties."""
    return add_prefix_sums(df, key, order, {output_column: "1"}, skew)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_column``.

    Spark prunes each input partition to ``k`` rows per group before the shuffle, so no skew handling is needed.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return extend(df, {rank_column: rank_expr}).filter(f"{rank_column} <= {k}")


def compute_value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per group and ``value`` (``n``), with smaller values (``n_before``) and in total (``n_values``).

    Nulls get a count of 0, so groups containing only nulls still appear in the result.
    """
    counts_df = aggregate(df, [*keys, "value"], {"n": "count(value)"})
    return add_running_totals(
        counts_df, keys, ["value"], before={"n_before": "n"}, overall={"n_values": "n"}
    )


def find_kth_smallest(df: DataFrame, column: str, k: int, low: int, high: int) -> int:
    """Return the ``k``-th smallest value (0-based) of an integer column, given its minimum and maximum.

    Avoids sorting the data. Each pass builds an equal-width histogram of the remaining range and narrows it to the
    bucket containing rank ``k``, so later passes can skip most files using their min/max statistics.
    """
    while low < high:
        shift = ((high - low) // _BUCKETS_PER_PASS).bit_length()
        bucketed_df = df.filter(f"{column} BETWEEN {low} AND {high}").selectExpr(
            f"shiftright({column}, {shift}) AS slice"
        )
        for bucket_id, n_rows in sorted(bucketed_df.groupBy("slice").count().collect()):
            if k < n_rows:
                low = bucket_id << shift
                high = ((bucket_id + 1) << shift) - 1
                break
            k -= n_rows
        else:
            raise IndexError(f"{column} has too few values")
    return low
