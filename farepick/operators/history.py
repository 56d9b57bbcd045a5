"""Point-in-time history: exact statistics of a traveller's or company's bookings before each search.

Joining every search to all earlier bookings would be quadratic. Instead, each entity's bookings become an event
timeline that is sorted once and replayed. An ``ADD`` event adds a booking's measures. A ``READ`` event emits the
running statistics for a search, just before any bookings with the same timestamp. Earlier bookings from the same
search are removed by ``RETRACT`` events before the read and added back by ``RESTORE`` events after it.

Timelines too long for one task are split into independently replayed blocks; see ``_compute_block_initial_state``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from farepick.functions.batches import (
    find_group_starts,
    to_list_array,
    to_float_array,
    rebatch_by_group,
)
from farepick.functions.running_statistics import compute_running_statistics
from farepick.functions.sql import aggregate, array_expr, extend
from farepick.operators.ordering import add_running_totals
from farepick.operators.skew import SkewDetector, get_group_limit
from farepick.schema import (
    DOUBLE,
    ID,
    MEASURES,
    MISSING_NUMBER,
    SEARCH_ID,
    STATISTICS,
    Entity,
)
from farepick.sources.workspace import materialize

RETRACT, READ, RESTORE, ADD = range(4)
TIMELINE_ORDER = ("instant", f"step = {ADD}", SEARCH_ID, "step", ID)
SERIES_KEYS = ("entity", "measure")

EMPTY_HISTORY_STATS = tuple(
    0 if name == "count" else MISSING_NUMBER for _ in MEASURES for name in STATISTICS
)
EMPTY_HISTORY_EXPR = array_expr(f"{value}D" for value in EMPTY_HISTORY_STATS)


def compute_booking_history(
    bookings: DataFrame, entity: Entity, skew: SkewDetector | None = None
) -> DataFrame:
    """Compute ``entity.packed`` per search: statistics of the entity's strictly earlier bookings in other searches.

    Expects the output of ``find_anchored_bookings``. Searches whose anchor has no entity key or timestamp are omitted.
    """
    history = (skew or SkewDetector(bookings)).route(
        bookings,
        entity.key,
        ordinary=lambda subset_df: replay_full_timelines(
            build_event_timeline(subset_df, entity)
        ),
        oversized=lambda subset_df: replay_in_blocks(
            build_event_timeline(subset_df, entity)
        ),
    )
    return history.withColumnRenamed("statistics", entity.packed)


def fill_missing_history(
    history: DataFrame, offers: DataFrame, entity: Entity
) -> DataFrame:
    """Return one history row per search in ``offers``, defaulting counts to 0 and other statistics to the sentinel."""
    searches = (
        offers.select(SEARCH_ID)
        .distinct()
        .join(history.hint("merge"), SEARCH_ID, "left")
    )
    return extend(
        searches, {entity.packed: f"coalesce({entity.packed}, {EMPTY_HISTORY_EXPR})"}
    )


def build_event_timeline(bookings: DataFrame, entity: Entity) -> DataFrame:
    """Explode bookings into per-entity events, with ``weight`` +1 or -1 for an update and 0 for a read."""
    steps_expr = f"""
        CASE WHEN {ID} = anchor.{ID} THEN array({READ}, {ADD})
             WHEN {entity.key} = anchor.{entity.key} AND requestDate < anchor.requestDate
                 THEN array({RETRACT}, {RESTORE}, {ADD})
             ELSE array({ADD}) END"""
    valid_bookings = bookings.filter(
        f"{entity.key} IS NOT NULL AND requestDate IS NOT NULL"
    )
    return valid_bookings.selectExpr("*", f"explode({steps_expr}) AS step").selectExpr(
        f"{entity.key} AS entity",
        f"IF(step = {ADD}, requestDate, anchor.requestDate) AS instant",
        "step",
        SEARCH_ID,
        ID,
        f"CASE step WHEN {RETRACT} THEN -1L WHEN {READ} THEN 0L ELSE 1L END AS weight",
        *(f"CAST({measure} AS DOUBLE) AS {measure}" for measure in MEASURES),
    )


def replay_events(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Replay each group in order, emitting the ``keep`` columns and ``statistics`` of ``value_columns`` at each read.

    A task holds one whole group in memory at a time, so callers must limit group size.
    """
    has_spreads = "spread" in events.columns
    required_columns = dict.fromkeys(
        [*keys, *keep, "weight", *value_columns, *(["spread"] if has_spreads else [])]
    )

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, keys):
            group_starts, weights = (
                find_group_starts(batch, keys),
                batch.column("weight").to_numpy(),
            )
            spreads = to_float_array(batch, "spread") if has_spreads else None
            statistics = np.hstack(
                [
                    compute_running_statistics(
                        group_starts, weights, to_float_array(batch, column), spreads
                    )
                    for column in value_columns
                ]
            )
            yield batch.select(keep).filter(weights == 0).append_column(
                "statistics", to_list_array(statistics)
            )

    output_schema = StructType(
        [
            *(events.schema[name] for name in keep),
            StructField("statistics", ArrayType(DOUBLE)),
        ]
    )
    sorted_events = events.repartition(*keys).sortWithinPartitions(
        *(F.expr(expr) for expr in [*keys, *order])
    )
    return sorted_events.selectExpr(*required_columns).mapInArrow(
        compute_batch_statistics, output_schema
    )


def replay_full_timelines(events: DataFrame) -> DataFrame:
    """Replay timelines that fit in a single task, computing all measures together."""
    return replay_events(events, ["entity"], TIMELINE_ORDER, MEASURES, keep=[SEARCH_ID])


def replay_in_blocks(events: DataFrame) -> DataFrame:
    """Replay timelines of any length, processing each measure and block of events independently."""
    numbered_events = materialize(
        add_running_totals(
            events, ["entity"], TIMELINE_ORDER, {"position": "1"}, {"n_events": "1"}
        )
    )
    max_events = numbered_events.selectExpr("coalesce(max(n_events), 0)").first()[0]
    # Initial state takes (events / block size)^2 rows, so block size scales with the square root of timeline length.
    block_size = max(get_group_limit(events.sparkSession), 2 * math.isqrt(max_events))
    series_df = numbered_events.selectExpr(
        "entity",
        f"position div {block_size} AS block",
        f"(n_events - 1) div {block_size} AS last_block",
        "position",
        SEARCH_ID,
        "weight",
        f"posexplode({array_expr(MEASURES)}) AS (measure, value)",
    )
    initial_state_df = _compute_block_initial_state(
        series_df.filter("weight != 0 AND value IS NOT NULL"), block_size
    )
    block_events = extend(series_df.drop("last_block"), {"spread": "0D"}).unionByName(
        extend(initial_state_df, {"position": "-1L"}), allowMissingColumns=True
    )
    return concat_measure_stats(
        replay_events(
            block_events,
            [*SERIES_KEYS, "block"],
            ["position"],
            ["value"],
            keep=[SEARCH_ID, "measure"],
        )
    )


def concat_measure_stats(
    measure_stats: DataFrame, keys: Sequence[str] = (SEARCH_ID,)
) -> DataFrame:
    """Concatenate each key's ``statistics`` arrays, ordered by ``measure`` index."""
    concat_expr = (
        "flatten(sort_array(collect_list(struct(measure, statistics))).statistics)"
    )
    return aggregate(measure_stats, keys, {"statistics": concat_expr})


def _compute_block_initial_state(updates: DataFrame, block_size: int) -> DataFrame:
    """Summarize all events before each block as a small set of weighted values that yields exact statistics.

    A block shifts a quartile by at most ``block_size`` ranks, so only earlier values within that distance of a
    quartile can be selected during the block and need to be kept individually. Values are sorted into buckets;
    buckets near a quartile are expanded into their values, and the rest are reduced to their count, mean and sum of
    squared deviations (``spread``).
    """
    value_weights = _bucket_value_weights(
        updates.filter("block < last_block"), block_size
    )
    bucket_totals = materialize(
        _compute_bucket_totals_before_blocks(value_weights, block_size)
    )
    summarized_df = bucket_totals.filter("NOT is_near").selectExpr(
        *SERIES_KEYS, "block", "value", "weight", "spread"
    )

    # Every block expands the buckets around the median, so salt the join by value to avoid skew.
    quartile_buckets = bucket_totals.filter("is_near").selectExpr(
        *SERIES_KEYS, "bucket", "block", "explode(sequence(0, last_block)) AS salt"
    )
    salted_values = value_weights.selectExpr(
        *SERIES_KEYS,
        "bucket",
        "pmod(hash(value), last_block + 1) AS salt",
        "block AS added_in",
        "value",
        "weight",
    )
    expanded_df = quartile_buckets.join(
        salted_values, [*SERIES_KEYS, "bucket", "salt"]
    ).filter("added_in < block")
    expanded_df = aggregate(
        expanded_df,
        [*SERIES_KEYS, "block", "value"],
        {"weight": "sum(weight)", "spread": "0D"},
    )
    return summarized_df.unionByName(expanded_df.filter("weight > 0"))


def _bucket_value_weights(updates: DataFrame, block_size: int) -> DataFrame:
    """Sum the weights per value and block, then assign values to range buckets of about ``block_size`` rows."""
    value_weights = materialize(
        aggregate(
            updates,
            [*SERIES_KEYS, "value", "block", "last_block"],
            {"weight": "sum(weight)"},
        )
    )
    value_counts = aggregate(
        value_weights, [*SERIES_KEYS, "value"], {"n_cells": "count(*)"}
    )
    value_counts = add_running_totals(
        value_counts, SERIES_KEYS, ["value"], {"cells_before": "n_cells"}
    )
    value_buckets = value_counts.selectExpr(
        *SERIES_KEYS, "value", f"cells_before div {block_size} AS bucket"
    )
    return materialize(value_weights.join(value_buckets, [*SERIES_KEYS, "value"]))


def _compute_bucket_totals_before_blocks(
    value_weights: DataFrame, block_size: int
) -> DataFrame:
    """Compute each bucket's cumulative totals at the start of each block; ``is_near`` flags those near a quartile."""
    bucket_window = "PARTITION BY entity, measure, bucket"
    bounds_df = extend(
        value_weights,
        {
            "low": f"min(value) OVER ({bucket_window})",
            "high": f"max(value) OVER ({bucket_window})",
        },
    )
    moments = {
        "weight": "weight",
        "linear": "weight * (value - low)",
        "square": "weight * pow(value - low, 2)",
    }
    keys = [*SERIES_KEYS, "bucket", "low", "high", "last_block"]
    block_deltas = aggregate(
        bounds_df,
        [*keys, "block"],
        {name: f"sum({expr})" for name, expr in moments.items()},
    )
    cumulative_df = block_deltas.selectExpr(
        *keys,
        *(
            f"sum({name}) OVER ({bucket_window} ORDER BY block) AS {name}"
            for name in moments
        ),
        f"sequence(block + 1, coalesce(lead(block) OVER ({bucket_window} ORDER BY block), last_block)) AS blocks",
    )
    cumulative_df = cumulative_df.filter("weight > 0").selectExpr(
        *keys, *moments, "explode(blocks) AS block"
    )

    block_window = "PARTITION BY entity, measure, block"
    ranked_df = extend(
        cumulative_df,
        {
            "stop": f"sum(weight) OVER ({block_window} ORDER BY bucket)",
            "n": f"sum(weight) OVER ({block_window})",
        },
    )
    rank_margin = block_size + 2
    quartile_conditions = [
        f"(n - 1) * {quantile}D BETWEEN stop - weight - {rank_margin} AND stop + {rank_margin}"
        for quantile in (0.25, 0.5, 0.75)
    ]
    return ranked_df.selectExpr(
        *SERIES_KEYS,
        "bucket",
        "block",
        "last_block",
        "weight",
        "greatest(low, least(high, low + linear / weight)) AS value",
        "greatest(0D, square - linear * linear / weight) AS spread",
        f"{' OR '.join(quartile_conditions)} AS is_near",
    )
