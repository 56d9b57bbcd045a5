"""Approximate point-in-time quartiles, using quantile sketches to reduce cost.

Quartiles barely change when a history grows by 1%, so each timeline is split into *epochs* that each add 1%. Each
epoch is sketched once, and all searches in an epoch share the quartiles of the preceding epochs. A timeline of any
length has at most a few thousand epochs, and no epoch depends on later data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from farepick.functions.sql import aggregate, array_expr, extend
from farepick.operators.history import (
    ADD,
    READ,
    SERIES_KEYS,
    TIMELINE_ORDER,
    concat_measure_stats,
    replay_events,
    build_event_timeline,
)
from farepick.operators.ordering import add_prefix_sums
from farepick.operators.skew import SkewDetector
from farepick.schema import ID, MEASURES, MISSING_NUMBER, SEARCH_ID, STATISTICS, Entity
from farepick.sources.workspace import materialize

# Total rank error stays below 2%. It comes from omitting the current epoch, including a search's own earlier
# bookings, and sketching each completed epoch.
_EPOCH_GROWTH = 0.01
_MAX_SAME_SEARCH_SHARE = 0.005
_POINTS_PER_EPOCH = 200
_SKETCH_ACCURACY = 1_000

_EPOCH_KEYS = (*SERIES_KEYS, "epoch")


def compute_approx_booking_history(bookings: DataFrame, entity: Entity) -> DataFrame:
    """Approximate ``compute_booking_history``, with exact counts and a quartile rank error below 2%.

    The mean and standard deviation are rough estimates.
    """
    events = build_event_timeline(bookings, entity)
    counter_exprs = {}
    for measure in MEASURES:
        counter_exprs[f"n_{measure}"] = f"IF({measure} IS NULL, 0, weight)"
        counter_exprs[f"added_{measure}"] = (
            f"IF({measure} IS NOT NULL AND step = {ADD}, 1, 0)"
        )
    skew = SkewDetector(events)
    with_counts = materialize(
        add_prefix_sums(events, "entity", TIMELINE_ORDER, counter_exprs, skew)
    )

    read_events = with_counts.filter(f"step = {READ}")
    values = _explode_measures(with_counts.filter(f"step = {ADD}")).filter(
        "value IS NOT NULL"
    )
    can_use_epochs = " AND ".join(
        f"added_{m} - n_{m} <= n_{m} * {_MAX_SAME_SEARCH_SHARE}D" for m in MEASURES
    )
    epoch_stats = _compute_stats_from_epochs(read_events.filter(can_use_epochs), values)
    search_stats = concat_measure_stats(
        _compute_stats_from_search_sketches(
            _explode_measures(read_events.filter(f"NOT ({can_use_epochs})")),
            values,
            skew,
        )
    )
    return epoch_stats.unionByName(search_stats).withColumnRenamed(
        "statistics", entity.packed
    )


def _epoch_expr(n_added: str) -> str:
    return f"floor(log1p({n_added}) / {math.log1p(_EPOCH_GROWTH)}D)"


def _explode_measures(events: DataFrame) -> DataFrame:
    measure_structs = array_expr(
        f"struct({i} AS measure, {m} AS value, added_{m} AS added)"
        for i, m in enumerate(MEASURES)
    )
    return extend(
        events.selectExpr("entity", SEARCH_ID, ID, f"inline({measure_structs})"),
        {"epoch": _epoch_expr("added")},
    )


def _compute_stats_from_epochs(read_events: DataFrame, values: DataFrame) -> DataFrame:
    """Compute statistics from the epoch sketches, once for all searches that share an epoch for every measure.

    Epochs never decrease, so their sum, ``stamp``, identifies each such group of searches within an entity.
    """
    epoch_exprs = [_epoch_expr(f"added_{measure}") for measure in MEASURES]
    counts = array_expr(f"n_{measure}" for measure in MEASURES)
    read_events = extend(
        read_events,
        {
            "epochs": array_expr(epoch_exprs),
            "stamp": " + ".join(epoch_exprs),
            "counts": counts,
        },
    )
    distinct_epochs = read_events.select("entity", "stamp", "epochs").distinct()
    epoch_reads = distinct_epochs.selectExpr(
        "entity", "stamp", "0L AS weight", "posexplode(epochs) AS (measure, epoch)"
    )
    events = _points(values).unionByName(epoch_reads, allowMissingColumns=True)
    estimates = replay_events(
        events,
        SERIES_KEYS,
        ["epoch", "weight", "value"],
        ["value"],
        keep=[*SERIES_KEYS, "stamp"],
    )
    with_stats = read_events.join(
        concat_measure_stats(estimates, ["entity", "stamp"]).hint("merge"),
        ["entity", "stamp"],
    )
    exact_count = f"IF(place % {len(STATISTICS)} = 0, get(counts, CAST(place / {len(STATISTICS)} AS INT)), figure)"
    return with_stats.selectExpr(
        SEARCH_ID,
        f"transform(statistics, (figure, place) -> {exact_count}) AS statistics",
    )


def _points(values: DataFrame) -> DataFrame:
    """Summarize each epoch as weighted quantile points. Epochs smaller than a sketch keep their original values."""
    needs_sketch = (
        f"{_EPOCH_GROWTH}D * pow({1 + _EPOCH_GROWTH}D, epoch) > {_POINTS_PER_EPOCH + 1}"
    )
    probabilities = array_expr(
        f"{(i + 0.5) / _POINTS_PER_EPOCH}D" for i in range(_POINTS_PER_EPOCH)
    )
    sketch_exprs = {
        "weight": "count(*)",
        "points": f"percentile_approx(value, {probabilities}, {_SKETCH_ACCURACY})",
    }
    sketch_points = aggregate(
        values.filter(needs_sketch), _EPOCH_KEYS, sketch_exprs
    ).selectExpr(*_EPOCH_KEYS, "weight", "explode(points) AS value")
    return sketch_points.union(
        values.filter(f"NOT {needs_sketch}").selectExpr(
            *_EPOCH_KEYS, f"{_POINTS_PER_EPOCH}L AS weight", "value"
        )
    )


def _compute_stats_from_search_sketches(
    read_events: DataFrame, values: DataFrame, skew: SkewDetector
) -> DataFrame:
    """Compute a separate sketch for each search whose own earlier bookings are a significant part of its history.

    Each such search accounts for at least a fixed fraction of the preceding values, so the number of these searches
    grows only logarithmically with the history size.
    """
    queries = materialize(
        read_events.selectExpr(
            "entity", f"struct({SEARCH_ID}, measure, added) AS reader"
        )
    )
    is_in_history = f"measure = reader.measure AND added < reader.added AND {SEARCH_ID} != reader.{SEARCH_ID}"
    history = (
        skew.join(values, queries, "entity", "inner")
        .filter(is_in_history)
        .select("reader", "value")
    )
    history = history.unionByName(
        queries.select("reader"), allowMissingColumns=True
    ).select("reader.*", "value")
    quartiles = (
        f"percentile_approx(value, array(0.5D, 0.25D, 0.75D), {_SKETCH_ACCURACY})"
    )
    stats_expr = array_expr(
        [
            "count(value)",
            "avg(value)",
            "stddev_samp(value)",
            *(f"{quartiles}[{i}]" for i in range(3)),
        ]
    )
    filled_stats_expr = (
        f"transform({stats_expr}, figure -> coalesce(figure, {MISSING_NUMBER}D))"
    )
    return aggregate(history, [SEARCH_ID, "measure"], {"statistics": filled_stats_expr})
