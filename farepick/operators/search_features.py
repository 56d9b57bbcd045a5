"""Compute search sizes and features that compare each offer with the others in its search."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farepick.functions.quantiles import counted_value_at, quartile_exprs
from farepick.functions.sql import (
    aggregate,
    extend,
    indicator,
    to_aliased_columns,
    unpivot,
)
from farepick.operators.offer_features import RAW_TRIP_MINUTES, flight_count_expr
from farepick.operators.ordering import add_running_totals, compute_value_counts
from farepick.operators.skew import SkewDetector, skew_safe_join, with_group_aggregates
from farepick.schema import ID, SEARCH_ID
from farepick.sources.workspace import materialize

# Searches with at most this many offers are too easy to rank, so the evaluation metrics exclude them.
SMALL_SEARCH_THRESHOLD = 10

RANK_FEATURES = ("price_rank", "price_pct_rank", "duration_rank")
MINIMUM_FLAGS = ("is_cheapest", "is_min_segments", "is_direct_cheapest")
MEDIAN_DEVIATIONS = ("price_from_median", "duration_from_median")
SEARCH_FEATURES = ("group_size_log", *RANK_FEATURES, *MINIMUM_FLAGS, *MEDIAN_DEVIATIONS)
# The offer-level features that SEARCH_FEATURES are derived from.
COMPARED_FEATURES = ("totalPrice", "total_duration", "l0_seg", "n_segments_leg0")

_COMPARISON_EXPRS = {
    "price": "totalPrice",
    "duration": f"CAST({RAW_TRIP_MINUTES} AS DOUBLE)",
}

# Per-search aggregates, grouped by the comparison column whose window sort they can reuse.
_SEARCH_AGGREGATES = {
    "price": {
        "_n_prices": "count(_price)",
        "_price_std": "stddev_samp(_price)",
        "_lowest_price": "min(_price)",
        "_lowest_direct_price": "min(_direct_price)",
        "_fewest_flights": "min(_flights)",
        "group_size": "count(*)",
    },
    "duration": {"_duration_std": "stddev_samp(_duration)"},
}

_FEATURE_EXPRS = {
    "group_size_log": "log1p(group_size)",
    "price_pct_rank": "try_divide(price_rank, _n_prices)",
    "is_cheapest": indicator("_price = _lowest_price"),
    "is_min_segments": indicator("_flights = _fewest_flights"),
    "is_direct_cheapest": indicator(
        "coalesce(_direct_price = _lowest_direct_price, false)"
    ),
    **{
        f"{name}_from_median": f"(_{name} - _{name}_median) / (_{name}_std + 1)"
        for name in _COMPARISON_EXPRS
    },
}


def _build_comparison_exprs(offers: DataFrame, is_raw: bool) -> dict[str, str]:
    exprs = {f"_{name}": sql for name, sql in _COMPARISON_EXPRS.items()}
    if is_raw:
        n_flights = flight_count_expr(offers, "marketingCarrier_code")
        n_outbound = flight_count_expr(offers, "duration", [0])
    else:
        n_flights = "l0_seg"
        n_outbound = "n_segments_leg0"
        exprs["_duration"] = "CAST(total_duration AS DOUBLE)"
    return exprs | {
        "_flights": n_flights,
        "_direct_price": f"IF({n_outbound} = 1, totalPrice, NULL)",
    }


def compute_search_features(
    offers: DataFrame,
    extra_exprs: Mapping[str, str] | None = None,
    skew: SkewDetector | None = None,
    is_raw: bool = True,
) -> DataFrame:
    """Return each offer's keys, the columns defined by ``extra_exprs``, and its ``SEARCH_FEATURES``.

    Ties get their average rank, and deviations from the median are divided by the search's sample standard deviation
    plus one. If ``is_raw`` is false, ``COMPARED_FEATURES`` are the only input features required.
    """
    rows = offers.select(
        ID,
        SEARCH_ID,
        *to_aliased_columns(
            {**(extra_exprs or {}), **_build_comparison_exprs(offers, is_raw)}
        ),
    )
    skew = skew or SkewDetector(offers)
    rows = skew.route(
        rows,
        SEARCH_ID,
        lambda df: _compare_with_windows(skew.dealt(df, SEARCH_ID)),
        _compare_with_value_counts,
    )
    return extend(rows, _FEATURE_EXPRS).selectExpr(
        ID, SEARCH_ID, *(extra_exprs or ()), *SEARCH_FEATURES
    )


def _compare_with_windows(rows: DataFrame) -> DataFrame:
    """Add per-search ranks, medians and aggregates using one shuffle, plus one sort per comparison column."""
    columns = {}
    for name in _COMPARISON_EXPRS:
        ordered_window = f"PARTITION BY {SEARCH_ID} ORDER BY _{name} NULLS LAST"
        unbounded_window = (
            f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        min_rank = f"rank() OVER ({ordered_window})"
        max_rank = f"count(_{name}) OVER ({ordered_window})"
        columns[f"{name}_rank"] = (
            f"IF(_{name} IS NULL, NULL, ({min_rank} + {max_rank}) / 2)"
        )
        columns[f"_{name}_median"] = (
            f"percentile(_{name}, 0.5D) OVER ({unbounded_window})"
        )
        columns |= {
            column: f"{sql} OVER ({unbounded_window})"
            for column, sql in _SEARCH_AGGREGATES[name].items()
        }
    return extend(rows, columns)


def _compare_with_value_counts(rows: DataFrame) -> DataFrame:
    """Add the same columns as ``_compare_with_windows``, using value counts to scale to searches of any size."""
    inputs = materialize(
        rows.select(
            ID,
            SEARCH_ID,
            "_flights",
            "_direct_price",
            *(f"_{name}" for name in _COMPARISON_EXPRS),
        )
    )
    values = unpivot(
        inputs,
        {name: f"_{name}" for name in _COMPARISON_EXPRS},
        "compared",
        "value",
        keep=[SEARCH_ID],
    )
    counts = materialize(compute_value_counts(values, [SEARCH_ID, "compared"]))
    medians = aggregate(
        counts,
        [SEARCH_ID, "compared"],
        {"median": quartile_exprs("n_values", counted_value_at)["median"]},
    )
    medians = aggregate(
        medians,
        [SEARCH_ID],
        {
            f"_{name}_median": f"max(IF(compared = '{name}', median, NULL))"
            for name in _COMPARISON_EXPRS
        },
    )
    search_stats = aggregate(
        inputs,
        [SEARCH_ID],
        _SEARCH_AGGREGATES["price"] | _SEARCH_AGGREGATES["duration"],
    ).join(medians, SEARCH_ID)
    rows = skew_safe_join(rows, search_stats, [SEARCH_ID], keys_from=inputs)
    for name in _COMPARISON_EXPRS:
        ranks = counts.filter(f"compared = '{name}' AND n > 0")
        ranks = ranks.selectExpr(
            SEARCH_ID, f"value AS _{name}", f"n_before + (n + 1) / 2 AS {name}_rank"
        )
        rows = skew_safe_join(rows, ranks, [SEARCH_ID, f"_{name}"], keys_from=inputs)
    return rows


def filter_large_searches(
    offers: DataFrame,
    size_threshold: int = SMALL_SEARCH_THRESHOLD,
    skew: SkewDetector | None = None,
) -> DataFrame:
    """Return all rows of searches with more than ``size_threshold`` offers, adding a ``group_size`` column."""
    with_sizes = with_group_aggregates(
        offers, [SEARCH_ID], {"group_size": "count(*)"}, skew or SkewDetector(offers)
    )
    return with_sizes.filter(f"group_size > {size_threshold}")


def compute_search_boundaries(offers: DataFrame) -> DataFrame:
    """Return one row per search with its size, and its index and starting row offset when sorted by search ID."""
    sizes = aggregate(offers, [SEARCH_ID], {"group_size": "count(*)"})
    boundaries = add_running_totals(
        sizes, [], [SEARCH_ID], {"group_start": "group_size", "group_no": "1"}
    )
    return extend(boundaries, {"group_size_log": _FEATURE_EXPRS["group_size_log"]})
