"""Traveller and company statistics over their full booking history, and lookups that join them to unseen offers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farepick.functions.quantiles import counted_value_at, quartile_exprs
from farepick.functions.sql import (
    aggregate,
    array_expr,
    extend,
    to_aliased_columns,
    unpivot,
)
from farepick.operators.ordering import compute_value_counts
from farepick.operators.skew import SkewDetector
from farepick.operators.vectors import doubles_to_bytes
from farepick.schema import (
    COMPANY,
    ENTITIES,
    ID,
    MEASURES,
    MISSING_NUMBER,
    PROFILE,
    SEARCH_ID,
    STATISTICS,
    Entity,
)
from farepick.sources.sizes import is_broadcastable

# Default packed statistics for an entity with no history: every value, including the counts, is the missing sentinel.
MISSING_STATS = (MISSING_NUMBER,) * (len(MEASURES) * len(STATISTICS))
MISSING_STATS_EXPR = f"array_repeat({MISSING_NUMBER}D, {len(MISSING_STATS)})"

_MEASURE_DOUBLE_CASTS = {measure: f"CAST({measure} AS DOUBLE)" for measure in MEASURES}


def entity_stats(
    bookings: DataFrame, entity: Entity, skew: SkewDetector | None = None
) -> DataFrame:
    """Compute the exact ``entity.features`` for each entity, including the null key. Undefined statistics are null."""
    values = bookings.select(entity.key, *to_aliased_columns(_MEASURE_DOUBLE_CASTS))
    return (skew or SkewDetector(bookings)).route(
        values,
        entity.key,
        ordinary=lambda df: _compute_stats_by_sorting(df, entity),
        oversized=lambda df: _compute_stats_from_value_counts(df, entity),
    )


def _compute_stats_by_sorting(values: DataFrame, entity: Entity) -> DataFrame:
    """Compute statistics for entities within the group size limit by aggregating once and sorting each measure."""
    n = "size(sorted)"
    sum_squares = f"aggregate(sorted, 0D, (so_far, value) -> so_far + pow(value - total / {n}, 2))"
    stat_exprs = [
        n,
        f"try_divide(total, {n})",
        f"IF({n} > 1, sqrt({sum_squares} / ({n} - 1)), NULL)",
    ]
    stat_exprs += quartile_exprs(
        n, lambda index: f"get(sorted, CAST({index} AS INT))"
    ).values()
    summary_expr = f"aggregate(sorted, 0D, (so_far, value) -> so_far + value, total -> {array_expr(stat_exprs)})"

    grouped = aggregate(
        values,
        [entity.key],
        {"booking": f"collect_list(struct({', '.join(MEASURES)}))"},
    )
    by_measure = f"transform({array_expr(f'booking.{name}' for name in MEASURES)}, raw -> sort_array(array_compact(raw)))"
    packed = grouped.selectExpr(
        entity.key,
        f"flatten(transform({by_measure}, sorted -> {summary_expr})) AS packed",
    )
    columns = (
        f"CAST(get(packed, {index}) AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(entity.stats_schema[1:])
    )
    return packed.selectExpr(entity.key, *columns)


def _compute_stats_from_value_counts(values: DataFrame, entity: Entity) -> DataFrame:
    """Compute statistics for entities of any size, deriving quantiles from cumulative counts of distinct values."""
    keys = [entity.key, "measure"]
    unpivoted = unpivot(
        values,
        {measure: measure for measure in MEASURES},
        "measure",
        "value",
        keep=[entity.key],
    )
    moments = aggregate(
        unpivoted,
        keys,
        {"count": "count(value)", "mean": "avg(value)", "std": "stddev_samp(value)"},
    )
    quartiles = aggregate(
        compute_value_counts(unpivoted, keys),
        keys,
        quartile_exprs("n_values", counted_value_at),
    )
    pivot_aggs = {
        entity.feature(m, name): f"max(IF(measure = '{m}', {name}, NULL))"
        for m in MEASURES
        for name in STATISTICS
    }
    return aggregate(
        moments.unionByName(quartiles, allowMissingColumns=True),
        [entity.key],
        pivot_aggs,
    )


def compute_approx_quartiles(
    bookings: DataFrame, entity: Entity, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles per entity and measure from sketches merged map-side, with rank error at most ``1 / accuracy``."""
    unpivoted = unpivot(
        bookings, _MEASURE_DOUBLE_CASTS, "measure", "value", keep=[entity.key]
    )
    quartiles_expr = f"percentile_approx(value, array(0.25D, 0.5D, 0.75D), {accuracy})"
    quartiles = aggregate(
        unpivoted,
        [entity.key, "measure"],
        {"n_values": "count(value)", "q": quartiles_expr},
    )
    return quartiles.selectExpr(
        entity.key,
        "measure",
        "n_values",
        "q[0] AS q25",
        "q[1] AS median",
        "q[2] AS q75",
    )


def search_counts(offers: DataFrame) -> DataFrame:
    """Count distinct searches per traveller as ``ranker_count``. Null travellers are grouped into one row."""
    return aggregate(
        offers, [PROFILE.key], {"ranker_count": f"count(DISTINCT {SEARCH_ID})"}
    )


def add_training_search_counts(
    offers: DataFrame, counts: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Join ``search_counts`` back to the offers they were computed from. Offers with a null traveller share one count."""
    anonymous = counts.filter(f"{PROFILE.key} IS NULL").first()
    joined = (skew or SkewDetector(offers)).join(offers, counts, PROFILE.key)
    return extend(
        joined,
        {
            "ranker_count": f"coalesce(ranker_count, {anonymous.ranker_count if anonymous else 1}L)"
        },
    )


def own_counts_by_search(
    rows: DataFrame, offers: DataFrame, counts: DataFrame, skew: SkewDetector
) -> DataFrame:
    """Add training search counts to wide ``rows``, preserving search partitioning like ``lookup_entity_stats_by_search``."""
    if is_broadcastable(counts) or skew.has_hot_keys(SEARCH_ID):
        return add_training_search_counts(rows, counts, skew)
    lookup_df = add_training_search_counts(
        _get_distinct_search_keys(offers, [PROFILE.key]), counts, skew
    )
    return _join_lookup_results(rows, lookup_df, [PROFILE.key], ["ranker_count"])


def lookup_search_counts(
    offers: DataFrame, counts: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Join saved ``search_counts`` to new offers. Null or unseen travellers default to 1, i.e. their first search."""
    joined = (skew or SkewDetector(offers)).join(offers, counts, PROFILE.key)
    return extend(joined, {"ranker_count": "coalesce(ranker_count, 1L)"})


def pack_stats(stats: DataFrame, entity: Entity) -> DataFrame:
    """Pack the ``entity_stats`` columns into the ``entity.packed`` array, with the missing sentinel for nulls."""
    packed_expr = f"transform({array_expr(entity.features)}, value -> coalesce(value, {MISSING_NUMBER}D))"
    return stats.selectExpr(entity.key, f"{packed_expr} AS {entity.packed}")


def _pack_stats_as_array_and_bytes(stats: DataFrame, entity: Entity) -> DataFrame:
    return pack_stats(stats, entity).withColumn(
        entity.packed_bytes, doubles_to_bytes(entity.packed)
    )


def lookup_entity_stats(
    offers: DataFrame,
    profile_stats: DataFrame,
    company_stats: DataFrame,
    counts: DataFrame,
    skew: SkewDetector | None = None,
    pack: Callable[[DataFrame, Entity], DataFrame] = pack_stats,
) -> DataFrame:
    """Add ``ranker_count`` and both entities' packed statistics, which are null for a null or unseen entity.

    Use only on offers the statistics were not fitted on; otherwise their own bookings leak into the features.
    """
    skew = skew or SkewDetector(offers)
    packed_profile_stats = pack(profile_stats, PROFILE)
    if is_broadcastable(counts):
        offers = skew.join(offers, packed_profile_stats, PROFILE.key)
    else:
        # Join the two lookup tables first so the offers are shuffled once instead of twice.
        counts = counts.join(packed_profile_stats.hint("merge"), PROFILE.key, "left")
    return skew.join(
        lookup_search_counts(offers, counts, skew),
        pack(company_stats, COMPANY),
        COMPANY.key,
    )


def lookup_entity_stats_by_search(
    rows: DataFrame, offers: DataFrame, tables: Sequence[DataFrame], skew: SkewDetector
) -> DataFrame:
    """Apply ``lookup_entity_stats`` with its three ``tables`` to wide ``rows``, preserving their partitioning by search.

    Tables too large to broadcast are looked up once per distinct search, traveller and company in the raw ``offers``,
    and the results are joined back by search. This is skipped if there are oversized searches, as they span partitions.
    Statistics are returned both as arrays and as bytes; Spark prunes whichever form is unused.
    """
    if all(map(is_broadcastable, tables)) or skew.has_hot_keys(SEARCH_ID):
        return lookup_entity_stats(rows, *tables, skew, _pack_stats_as_array_and_bytes)
    keys = [PROFILE.key, COMPANY.key]
    packed_cols = (
        name for entity in ENTITIES for name in (entity.packed, entity.packed_bytes)
    )
    lookup_df = lookup_entity_stats(
        _get_distinct_search_keys(offers, keys),
        *tables,
        skew,
        _pack_stats_as_array_and_bytes,
    )
    return _join_lookup_results(rows, lookup_df, keys, ["ranker_count", *packed_cols])


def _get_distinct_search_keys(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(offers, [SEARCH_ID, *keys], {ID: f"min({ID})"})


def _join_lookup_results(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from ``lookup_df`` on search and ``keys``. The comparison on ``keys`` is null-safe."""
    key_struct = f"struct({', '.join(keys)})"
    lookup_df = lookup_df.selectExpr(
        f"{SEARCH_ID} AS _search", f"array({key_struct}) AS _who", *columns
    )
    # Use array_contains because an equality would become part of the join key and force the rows to be reshuffled.
    join_condition = expr(
        f"{SEARCH_ID} = _search AND array_contains(_who, {key_struct})"
    )
    return rows.join(lookup_df.hint("merge"), join_condition, "left").drop(
        "_search", "_who"
    )
