"""Point-in-time and all-time booking statistics for travellers and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import array_expr, extend
from farepick.operators import entity_stats as stats
from farepick.operators.bookings import find_anchored_bookings, find_bookings
from farepick.operators.history import compute_booking_history, fill_missing_history
from farepick.operators.sketched_history import compute_approx_booking_history
from farepick.queries.tables import (
    fit_with_saved_codes,
    statistic_array_exprs,
    train_offers,
    load_test_offers,
)
from farepick.schema import COMPANY, ENTITIES, ID, MEASURES, PROFILE, SEARCH_ID, Entity
from farepick.sources.outputs import save_table
from farepick.sources.workspace import materialize, new_scratch_path


def _compute_entity_history(offers: DataFrame, entity: Entity) -> DataFrame:
    history = compute_booking_history(
        materialize(find_anchored_bookings(offers)), entity
    )
    return fill_missing_history(history, offers, entity).selectExpr(
        SEARCH_ID, *statistic_array_exprs(entity)
    )


def _compute_and_save_stats(offers: DataFrame, entity: Entity) -> DataFrame:
    entity_stats = stats.entity_stats(materialize(find_bookings(offers)), entity)
    saved_stats = save_table(
        entity_stats, new_scratch_path(offers.sparkSession, f"{entity.name}-stats")
    )
    return extend(saved_stats, {entity.packed: array_expr(entity.features)}).selectExpr(
        entity.key, *statistic_array_exprs(entity)
    )


def chosen_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all booked offers with the 16 measures used to build history features."""
    return find_bookings(train_offers(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, median and quartiles of the traveller's prior bookings per search and measure."""
    return _compute_entity_history(train_offers(spark, data_dir), PROFILE)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, median and quartiles of the company's prior bookings per search and measure."""
    return _compute_entity_history(train_offers(spark, data_dir), COMPANY)


def approx_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and quartiles (within 2% rank error) of the company's prior bookings per search and measure."""
    offers = train_offers(spark, data_dir)
    history = compute_approx_booking_history(
        materialize(find_anchored_bookings(offers)), COMPANY
    )
    feature_exprs = {
        name: f"get({COMPANY.packed}, {index})"
        for index, name in enumerate(COMPANY.features)
    }
    count_exprs, quartile_exprs = [], []
    for measure in MEASURES:
        count, *quartiles = (
            feature_exprs[COMPANY.feature(measure, stat)]
            for stat in ("count", "q25", "median", "q75")
        )
        count_exprs.append(
            f"CAST({count} AS BIGINT) AS {COMPANY.feature(measure, 'count')}"
        )
        quartile_exprs.append(
            f"array({', '.join(quartiles)}) AS {COMPANY.feature(measure, 'quartiles')}"
        )
    return fill_missing_history(history, offers, COMPANY).selectExpr(
        SEARCH_ID, *count_exprs, *quartile_exprs
    )


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save all-time booking statistics for each traveller."""
    return _compute_and_save_stats(train_offers(spark, data_dir), PROFILE)


def company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save all-time booking statistics for each company."""
    return _compute_and_save_stats(train_offers(spark, data_dir), COMPANY)


def approx_company_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure over all bookings of each company."""
    return stats.compute_approx_quartiles(
        find_bookings(train_offers(spark, data_dir)), COMPANY
    )


def profile_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save each traveller's search count, which distinguishes frequent users from new ones."""
    return save_table(
        stats.search_counts(train_offers(spark, data_dir)),
        new_scratch_path(spark, "search-counts"),
    )


def lookup_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join test offers to the fitted traveller statistics, company statistics and traveller search counts."""
    state = fit_with_saved_codes(
        train_offers(spark, data_dir), data_dir
    ).state_for_scoring()
    offers = load_test_offers(spark, data_dir).select(
        ID, SEARCH_ID, PROFILE.key, COMPANY.key
    )
    enriched = stats.lookup_entity_stats(
        offers, state.profile_stats, state.company_stats, state.encodings.search_counts
    )
    enriched = extend(
        enriched,
        {
            entity.packed: f"coalesce({entity.packed}, {stats.MISSING_STATS_EXPR})"
            for entity in ENTITIES
        },
    )
    return enriched.selectExpr(
        ID,
        SEARCH_ID,
        *statistic_array_exprs(PROFILE),
        *statistic_array_exprs(COMPANY),
        "ranker_count",
    )
