"""DuckDB reference SQL for the ``history`` queries. Each search is joined to all prior bookings for simplicity."""

from farepick.queries.features_sql import search_features_sql
from farepick.schema import COMPANY, ENTITIES, MEASURES, PROFILE, Entity


def bookings_sql(offers: str) -> str:
    """Return SQL that selects booked offers and their measures from a table of raw offers."""
    return f"""
    SELECT Id, ranker_id, requestDate, profileId, companyID, {", ".join(MEASURES)}
    FROM ({search_features_sql(offers)}) WHERE selected = 1
    """


def nearest_rank_expr(column: str, quantile: float) -> str:
    """Return the aggregate expression for a nearest-rank quantile."""
    return f"list_sort(list({column}), 'ASC', 'NULLS LAST')[floor((count({column}) - 1) * {quantile} + 0.5)::BIGINT + 1]"


def statistics(column: str) -> list[str]:
    """Return aggregate expressions for count, mean, sample standard deviation, median, q25 and q75."""
    builtin_aggs = [
        f"{function}({column}::DOUBLE)"
        for function in ("count", "avg", "stddev_samp", "median")
    ]
    return [
        *builtin_aggs,
        nearest_rank_expr(column, 0.25),
        nearest_rank_expr(column, 0.75),
    ]


def booking_history_sql(offers: str, entity: Entity) -> str:
    """Return SQL for statistics over the entity's prior bookings, as one list per search and measure."""
    stat_exprs = (
        f"[{', '.join(f'coalesce({agg}, -1)' for agg in statistics(f'earlier.{measure}'))}] AS {measure}_{entity.suffix}"
        for measure in MEASURES
    )
    return f"""
    WITH bookings AS MATERIALIZED ({bookings_sql(offers)}),
         anchors AS (SELECT * FROM bookings QUALIFY Id = max(Id) OVER (PARTITION BY ranker_id))
    SELECT searches.ranker_id, {", ".join(stat_exprs)}
    FROM (SELECT DISTINCT ranker_id FROM {offers}) searches
    LEFT JOIN anchors ON anchors.ranker_id = searches.ranker_id
    LEFT JOIN bookings earlier ON earlier.{entity.key} = anchors.{entity.key}
        AND earlier.requestDate < anchors.requestDate AND earlier.ranker_id != anchors.ranker_id
    GROUP BY searches.ranker_id
    """


def entity_stats_sql(offers: str, entity: Entity) -> str:
    """Return SQL for all-time booking statistics, as one list per entity and measure."""
    stat_exprs = (
        f"[{', '.join(statistics(measure))}] AS {measure}_{entity.suffix}"
        for measure in MEASURES
    )
    return f"SELECT {entity.key}, {', '.join(stat_exprs)} FROM ({bookings_sql(offers)}) GROUP BY {entity.key}"


def search_counts_sql(offers: str) -> str:
    """Return SQL that counts distinct searches per traveller."""
    return f"SELECT profileId, count(DISTINCT ranker_id) AS ranker_count FROM {offers} GROUP BY profileId"


def lookup_entity_stats_sql(offers: str, fitted_on: str) -> str:
    """Return SQL for each offer's keys with the entity statistics and search counts computed from ``fitted_on``."""
    stat_exprs = (
        f"[{', '.join(f'coalesce({column}[{index}], -1)' for index in range(1, 7))}] AS {column}"
        for column in (
            f"{measure}_{entity.suffix}" for entity in ENTITIES for measure in MEASURES
        )
    )
    return f"""
    SELECT Id, ranker_id, {", ".join(stat_exprs)}, coalesce(ranker_count, 1) AS ranker_count
    FROM {offers}
    LEFT JOIN ({entity_stats_sql(fitted_on, PROFILE)}) USING (profileId)
    LEFT JOIN ({entity_stats_sql(fitted_on, COMPANY)}) USING (companyID)
    LEFT JOIN ({search_counts_sql(fitted_on)}) USING (profileId)
    """


CHOSEN_OFFERS = bookings_sql("train_offers")
PROFILE_HISTORY = booking_history_sql("train_offers", PROFILE)
COMPANY_HISTORY = booking_history_sql("train_offers", COMPANY)
PROFILE_STATS = entity_stats_sql("train_offers", PROFILE)
COMPANY_STATS = entity_stats_sql("train_offers", COMPANY)
PROFILE_SEARCH_COUNTS = search_counts_sql("train_offers")
LOOKUP_ENTITY_STATS = lookup_entity_stats_sql("test_offers", fitted_on="train_offers")
