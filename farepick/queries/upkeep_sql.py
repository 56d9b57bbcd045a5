"""DuckDB reference SQL for the ``upkeep`` queries. Results are fully recomputed from the merged offers."""

from farepick.queries.history_sql import bookings_sql, booking_history_sql, statistics
from farepick.queries.offers_sql import PACKED_OFFER_COLUMNS
from farepick.queries.vocabulary_sql import categories_sql
from farepick.schema import ENTITIES, LABELLED_OFFERS_SCHEMA, MEASURES, PROFILE

LATEST_OFFER_VERSIONS = "SELECT * FROM offer_feed QUALIFY row_number() OVER (PARTITION BY Id ORDER BY delivery_id DESC) = 1"

_OFFER_COLUMNS_SQL = ", ".join(LABELLED_OFFERS_SCHEMA.names)
_MERGED_CTE = f"""
    merged AS (
        SELECT {_OFFER_COLUMNS_SQL}, 'kept' AS merge_action FROM train_offers WHERE Id NOT IN (SELECT Id FROM offer_feed)
        UNION ALL
        SELECT {_OFFER_COLUMNS_SQL}, CASE WHEN Id IN (SELECT Id FROM train_offers) THEN 'updated' ELSE 'inserted' END
        FROM ({LATEST_OFFER_VERSIONS}))
"""

MERGE_OFFER_FEED = (
    f"WITH {_MERGED_CTE} SELECT {PACKED_OFFER_COLUMNS}, merge_action FROM merged"
)
BACKFILL_HISTORY = (
    f"WITH {_MERGED_CTE} SELECT * FROM ({booking_history_sql('merged', PROFILE)})"
)

_MEASURE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{entity.name}' AS entity, {entity.key} AS entity_id, unnest({list(MEASURES)}) AS measure,
               unnest([{", ".join(MEASURES)}]) AS value
        FROM bookings WHERE {entity.key} IS NOT NULL"""
    for entity in ENTITIES
)
_STATISTIC_ALIASES = zip(
    statistics("value"), ("n_values", "mean", "std", "median", "q25", "q75")
)
REFRESH_ENTITY_STATS = f"""
WITH {_MERGED_CTE}, bookings AS ({bookings_sql("merged")})
SELECT entity, entity_id, measure, {", ".join(f"{expr} AS {alias}" for expr, alias in _STATISTIC_ALIASES)}
FROM ({_MEASURE_VALUES_SQL}) GROUP BY entity, entity_id, measure
"""

EXTEND_VOCABULARY = f"""
SELECT column_name, category, code AS old_code, code FROM category_codes
UNION ALL
SELECT column_name, category, NULL,
       (coalesce(highest, -1) + row_number() OVER (PARTITION BY column_name ORDER BY category))::INT
FROM (
    SELECT column_name, category FROM ({categories_sql("offer_feed")}) WHERE category IS NOT NULL
    EXCEPT
    SELECT column_name, category FROM category_codes)
LEFT JOIN (SELECT column_name, max(code) AS highest FROM category_codes GROUP BY column_name) USING (column_name)
"""
