"""DuckDB reference SQL for the ``preparation`` queries."""

from farepick.operators.carriers import POPULARITY_FEATURES
from farepick.operators.feature_table import NON_FEATURE_COLUMNS
from farepick.operators.offer_features import OFFER_FEATURES
from farepick.operators.search_features import SEARCH_FEATURES
from farepick.queries.features_sql import carrier_popularity_sql, search_features_sql
from farepick.queries.history_sql import (
    booking_history_sql,
    lookup_entity_stats_sql,
    search_counts_sql,
)
from farepick.queries.offers_sql import HOLDOUT_SPLIT
from farepick.queries.vocabulary_sql import category_codes_sql, vocabulary_sql
from farepick.schema import (
    CATEGORICAL_COLUMNS,
    COMPANY,
    ENTITIES,
    LABELLED_OFFERS_SCHEMA,
    MEASURES,
    PROFILE,
    STATISTICS,
)

_BASE_COLUMNS = {
    *LABELLED_OFFERS_SCHEMA.names,
    *OFFER_FEATURES,
    *SEARCH_FEATURES,
    *POPULARITY_FEATURES,
    "ranker_count",
}
_FEATURE_EXPRS = {
    **{name: f"coalesce({name}, -1)" for name in _BASE_COLUMNS - NON_FEATURE_COLUMNS},
    **{name: name for name in ("bySelf", "isVip", "sex")},
    **{name: f"codes.{name}" for name in CATEGORICAL_COLUMNS},
    **{
        entity.feature(measure, statistic): f"{measure}_{entity.suffix}[{index}]"
        for entity in ENTITIES
        for measure in MEASURES
        for index, statistic in enumerate(STATISTICS, start=1)
    },
}
FEATURE_NAMES = sorted(_FEATURE_EXPRS)
_FEATURE_SELECT_LIST = ", ".join(
    f"{_FEATURE_EXPRS[name]}::DOUBLE AS {name}" for name in FEATURE_NAMES
)
_FEATURE_ARRAYS = f"""
    [{", ".join(name for name in FEATURE_NAMES if name not in CATEGORICAL_COLUMNS)}] AS other_features,
    [{", ".join(sorted(CATEGORICAL_COLUMNS))}]::INT[] AS categorical_features
"""

# CTEs for the train/validation holdout split, to be placed at the start of a WITH clause.
HOLDOUT_CTES = f"""
    sides AS MATERIALIZED ({HOLDOUT_SPLIT}),
    train_side AS MATERIALIZED (SELECT * FROM train_offers WHERE Id IN (SELECT Id FROM sides WHERE side = 'train')),
    valid_side AS MATERIALIZED (
        SELECT * FROM train_offers
        WHERE ranker_id IN (SELECT ranker_id FROM sides WHERE side = 'valid' GROUP BY ALL HAVING count(*) > 10))
"""


def training_table(vocabulary: str) -> str:
    """Build SQL for the training table: labelled offers with one column per feature."""
    return f"""
    SELECT Id, ranker_id, selected, requestDate, coalesce(offers.profileId, -1) AS profileId, {_FEATURE_SELECT_LIST}
    FROM ({search_features_sql("train_offers")}) offers
    JOIN ({category_codes_sql("train_offers", vocabulary)}) codes USING (Id)
    JOIN ({carrier_popularity_sql("train_offers", "train_offers")}) USING (Id)
    JOIN ({booking_history_sql("train_offers", PROFILE)}) USING (ranker_id)
    JOIN ({booking_history_sql("train_offers", COMPANY)}) USING (ranker_id)
    JOIN ({search_counts_sql("train_offers")}) counts ON counts.profileId IS NOT DISTINCT FROM offers.profileId
    """


def scoring_table_sql(offers: str, train_offers: str, vocabulary: str) -> str:
    """Build SQL for the keys and feature columns of ``offers``, using statistics fitted on ``train_offers``."""
    return f"""
    SELECT Id, ranker_id, {_FEATURE_SELECT_LIST}
    FROM ({search_features_sql(offers)})
    JOIN ({category_codes_sql(offers, vocabulary)}) codes USING (Id)
    JOIN ({carrier_popularity_sql(offers, train_offers)}) USING (Id)
    JOIN ({lookup_entity_stats_sql(offers, train_offers)}) USING (Id, ranker_id)
    """


def unpivot_features_sql(table: str) -> str:
    """Build SQL that unpivots a feature table to one row per offer and feature."""
    return f"SELECT Id, unnest({FEATURE_NAMES}) AS feature, unnest([{', '.join(FEATURE_NAMES)}]) AS value FROM {table}"


def _feature_summary_sql(query: str, prefix: str) -> str:
    return f"""
    SELECT feature, avg((known IS NULL)::INT) AS {prefix}_missing_share, avg(known) AS {prefix}_mean,
           min(known) AS {prefix}_min, max(known) AS {prefix}_max
    FROM (SELECT feature, CASE WHEN abs(value + 1) > 1e-9 THEN value END AS known FROM ({unpivot_features_sql(f"({query})")}))
    GROUP BY feature
    """


SCORING_TABLE = scoring_table_sql("test_offers", "train_offers", "category_codes")

PREPARE_TRAINING = f"""
WITH vocabulary AS MATERIALIZED ({vocabulary_sql("train_offers")})
SELECT Id, ranker_id, selected, requestDate, profileId, {_FEATURE_ARRAYS} FROM ({training_table("vocabulary")})
"""

PREPARE_VALIDATION = f"""
WITH {HOLDOUT_CTES},
     vocabulary AS MATERIALIZED ({vocabulary_sql("train_side")}),
     features AS MATERIALIZED ({scoring_table_sql("valid_side", "train_side", "vocabulary")})
SELECT Id, ranker_id, selected, {_FEATURE_ARRAYS} FROM features JOIN (SELECT Id, selected FROM valid_side) USING (Id)
"""

PREPARE_SCORING = f"SELECT Id, ranker_id, {_FEATURE_ARRAYS} FROM ({SCORING_TABLE})"

RANKING_DATASET = f"""
SELECT Id, ranker_id, selected,
       row_number() OVER (ORDER BY ranker_id, Id) - 1 AS row_no,
       dense_rank() OVER (ORDER BY ranker_id) - 1 AS group_no,
       count(*) OVER (PARTITION BY ranker_id) AS group_size,
       [CASE WHEN abs(value + 1) > 1e-9 THEN value END FOR value IN features] AS features
FROM (
    SELECT Id, ranker_id, selected, [{", ".join(FEATURE_NAMES)}] AS features FROM ({training_table("category_codes")}))
"""

FEATURE_SKEW_REPORT = f"""
SELECT * FROM ({_feature_summary_sql(training_table("category_codes"), "train")})
FULL JOIN ({_feature_summary_sql(SCORING_TABLE, "scoring")}) USING (feature)
"""
