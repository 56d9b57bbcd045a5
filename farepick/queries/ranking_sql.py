"""DuckDB reference SQL for the ``ranking`` queries. Trees are traversed with a recursive CTE."""

from farepick.queries.features_sql import hour_expr
from farepick.queries.preparation_sql import SCORING_TABLE, unpivot_features_sql


def tree_scores_sql(table: str, mask_condition: str = "false") -> str:
    """Build SQL for the ``leaf_value`` per offer and tree; features matching ``mask_condition`` count as missing."""
    return f"""
    WITH RECURSIVE
        known AS MATERIALIZED (SELECT * FROM ({unpivot_features_sql(table)}) WHERE value != -1 AND NOT ({mask_condition})),
        walk AS (
            SELECT Id, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_no = 0)) AS node_id FROM {table}
            UNION ALL
            SELECT Id, CASE WHEN value IS NULL THEN missing_node WHEN value < threshold THEN yes_node ELSE no_node END
            FROM walk JOIN tree_nodes USING (node_id) LEFT JOIN known USING (Id, feature)
            WHERE feature IS NOT NULL)
    SELECT Id, member_no, tree_no, coalesce(sum(leaf_value) FILTER (feature IS NULL), 0) AS leaf_value
    FROM walk JOIN tree_nodes USING (node_id) GROUP BY Id, member_no, tree_no
    """


def penalty_pass_sql(
    scored: str, column: str, factor: str, max_alias: str, by: str = "ranker_id"
) -> str:
    """Build SQL that applies one re-ranking pass to a query and adds the group's maximum score as ``max_alias``."""
    return f"""
    SELECT * REPLACE (pred_score - {factor}::DOUBLE * ({max_alias} - pred_score) AS pred_score)
    FROM (SELECT *, max(pred_score) OVER (PARTITION BY {by}, {column}) AS {max_alias} FROM ({scored}))
    """


def outbound_hours_sql(scored: str, offers: str) -> str:
    """Build SQL that joins the outbound departure and arrival hours onto scored offers."""
    return f"""
    SELECT scored.*, {hour_expr("legs0_departureAt")} AS departure_hour, {hour_expr("legs0_arrivalAt")} AS arrival_hour
    FROM {scored} scored LEFT JOIN {offers} offers ON offers.Id = scored.Id
    """


def rerank_sql(scored: str, offers: str) -> str:
    """Build SQL that applies the departure-hour penalty followed by the arrival-hour penalty."""
    departure_pass = penalty_pass_sql(
        outbound_hours_sql(scored, offers),
        "departure_hour",
        "0.1",
        "max_score_same_departure",
    )
    return penalty_pass_sql(
        departure_pass, "arrival_hour", "0.1", "max_score_same_arrival"
    )


def _ranking_sql(scored: str) -> str:
    rank_expr = (
        "row_number() OVER (PARTITION BY ranker_id ORDER BY pred_score DESC, Id)::INT"
    )
    return f"SELECT Id, ranker_id, {rank_expr} AS selected FROM {scored}"


def member_score_sum_sql(members: range) -> str:
    """Build a SQL expression that sums the logged scores of the given ensemble members."""
    return " + ".join(f"score_{member_no}::DOUBLE" for member_no in members)


ENSEMBLE_SCORE = f"""
WITH features AS MATERIALIZED ({SCORING_TABLE})
SELECT Id, ranker_id, list(score ORDER BY member_no) AS scores, sum(score) AS pred_score
FROM (SELECT Id, member_no, sum(leaf_value) AS score FROM ({tree_scores_sql("features")}) GROUP BY Id, member_no)
JOIN test_offers USING (Id)
GROUP BY Id, ranker_id
"""

RANK_OFFERS = _ranking_sql(f"({ENSEMBLE_SCORE})")
RANK_OFFERS_DIVERSIFIED = _ranking_sql(
    f"({rerank_sql(f'({ENSEMBLE_SCORE})', 'test_offers')})"
)
RANKING_CSV = _ranking_sql("scored_offers")

TOP_K_PER_SEARCH = """
SELECT ranker_id, row_number() OVER (PARTITION BY ranker_id ORDER BY pred_score DESC, Id)::INT AS score_rank,
       Id, pred_score, selected
FROM scored_offers QUALIFY score_rank <= 3
"""

COLD_START_ROUTING = f"""
WITH counts AS (
    SELECT profileId, count(DISTINCT ranker_id) AS n_searches FROM train_offers
    WHERE ranker_id NOT IN (SELECT ranker_id FROM member_scores) GROUP BY profileId)
SELECT Id, member_scores.ranker_id, coalesce(n_searches, 1) AS ranker_count,
       CASE WHEN ranker_count = 1 THEN {member_score_sum_sql(range(0, 10, 2))} ELSE {member_score_sum_sql(range(1, 10, 2))} END
           AS pred_score
FROM member_scores LEFT JOIN train_offers USING (Id) LEFT JOIN counts USING (profileId)
"""

_SCORES_WITH_CARRIER = """
SELECT Id, scored_offers.ranker_id, coalesce(legs0_segments0_marketingCarrier_code, 'missing') AS carrier, pred_score
FROM scored_offers LEFT JOIN train_offers USING (Id)
"""
COLUMN_PENALTY = penalty_pass_sql(
    _SCORES_WITH_CARRIER, "carrier", "0.05", "max_score_same_carrier"
)
HOUR_PENALTY = (
    f"SELECT * EXCLUDE (selected) FROM ({rerank_sql('scored_offers', 'train_offers')})"
)
