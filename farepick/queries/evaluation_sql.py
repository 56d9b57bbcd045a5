"""DuckDB reference SQL for the ``evaluation`` queries. Each search is fully sorted for simplicity."""

from farepick.evaluation.comparisons import PENALTY_CANDIDATES
from farepick.evaluation.model_checks import FEATURE_FAMILIES
from farepick.queries.features_sql import offer_features_sql
from farepick.queries.history_sql import nearest_rank_expr
from farepick.queries.preparation_sql import HOLDOUT_CTES, scoring_table_sql
from farepick.queries.ranking_sql import (
    member_score_sum_sql,
    penalty_pass_sql,
    rerank_sql,
    tree_scores_sql,
    outbound_hours_sql,
)

_HIT_METRICS = """
    count(group_size) AS n_searches, count(*) FILTER (booked_rank <= 3) AS n_hits,
    n_hits / nullif(n_searches, 0) AS hit_rate
"""
_IS_HIT = "coalesce(booked_rank <= 3, false)"


def _search_outcomes_sql(
    scored: str, order_by: str = "pred_score DESC", by: str = "ranker_id"
) -> str:
    return f"""
    SELECT {by}, count(*) AS group_size, min(place) FILTER (selected = 1) AS booked_rank, min(Id) AS first_id,
           list(Id) FILTER (place <= 3) AS shortlist
    FROM (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order_by}, Id) AS place FROM {scored})
    GROUP BY {by} HAVING count(*) > 10
    """


def _ndcg_per_search_sql(scored: str, by: str = "ranker_id") -> str:
    return f"""
    SELECT {by}, sum(selected) AS n_booked,
           coalesce(sum(selected / log2(place + 1)) FILTER (place <= 3)
                    / nullif(sum(selected / log2(ideal + 1)) FILTER (ideal <= 3), 0), 1) AS ndcg
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY pred_score DESC, Id) AS place,
               row_number() OVER (PARTITION BY {by} ORDER BY selected DESC) AS ideal
        FROM {scored})
    GROUP BY {by}
    """


_LIVE_OUTCOMES = _search_outcomes_sql("scored_offers")

HIT_RATE = f"SELECT {_HIT_METRICS} FROM ({_LIVE_OUTCOMES})"

NDCG_AT_K = f"""
SELECT count(*) AS n_searches, count(*) FILTER (n_booked = 0) AS n_unbooked, avg(ndcg) AS ndcg
FROM ({_ndcg_per_search_sql("scored_offers")})
"""

HIT_RATE_CURVE = f"""
WITH outcomes AS MATERIALIZED ({_LIVE_OUTCOMES})
SELECT *, n_hits / nullif(n_searches, 0) AS hit_rate
FROM (
    SELECT k::INT AS k, (SELECT count(*) FROM outcomes) AS n_searches,
           (SELECT count(*) FROM outcomes WHERE booked_rank <= lengths.k) AS n_hits
    FROM range(1, 21) lengths(k))
"""

GROUP_SIZE_QUANTILES = f"""
SELECT count(*) AS n_searches, min(group_size) AS min_size, {nearest_rank_expr("group_size", 0.25)} AS q25,
       {nearest_rank_expr("group_size", 0.5)} AS q50, {nearest_rank_expr("group_size", 0.75)} AS q75, max(group_size) AS max_size
FROM ({_LIVE_OUTCOMES})
"""

HIT_RATE_BY_SIZE_BAND = f"""
WITH sizes AS ({GROUP_SIZE_QUANTILES})
SELECT band, k, count(*) AS n_searches, count(*) FILTER (booked_rank <= k) AS n_hits, n_hits / n_searches AS hit_rate
FROM (
    SELECT booked_rank, unnest(range(1, 21))::INT AS k,
           CASE WHEN group_size <= (SELECT q25 FROM sizes) THEN 'small'
                WHEN group_size <= (SELECT q75 FROM sizes) THEN 'medium' ELSE 'large' END AS band
    FROM ({_LIVE_OUTCOMES}))
GROUP BY band, k
"""

HIT_RATE_BY_LOG_BIN = f"""
WITH bounded AS (SELECT *, min(group_size) OVER () AS lo, max(group_size) OVER () AS hi FROM ({_LIVE_OUTCOMES})),
     edged AS (SELECT *, [lo * pow(hi / lo, i / 50) FOR i IN range(51)] AS edges FROM bounded),
     binned AS (
         SELECT *, CASE WHEN lo = hi THEN 0
                        ELSE len([edge FOR edge IN edges[2:50] IF edge <= group_size + 1e-9]) END::INT AS bin_idx
         FROM edged)
SELECT bin_idx, max(edges[bin_idx + 1] + edges[bin_idx + 2]) / 2 AS bin_center, avg({_IS_HIT}::INT) AS hitrate3,
       count(*) AS n_groups
FROM binned GROUP BY bin_idx HAVING count(*) >= 3
"""

_SCORED_OFFERS_WITH_PRICE = "(SELECT scored_offers.*, totalPrice FROM scored_offers LEFT JOIN train_offers USING (Id))"
HIT_RATE_BY_COMPANY = f"""
SELECT companyID, {_HIT_METRICS}, avg(cheapest_hits::INT) AS cheapest_hit_rate
FROM ({_LIVE_OUTCOMES})
JOIN (SELECT ranker_id, {_IS_HIT} AS cheapest_hits FROM ({_search_outcomes_sql(_SCORED_OFFERS_WITH_PRICE, "totalPrice NULLS LAST")})) USING (ranker_id)
LEFT JOIN train_offers ON Id = first_id
GROUP BY companyID
"""

HIT_RATE_BY_HISTORY_DEPTH = f"""
SELECT CASE WHEN depth = 0 THEN '0' WHEN depth < 3 THEN '1-2' WHEN depth < 10 THEN '3-9' ELSE '10+' END AS depth_band,
       {_HIT_METRICS}
FROM (
    SELECT outcomes.ranker_id, group_size, booked_rank, count(earlier.Id) AS depth
    FROM ({_LIVE_OUTCOMES}) outcomes
    LEFT JOIN train_offers own ON own.Id = first_id
    LEFT JOIN (SELECT * FROM train_offers WHERE selected = 1) earlier ON earlier.profileId = own.profileId
        AND earlier.requestDate < own.requestDate AND earlier.ranker_id != outcomes.ranker_id
    GROUP BY outcomes.ranker_id, group_size, booked_rank)
GROUP BY depth_band
"""

_BASELINE_ORDERS = {
    "listed": "Id",
    "cheapest": "totalPrice NULLS LAST",
    "fastest": "total_duration",
    "fewest_flights": "l0_seg",
}
BASELINE_HIT_RATES = f"WITH offers AS ({offer_features_sql('train_offers')}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS baseline, {_HIT_METRICS} FROM ({_search_outcomes_sql('offers', order_by)})"
    for name, order_by in _BASELINE_ORDERS.items()
)


def _member_hit_rate_sql(members: range) -> str:
    return f"(SELECT avg({_IS_HIT}::INT) FROM ({_search_outcomes_sql('member_scores', f'{member_score_sum_sql(members)} DESC')}))"


ENSEMBLE_HIT_RATES = " UNION ALL ".join(
    f"""SELECT {member_no} AS member_no, (SELECT count(*) FROM ({_search_outcomes_sql("member_scores", "Id")})) AS n_searches,
               {_member_hit_rate_sql(range(member_no, member_no + 1))} AS member_hit_rate,
               {_member_hit_rate_sql(range(member_no + 1))} AS running_hit_rate"""
    for member_no in range(10)
)


def _greedy_step_sql(step_no: int) -> str:
    candidate_scores = f"""(
        SELECT Id, ranker_id, selected, member_no, list_sum([scores[used + 1] FOR used IN tried]) AS pred_score
        FROM (SELECT *, unnest(range(10))::INT AS member_no FROM listed) JOIN unused_{step_no} USING (member_no))"""
    return f"""
    unused_{step_no} AS MATERIALIZED (
        SELECT member_no, list_append(chosen, member_no) AS tried
        FROM (SELECT chosen, unnest(range(10))::INT AS member_no FROM step_{step_no - 1})
        WHERE NOT list_contains(chosen, member_no)),
    step_{step_no} AS MATERIALIZED (
        SELECT {step_no} AS step_no, member_no, tried AS chosen, {_HIT_METRICS}
        FROM unused_{step_no} LEFT JOIN ({_search_outcomes_sql(candidate_scores, by="ranker_id, member_no")}) USING (member_no)
        GROUP BY member_no, tried ORDER BY n_hits DESC, member_no LIMIT 1)"""


GREEDY_MEMBER_SELECTION = f"""
WITH listed AS (SELECT *, [{", ".join(f"score_{member_no}" for member_no in range(10))}]::DOUBLE[] AS scores FROM member_scores),
     step_0 AS (SELECT []::INT[] AS chosen),
     {", ".join(map(_greedy_step_sql, range(1, 11)))}
SELECT step_no, member_no, n_hits, hit_rate
FROM ({" UNION ALL ".join(f"SELECT * FROM step_{step_no}" for step_no in range(1, 11))})
"""

COMPARE_RANKERS = f"""
WITH shared AS (
         SELECT scored_offers.*, {member_score_sum_sql(range(10))} AS trial_score
         FROM scored_offers JOIN member_scores USING (Id)),
     live AS (SELECT *, {_IS_HIT} AS hits FROM ({_search_outcomes_sql("shared")})),
     trial AS (SELECT *, {_IS_HIT} AS hits FROM ({_search_outcomes_sql("shared", "trial_score DESC")}))
SELECT count(*) AS n_searches,
       count(*) FILTER (live.hits AND trial.hits) AS n_both_hit,
       count(*) FILTER (live.hits AND NOT trial.hits) AS n_live_only,
       count(*) FILTER (NOT live.hits AND trial.hits) AS n_trial_only,
       count(*) FILTER (NOT live.hits AND NOT trial.hits) AS n_neither,
       avg(len(list_intersect(live.shortlist, trial.shortlist))) AS mean_overlap
FROM live JOIN trial USING (ranker_id)
"""

RERANK_HIT_RATE = f"""
WITH lowered AS ({rerank_sql("scored_offers", "train_offers")}),
     plain AS (SELECT *, {_IS_HIT}::INT AS hits FROM ({_LIVE_OUTCOMES})),
     reranked AS (SELECT *, {_IS_HIT}::INT AS hits FROM ({_search_outcomes_sql("lowered")}))
SELECT count(*) AS n_searches, avg(plain.hits) AS hit_rate_plain, avg(reranked.hits) AS hit_rate_reranked,
       count(*) FILTER (reranked.hits > plain.hits) AS n_gained, count(*) FILTER (reranked.hits < plain.hits) AS n_lost
FROM plain JOIN reranked USING (ranker_id)
"""

_SWEEP_KEYS = "ranker_id, hour_round, penalty_percent"


def _sweep_pass_sql(scored: str, hour_prefix: str) -> str:
    bucket = f"round_even({hour_prefix}_hour / hour_round, 0) * hour_round % 24"
    return penalty_pass_sql(
        scored,
        bucket,
        "(penalty_percent / 100)",
        f"best_by_{hour_prefix}",
        by=_SWEEP_KEYS,
    )


PENALTY_SWEEP = f"""
WITH grid AS (
         SELECT *, unnest([0, 5, 10, 20]) AS penalty_percent
         FROM (SELECT *, unnest([1, 2, 3]) AS hour_round FROM ({outbound_hours_sql("scored_offers", "train_offers")}))),
     lowered AS ({_sweep_pass_sql(_sweep_pass_sql("SELECT * FROM grid", "departure"), "arrival")})
SELECT hour_round, penalty_percent, {_HIT_METRICS}
FROM (SELECT *, unnest([0, 5, 10, 20]) AS penalty_percent FROM (SELECT unnest([1, 2, 3]) AS hour_round))
LEFT JOIN ({_search_outcomes_sql("lowered", by=_SWEEP_KEYS)}) USING (hour_round, penalty_percent)
GROUP BY hour_round, penalty_percent
"""


def _single_pass_hit_rate_sql(column: str, penalty_factor: float) -> str:
    penalized_scores = penalty_pass_sql(
        "SELECT * FROM described", column, str(penalty_factor), "best"
    )
    return f"SELECT '{column}' AS column_name, {_HIT_METRICS} FROM ({_search_outcomes_sql(f'({penalized_scores})')})"


PENALTY_BY_COLUMN = f"""
WITH described AS MATERIALIZED (
    SELECT scored_offers.*, {", ".join(PENALTY_CANDIDATES)}
    FROM scored_offers LEFT JOIN ({offer_features_sql("train_offers")}) USING (Id))
SELECT *, n_hits - (SELECT n_hits FROM ({HIT_RATE})) AS hits_gained
FROM ({" UNION ALL ".join(_single_pass_hit_rate_sql(*candidate) for candidate in PENALTY_CANDIDATES.items())})
"""

TOP_FEATURES = """
SELECT feature, avg(gain) AS importance, row_number() OVER (ORDER BY avg(gain) DESC, feature)::INT AS feature_rank
FROM tree_nodes WHERE member_no = 0 AND feature IS NOT NULL AND gain IS NOT NULL
GROUP BY feature QUALIFY feature_rank <= 10
"""

FEATURE_GAIN_TOTALS = """
SELECT member_no, feature, count(*) AS n_splits, count(DISTINCT tree_no) AS n_trees, sum(gain) AS total_gain,
       avg(gain) AS mean_gain,
       row_number() OVER (PARTITION BY member_no ORDER BY sum(gain) DESC, feature)::INT AS feature_rank
FROM tree_nodes WHERE feature IS NOT NULL AND gain IS NOT NULL
GROUP BY member_no, feature QUALIFY feature_rank <= 1000
"""

_VALIDATION_CTES = f"""
WITH {HOLDOUT_CTES},
     features AS MATERIALIZED ({scoring_table_sql("valid_side", "train_side", "category_codes")}),
     labels AS (SELECT Id, ranker_id, selected FROM valid_side)
"""


def _ablation_sql(family: str) -> str:
    mask_condition = (
        f"list_contains({list(FEATURE_FAMILIES[family])}::VARCHAR[], feature)"
    )
    scores = f"SELECT Id, sum(leaf_value) AS pred_score FROM ({tree_scores_sql('features', mask_condition)}) GROUP BY Id"
    return f"SELECT '{family}' AS family, {_HIT_METRICS} FROM ({_search_outcomes_sql(f'({scores}) JOIN labels USING (Id)')})"


FEATURE_FAMILY_KNOCKOUT = _VALIDATION_CTES + " UNION ALL ".join(
    map(_ablation_sql, FEATURE_FAMILIES)
)

NDCG_BY_ROUND = f"""
{_VALIDATION_CTES},
     staged AS (
         SELECT *, sum(leaf_value) OVER (PARTITION BY Id, member_no ORDER BY tree_no) AS pred_score
         FROM ({tree_scores_sql("features")}) JOIN labels USING (Id)),
     points AS (
         SELECT member_no, tree_no FROM tree_nodes GROUP BY member_no, tree_no
         QUALIFY tree_no % 4 = 0 OR tree_no = max(tree_no) OVER (PARTITION BY member_no)),
     reported AS (SELECT * FROM staged JOIN points USING (member_no, tree_no))
SELECT member_no, tree_no, count(ranker_id) AS n_searches, avg(ndcg) AS ndcg
FROM points LEFT JOIN ({_ndcg_per_search_sql("reported", by="ranker_id, member_no, tree_no")}) USING (member_no, tree_no)
GROUP BY member_no, tree_no
"""
