"""DuckDB reference SQL for the final results of ``streams``, as batch queries over the full input."""

from farepick.operators.offer_features import OFFER_FEATURES
from farepick.queries.features_sql import offer_features_sql
from farepick.queries.ranking_sql import RANK_OFFERS
from farepick.queries.upkeep_sql import LATEST_OFFER_VERSIONS

STREAM_OFFER_FEATURES = f"""
SELECT DISTINCT delivery_id, sent_at, Id, ranker_id, selected, {", ".join(OFFER_FEATURES)}
FROM ({offer_features_sql("offer_feed")})
"""

STREAM_PROFILE_STATS = f"""
SELECT profileId, count(DISTINCT ranker_id) AS ranker_count, count(*) FILTER (selected = 1) AS n_bookings,
       avg(legs0_departureAt_hour) FILTER (selected = 1) AS legs0_departureAt_hour_pr_mean,
       stddev_samp(legs0_departureAt_hour) FILTER (selected = 1) AS legs0_departureAt_hour_pr_std,
       avg(baggage_total) FILTER (selected = 1) AS baggage_total_pr_mean,
       stddev_samp(baggage_total) FILTER (selected = 1) AS baggage_total_pr_std
FROM ({offer_features_sql(f"({LATEST_OFFER_VERSIONS})")})
WHERE profileId IS NOT NULL GROUP BY profileId
"""

STREAM_CARRIER_POPULARITY = """
SELECT leg, carrier, count(*) AS n_offers, count(*) FILTER (selected = 1) AS n_booked, avg(selected) AS popularity
FROM (
    SELECT 0 AS leg, legs0_segments0_marketingCarrier_code AS carrier, selected FROM train_offers
    UNION ALL
    SELECT 1, legs1_segments0_marketingCarrier_code, selected FROM train_offers)
WHERE carrier IS NOT NULL GROUP BY leg, carrier
"""

STREAM_TOP_OFFERS = """
SELECT ranker_id, row_number() OVER (PARTITION BY ranker_id ORDER BY pred_score DESC, Id)::INT AS score_rank,
       Id, pred_score, count(*) OVER (PARTITION BY ranker_id) AS n_seen
FROM scored_offers QUALIFY score_rank <= 3
"""

STREAM_DAILY_HIT_RATE = """
SELECT request_day, count(*) AS n_searches, count(*) FILTER (hits) AS n_hits, n_hits / n_searches AS hit_rate
FROM (
    SELECT min(requestDate)::DATE AS request_day, bool_or(scored.selected = 1 AND place <= 3) AS hits
    FROM (SELECT *, row_number() OVER (PARTITION BY ranker_id ORDER BY pred_score DESC, Id) AS place
          FROM scored_offers) scored
    LEFT JOIN train_offers USING (Id)
    GROUP BY scored.ranker_id HAVING count(*) > 10)
GROUP BY request_day
"""

STREAM_RANK_OFFERS = RANK_OFFERS
