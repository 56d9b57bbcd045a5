"""DuckDB reference SQL for the only ``training`` query that does not depend on a trained model."""

PAIR_GRADIENTS = """
WITH ranked AS (
         SELECT *, 1 / log2(1 + row_number() OVER (PARTITION BY ranker_id ORDER BY pred_score DESC, Id)) AS discount
         FROM scored_offers),
     ideals AS (
         SELECT ranker_id, list_sum([1 / log2(place + 2) FOR place IN range(n_booked)]) AS ideal
         FROM (SELECT ranker_id, count(*) AS n_booked FROM scored_offers WHERE selected = 1 GROUP BY ranker_id)),
     pairs AS (
         SELECT booked.Id AS booked_id, other.Id AS other_id,
                1 / (1 + exp(least(booked.pred_score - other.pred_score, 700))) AS rho,
                abs(booked.discount - other.discount) / ideal AS weight
         FROM ranked booked JOIN ranked other USING (ranker_id) JOIN ideals USING (ranker_id)
         WHERE booked.selected = 1 AND other.selected != 1),
     terms AS (
         SELECT booked_id AS Id, 1 AS direction, rho, weight FROM pairs
         UNION ALL
         SELECT other_id, -1, rho, weight FROM pairs)
SELECT Id, ranker_id,
       coalesce(sum(direction * rho), 0) AS pull,
       coalesce(sum(rho * (1 - rho)), 0) AS curvature,
       coalesce(sum(direction * rho * weight), 0) AS ndcg_pull,
       coalesce(sum(rho * (1 - rho) * weight), 0) AS ndcg_curvature
FROM scored_offers LEFT JOIN terms USING (Id)
GROUP BY Id, ranker_id
"""
