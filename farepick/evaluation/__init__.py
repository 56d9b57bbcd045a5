"""Ranking evaluation: hit rate and NDCG, metric breakdowns, and comparisons between rankers."""
