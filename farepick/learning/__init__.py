"""Boosted-tree rankers, trained and applied as Spark jobs."""
