"""Streaming jobs over logged scores: top-k offers per search and the daily hit rate.

Both maintain a *digest*, a small summary row per search with its offer count and top offers (three by default).
Each micro-batch is pre-aggregated into digests before the shuffle, and digests can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.evaluation.metrics import HIT_RATE
from farepick.functions.sql import aggregate, extend, union_all
from farepick.operators.ranking import SHORTLIST_SIZE, top_k
from farepick.operators.search_features import SMALL_SEARCH_THRESHOLD
from farepick.schema import ID, LABEL, SCORE, SCORED_OFFERS_SCHEMA, SEARCH_ID
from farepick.sources.sizes import KeySet, with_join_hint
from farepick.sources.workspace import materialize
from farepick.streaming.job import StreamJob


class _DigestStream(StreamJob):
    """Maintains per-search digests. ``minima`` lists additional columns to aggregate with ``min``."""

    arrivals = SCORED_OFFERS_SCHEMA
    minima: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str, k: int = SHORTLIST_SIZE):
        super().__init__(spark, folder)
        self._k = k
        self._digests = self._table("searches", [SEARCH_ID])

    def _merge_digests(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Upsert merged digests for the searches in a micro-batch and return their previous digests."""
        min_exprs = {name: f"min({name})" for name in self.minima}
        sorted_offers_expr = f"sort_array(collect_list(struct(-{SCORE} AS behind, {ID}, {SCORE}, {LABEL})))"
        top_offers_df = aggregate(
            top_k(batch_df, self._k), [SEARCH_ID], {"leaders": sorted_offers_expr}
        )
        digests_df = aggregate(
            batch_df, [SEARCH_ID], {"n_seen": "count(*)"} | min_exprs
        ).join(top_offers_df, SEARCH_ID)
        previous_df = self._digests.read(
            before=batch_id, only=KeySet(batch_df.select(SEARCH_ID))
        )
        if previous_df is not None:
            top_k_expr = (
                f"slice(sort_array(flatten(collect_list(leaders))), 1, {self._k})"
            )
            combined_df = previous_df.unionByName(digests_df)
            digests_df = aggregate(
                combined_df,
                [SEARCH_ID],
                {"n_seen": "sum(n_seen)", "leaders": top_k_expr} | min_exprs,
            )
        self._digests.upsert(digests_df, version=batch_id)
        return previous_df


class ShortlistStream(_DigestStream):
    """Maintains the top ``k`` offers per search as scores arrive across micro-batches."""

    def result(self) -> DataFrame | None:
        digests_df = self._digests.read()
        if digests_df is None:
            return None
        offers = digests_df.selectExpr(
            SEARCH_ID, "n_seen", "posexplode(leaders) AS (place, offer)"
        )
        return offers.selectExpr(
            SEARCH_ID,
            "place + 1 AS score_rank",
            f"offer.{ID}",
            f"offer.{SCORE}",
            "n_seen",
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._merge_digests(batch_df, batch_id)


class DailyHitRateStream(_DigestStream):
    """Maintains the hit rate per request day, looking up request dates in the static ``offers`` table.

    Late scores can make a search eligible, turn a hit into a miss, or move the search to an earlier day. Each
    micro-batch therefore retracts its searches' previous digests from the daily totals and adds the new ones.
    """

    minima = ("requestDate",)

    def __init__(self, spark: SparkSession, folder: str, offers: DataFrame):
        super().__init__(spark, folder)
        self._request_dates = offers.select(ID, "requestDate")
        self._days = self._table("days", ["day_key"])

    def result(self) -> DataFrame | None:
        totals_df = self._days.read()
        return (
            None
            if totals_df is None
            else extend(totals_df.filter("n_searches > 0").drop("day_key"), HIT_RATE)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = materialize(
            batch_df.join(
                with_join_hint(
                    KeySet(batch_df.select(ID)).rows_in(self._request_dates)
                ),
                ID,
                "left",
            )
        )
        previous_df = self._merge_digests(enriched_df, batch_id)
        changes_df = _aggregate_daily_totals(
            [_hit_rate_deltas(self._digests.written_in(batch_id), 1)]
        )
        if previous_df is not None:
            changes_df = _aggregate_daily_totals(
                [changes_df, _hit_rate_deltas(previous_df, -1)]
            )
            changes_df = _aggregate_daily_totals(
                [
                    changes_df,
                    self._days.read(before=batch_id).join(
                        changes_df, "day_key", "left_semi"
                    ),
                ]
            )
        self._days.upsert(changes_df, version=batch_id)


def _hit_rate_deltas(digests_df: DataFrame, sign: int) -> DataFrame:
    return digests_df.filter(f"n_seen > {SMALL_SEARCH_THRESHOLD}").selectExpr(
        "coalesce(CAST(to_date(requestDate) AS STRING), 'unknown') AS day_key",
        "to_date(requestDate) AS request_day",
        f"{sign}L AS n_searches",
        f"IF(array_contains(leaders.{LABEL}, 1L), {sign}L, 0L) AS n_hits",
    )


def _aggregate_daily_totals(dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = {"n_searches": "sum(n_searches)", "n_hits": "sum(n_hits)"}
    return aggregate(union_all(dfs), ["day_key", "request_day"], agg_exprs)
