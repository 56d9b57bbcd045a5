"""Split labelled offers into a training set and a later validation set."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farepick.functions.sql import aggregate
from farepick.operators.draws import floor_share
from farepick.operators.ordering import add_running_totals, find_kth_smallest
from farepick.operators.search_features import SMALL_SEARCH_THRESHOLD
from farepick.operators.skew import SkewDetector, with_group_aggregates
from farepick.schema import ID, SEARCH_ID
from farepick.sources.workspace import materialize

TRAIN_SHARE = 0.8

_MAX_LISTED_SEARCHES = 50


class Split(NamedTuple):
    """Training offers, and validation offers from searches large enough to evaluate."""

    train: DataFrame
    validation: DataFrame | None


def _resolve_cut_position(cut: int | float, n_rows: int) -> int:
    if cut < 0 or (isinstance(cut, float) and cut > 1):
        raise ValueError(
            f"The cut must be a number of rows or a share from 0.0 to 1.0, not {cut}"
        )
    return floor_share(n_rows, cut) if isinstance(cut, float) else cut


def assign_split_sides(
    offers: DataFrame, cut: int | float = TRAIN_SHARE, whole_searches: bool = True
) -> DataFrame:
    """Assign each offer a ``row_no`` in ``Id`` order and a ``side``, either "train" or "valid".

    ``cut`` is a row count, or a fraction of the rows if it is a float. Searches that start before this cutoff go to
    the training set. If ``whole_searches`` is false, rows are assigned individually, so a search can span both sets.
    """
    numbered = add_running_totals(
        offers.select(ID, SEARCH_ID), [], [ID], {"row_no": "1"}
    )
    if whole_searches:
        numbered = with_group_aggregates(
            numbered, [SEARCH_ID], {"_start": "min(row_no)"}, SkewDetector(offers)
        )
    position_col = "_start" if whole_searches else "row_no"
    side_expr = f"IF({position_col} < {_resolve_cut_position(cut, offers.count())}, 'train', 'valid')"
    return numbered.selectExpr(ID, SEARCH_ID, "row_no", f"{side_expr} AS side")


def split_by_position(
    offers: DataFrame,
    cut: int | float = TRAIN_SHARE,
    skew: SkewDetector | None = None,
    whole_searches: bool = True,
) -> Split:
    """Split offers at the same cutoff as ``assign_split_sides``, without computing row numbers.

    Only the ``Id`` at the cutoff is looked up. Each set is then selected using a filter on ``Id`` and a list of the
    searches with offers at or after the cutoff.
    """
    n_rows, min_id, max_id = offers.selectExpr(
        "count(*)", f"min({ID})", f"max({ID})"
    ).first()
    position = _resolve_cut_position(cut, n_rows)
    if position >= n_rows:
        return Split(offers, offers.limit(0))
    is_after_cutoff = (
        f"{ID} >= {find_kth_smallest(offers, ID, position, min_id, max_id)}"
    )
    aggregates = {
        "n_offers": "count(*)",
        "n_late": f"count_if({is_after_cutoff})",
        "last_id": f"max({ID})",
    }
    searches_after_cutoff = materialize(
        aggregate(offers, [SEARCH_ID], aggregates).filter("n_late > 0")
    )
    keep_in_train = "n_late < n_offers" if whole_searches else "false"
    boundary_searches = searches_after_cutoff.filter(keep_in_train).selectExpr(
        SEARCH_ID, "true AS _straddles"
    )
    validation_searches = searches_after_cutoff.filter(
        f"NOT ({keep_in_train}) AND n_late > {SMALL_SEARCH_THRESHOLD}"
    ).select(SEARCH_ID)
    skew = skew or SkewDetector(offers)
    # If each search's rows are contiguous in the export, at most one spans the cutoff, so a filter avoids the join.
    last_id_by_search = dict(
        searches_after_cutoff.filter(keep_in_train)
        .select(SEARCH_ID, "last_id")
        .head(_MAX_LISTED_SEARCHES + 1)
    )
    if len(last_id_by_search) <= _MAX_LISTED_SEARCHES:
        # This predicate does not change the result. It lets the scan skip files that contain only later offers.
        pruning_filter = expr(
            f"{ID} <= {max(last_id_by_search.values(), default=min_id)} OR {ID} IS NULL"
        )
        train = offers.filter(
            ~expr(is_after_cutoff)
            | (pruning_filter & col(SEARCH_ID).isin(list(last_id_by_search)))
        )
    else:
        train = (
            skew.join(offers, boundary_searches, SEARCH_ID)
            .filter(f"NOT {is_after_cutoff} OR _straddles")
            .drop("_straddles")
        )
    return Split(
        train,
        validation=skew.join(
            offers.filter(is_after_cutoff), validation_searches, SEARCH_ID, "left_semi"
        ),
    )


def split_newest_searches(
    offers: DataFrame, known_searches: DataFrame, skew: SkewDetector
) -> Split:
    """Hold out the later half of the searches not in ``known_searches``, ordered by their minimum ``Id``."""
    searches = aggregate(
        offers, [SEARCH_ID], {"first_id": f"min({ID})", "n_offers": "count(*)"}
    )
    new_searches = materialize(
        searches.join(
            known_searches.select(SEARCH_ID).distinct(), SEARCH_ID, "left_anti"
        )
    )
    n_new, min_id, max_id = new_searches.selectExpr(
        "count(*)", "min(first_id)", "max(first_id)"
    ).first()
    if n_new < 2:
        return Split(offers, offers.limit(0))
    held_out = new_searches.filter(
        f"first_id >= {find_kth_smallest(new_searches, 'first_id', n_new - n_new // 2, min_id, max_id)}"
    )
    validation_searches = held_out.filter(f"n_offers > {SMALL_SEARCH_THRESHOLD}")
    return Split(
        train=skew.join(offers, held_out.select(SEARCH_ID), SEARCH_ID, "left_anti"),
        validation=skew.join(
            offers, validation_searches.select(SEARCH_ID), SEARCH_ID, "left_semi"
        ),
    )


def split_by_month(
    offers: DataFrame, n_months: int, skew: SkewDetector | None = None
) -> dict[date, Split]:
    """Return an expanding-window split for each of the latest ``n_months`` months that have earlier data.

    Each split trains on all earlier searches and validates on that month's large searches. A search belongs to the
    month of its earliest ``requestDate``; searches without one are excluded. The offers are materialized once with
    their months, so each training and validation set needs only a filter.
    """
    aggregates = {
        "_month": "trunc(CAST(min(requestDate) AS DATE), 'month')",
        "_n_offers": "count(*)",
    }
    searches = materialize(
        aggregate(offers, [SEARCH_ID], aggregates).filter("_month IS NOT NULL")
    )
    latest_months = (
        searches.select("_month")
        .distinct()
        .orderBy("_month", ascending=False)
        .limit(n_months + 1)
        .collect()
    )
    with_months = materialize(
        (skew or SkewDetector(offers)).join(offers, searches, SEARCH_ID, "inner")
    )

    def filter_offers(condition: str) -> DataFrame:
        return with_months.filter(condition).drop(*aggregates)

    return {
        month: Split(
            train=filter_offers(f"_month < DATE'{month}'"),
            validation=filter_offers(
                f"_month = DATE'{month}' AND _n_offers > {SMALL_SEARCH_THRESHOLD}"
            ),
        )
        for (month,) in sorted(latest_months)[1:]
    }
