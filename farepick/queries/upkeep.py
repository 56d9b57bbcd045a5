"""Incremental updates of stored tables from the offer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import array_expr, union_all
from farepick.plans.upkeep import (
    BookingLedger,
    HistoryTable,
    OfferTable,
    StatsTable,
    VocabularyTable,
)
from farepick.queries.tables import (
    category_codes,
    offer_feed,
    statistic_array_exprs,
    train_offers,
    with_segment_arrays,
)
from farepick.schema import ENTITIES, MEASURES, PROFILE, SEARCH_ID, STATISTICS, Entity
from farepick.sources.workspace import new_scratch_path


def _unpivot_measures(stats: DataFrame, entity: Entity) -> DataFrame:
    def measure_struct_expr(measure: str) -> str:
        fields = (f"{entity.feature(measure, name)} AS {name}" for name in STATISTICS)
        return f"struct('{measure}' AS measure, {', '.join(fields)})"

    unpivot_expr = f"inline({array_expr(map(measure_struct_expr, MEASURES))})"
    unpivoted = stats.selectExpr(
        f"'{entity.name}' AS entity", f"{entity.key} AS entity_id", unpivot_expr
    )
    return unpivoted.withColumnRenamed("count", "n_values")


def merge_offer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled offers, upsert the feed into them, and return each offer with its ``merge_action``."""
    offers = OfferTable(spark, new_scratch_path(spark, "offers"))
    feed = offer_feed(spark, data_dir)
    offers.start(train_offers(spark, data_dir, optional=()))
    offers.merge(feed)
    return with_segment_arrays(offers.table.read().drop("delivery_id"))


def refresh_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the traveller and company statistics, then recompute them only for entities affected by the feed."""
    output_dir = new_scratch_path(spark, "refresh")
    stats_tables = [
        StatsTable(spark, f"{output_dir}/{entity.name}_stats", entity)
        for entity in ENTITIES
    ]
    ledger = BookingLedger(train_offers(spark, data_dir), output_dir, stats_tables)
    ledger.start()
    ledger.apply(offer_feed(spark, data_dir))
    return union_all(
        _unpivot_measures(stats.table.read(), stats.entity) for stats in stats_tables
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each search's traveller history, then backfill the rows affected by late-arriving or corrected offers."""
    output_dir = new_scratch_path(spark, "backfill")
    history = HistoryTable(spark, f"{output_dir}/profile_history", PROFILE)
    ledger = BookingLedger(train_offers(spark, data_dir), output_dir, [history])
    ledger.start()
    ledger.apply(offer_feed(spark, data_dir))
    return history.table.read().selectExpr(SEARCH_ID, *statistic_array_exprs(PROFILE))


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new categories to a copy of the saved vocabulary; ``old_code`` is null for new entries."""
    saved_codes = category_codes(spark, data_dir)
    vocabulary = VocabularyTable(spark, new_scratch_path(spark, "vocabulary"))
    vocabulary.start(saved_codes)
    vocabulary.extend(offer_feed(spark, data_dir))
    join_keys = vocabulary.table.keys
    joined = vocabulary.table.read().join(
        saved_codes.withColumnRenamed("code", "old_code"), join_keys, "left"
    )
    return joined.select(*join_keys, "old_code", "code")
