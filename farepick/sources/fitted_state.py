"""State fitted on labelled offers during preparation and reused for scoring."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farepick.schema import COMPANY, DOUBLE, INT, LONG, PROFILE, STRING, build_schema
from farepick.sources.files import count_matches, exists, read_json
from farepick.sources.inputs import read_vocabulary

LEGACY_OPTIONS_FILE = "quirks.json"

# Schemas of the tables in a statistics directory.
STATISTICS_SCHEMAS = {
    "profile_stats": PROFILE.stats_schema,
    "company_stats": COMPANY.stats_schema,
    "search_counts": build_schema({PROFILE.key: LONG, "ranker_count": LONG}),
    "carrier_rates": build_schema(
        {
            "leg": INT,
            "carrier": STRING,
            "n_offers": LONG,
            "n_booked": LONG,
            "popularity": DOUBLE,
        }
    ),
}


@dataclass(frozen=True)
class LegacyOptions:
    """Flags for legacy preparation behaviour. Use them only to reproduce an earlier run or serve its models.

    ``split_by_row`` splits the holdout at an exact row, even within a search. ``count_filled_durations`` counts flights
    after null durations are filled with 0, so no trip counts as direct. ``own_carrier_rates`` computes carrier booking
    rates from the offers being transformed, which leaks validation labels and gives unlabelled offers a rate of 0.
    """

    split_by_row: bool = False
    count_filled_durations: bool = False
    own_carrier_rates: bool = False


class Encodings(NamedTuple):
    """Fitted lookup tables shared by training and scoring, and the legacy options used to prepare them."""

    search_counts: DataFrame
    carrier_rates: DataFrame
    vocabulary: DataFrame
    quirks: LegacyOptions = LegacyOptions()


class FittedState(NamedTuple):
    """Statistics and encodings required for scoring alongside the models. Every table may grow with the data."""

    profile_stats: DataFrame
    company_stats: DataFrame
    encodings: Encodings


def load_state(
    spark: SparkSession, statistics_dir: str, vocabulary_path: str
) -> FittedState:
    """Load the saved statistics and vocabulary."""

    def read_table(name: str) -> DataFrame:
        path = f"{statistics_dir}/{name}"
        if not count_matches(spark, f"{path}/part-*"):
            raise FileNotFoundError(
                f"{path} is missing or was not written to the end; run the preparation again"
            )
        return spark.read.schema(STATISTICS_SCHEMAS[name]).parquet(path)

    options_path = f"{statistics_dir}/{LEGACY_OPTIONS_FILE}"
    options = (
        LegacyOptions(**read_json(spark, options_path))
        if exists(spark, options_path)
        else LegacyOptions()
    )
    encodings = Encodings(
        read_table("search_counts"),
        read_table("carrier_rates"),
        read_vocabulary(spark, vocabulary_path),
        options,
    )
    return FittedState(
        read_table("profile_stats"), read_table("company_stats"), encodings
    )
