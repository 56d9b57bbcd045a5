"""The data model: input table schemas and column roles.

An *offer* is one row, keyed by ``Id``. A *search* is the group of offers that share a ``ranker_id``.
An offer is *booked* when ``selected`` is 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
WALL_CLOCK = TimestampNTZType()

ID = "Id"
SEARCH_ID = "ranker_id"
LABEL = "selected"
SCORE = "pred_score"
PANDAS_INDEX_COLUMN = "__index_level_0__"

# Sentinel values used to fill nulls.
MISSING_NUMBER = -1
MISSING_TEXT = "missing"

LEGS = (0, 1)
SEGMENTS = (0, 1, 2, 3)
# A fourth segment on one leg is so rare that its columns are not used as features.
FEATURE_SEGMENTS = (0, 1, 2)

# Attributes of each flight segment. All string attributes except the duration are categorical codes.
SEGMENT_ATTRIBUTES = {
    "aircraft_code": STRING,
    "arrivalTo_airport_city_iata": STRING,
    "arrivalTo_airport_iata": STRING,
    "baggageAllowance_quantity": DOUBLE,
    "baggageAllowance_weightMeasurementType": DOUBLE,
    "cabinClass": DOUBLE,
    "departureFrom_airport_iata": STRING,
    "duration": STRING,
    "flightNumber": STRING,
    "marketingCarrier_code": STRING,
    "operatingCarrier_code": STRING,
    "seatsAvailable": DOUBLE,
}
SEGMENT_CODES = tuple(
    name
    for name, dtype in SEGMENT_ATTRIBUTES.items()
    if dtype == STRING and name != "duration"
)


def segment_columns(
    *attributes: str, legs: Iterable[int] = LEGS, segments: Iterable[int] = SEGMENTS
) -> list[str]:
    """Return the flattened column names for the given segment attributes, ordered by leg, then segment."""
    return [
        f"legs{leg}_segments{segment}_{name}"
        for leg in legs
        for segment in segments
        for name in attributes
    ]


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _leg_columns(leg: int) -> dict[str, DataType]:
    leg_fields = {
        f"legs{leg}_{name}": STRING for name in ("arrivalAt", "departureAt", "duration")
    }
    segment_fields = {
        f"legs{leg}_segments{s}_{name}": dtype
        for s in SEGMENTS
        for name, dtype in SEGMENT_ATTRIBUTES.items()
    }
    return leg_fields | segment_fields


# Attributes of the cancellation (rule 0) and exchange (rule 1) fare rules.
_FARE_RULE_ATTRIBUTES = ("monetaryAmount", "percentage", "statusInfos")

_OFFER_COLUMNS = {
    ID: LONG,
    "bySelf": BOOLEAN,
    "companyID": LONG,
    "corporateTariffCode": LONG,
    "frequentFlyer": STRING,
    "isVip": BOOLEAN,
    **_leg_columns(0),
    **_leg_columns(1),
    **{
        f"miniRules{rule}_{name}": DOUBLE
        for rule in (0, 1)
        for name in _FARE_RULE_ATTRIBUTES
    },
    "nationality": LONG,
    "pricingInfo_isAccessTP": DOUBLE,
    "pricingInfo_passengerCount": LONG,
    "profileId": LONG,
    SEARCH_ID: STRING,
    "requestDate": WALL_CLOCK,
    "searchRoute": STRING,
    "sex": BOOLEAN,
    "taxes": DOUBLE,
    "totalPrice": DOUBLE,
}

UNLABELLED_OFFERS_SCHEMA = build_schema(_OFFER_COLUMNS)
LABELLED_OFFERS_SCHEMA = build_schema(_OFFER_COLUMNS | {LABEL: LONG})
OFFER_FEED_SCHEMA = build_schema(
    {"delivery_id": LONG, "sent_at": WALL_CLOCK} | _OFFER_COLUMNS | {LABEL: LONG}
)
SCORED_OFFERS_SCHEMA = build_schema(
    {ID: LONG, SEARCH_ID: STRING, LABEL: LONG, SCORE: DOUBLE}
)
VOCABULARY_SCHEMA = build_schema(
    {"column_name": STRING, "category": STRING, "code": INT}
)
RANKING_SCHEMA = build_schema({ID: LONG, SEARCH_ID: STRING, LABEL: INT})
TREE_NODES_SCHEMA = build_schema(
    {
        "node_id": LONG,
        "member_no": INT,
        "tree_no": INT,
        "node_no": INT,
        "feature": STRING,
        "threshold": DOUBLE,
        "yes_node": LONG,
        "no_node": LONG,
        "missing_node": LONG,
        "gain": DOUBLE,
        "cover": DOUBLE,
        "leaf_value": DOUBLE,
    }
)

LEG_TIME_COLUMNS = (
    "legs0_departureAt",
    "legs0_arrivalAt",
    "legs1_departureAt",
    "legs1_arrivalAt",
)
DURATION_COLUMNS = (
    "legs0_duration",
    "legs1_duration",
    *segment_columns("duration", segments=FEATURE_SEGMENTS),
)
FIRST_CARRIER_COLUMNS = tuple(segment_columns("marketingCarrier_code", segments=[0]))
CATEGORICAL_COLUMNS = (
    "nationality",
    "companyID",
    "corporateTariffCode",
    *segment_columns(*SEGMENT_CODES, segments=FEATURE_SEGMENTS),
)

# Columns of booked offers that are aggregated into traveller and company booking statistics.
MEASURES = (
    "legs0_departureAt_hour",
    "legs1_departureAt_hour",
    "legs0_arrivalAt_hour",
    "legs1_arrivalAt_hour",
    "price_rank",
    "price_from_median",
    "duration_rank",
    "avg_cabin_class",
    "baggage_total",
    "l0_seg",
    "legs0_segments0_seatsAvailable",
    "legs0_segments0_baggageAllowance_quantity",
    "legs0_segments0_cabinClass",
    "miniRules1_statusInfos",
    "miniRules0_statusInfos",
    "duration_from_median",
)
STATISTICS = ("count", "mean", "std", "median", "q25", "q75")


@dataclass(frozen=True)
class Entity:
    """An entity type that bookings are aggregated by: traveller or company."""

    name: str
    key: str
    suffix: str

    def feature(self, measure: str, statistic: str) -> str:
        """Return the feature column name for a measure and statistic."""
        return f"{measure}_{self.suffix}_{statistic}"

    @property
    def features(self) -> list[str]:
        """All feature column names, ordered by measure, then statistic."""
        return [
            self.feature(measure, statistic)
            for measure in MEASURES
            for statistic in STATISTICS
        ]

    @property
    def stats_schema(self) -> StructType:
        """The schema of a table with one row of ``features`` per entity."""
        feature_types = {
            name: LONG if name.endswith("_count") else DOUBLE for name in self.features
        }
        return build_schema({self.key: LONG} | feature_types)

    @property
    def packed(self) -> str:
        """The name of the array column holding ``features``, which is much cheaper to join than 96 columns."""
        return f"{self.name}_history"

    @property
    def packed_bytes(self) -> str:
        """The name of the binary column holding ``packed``, which is copied in bulk rather than per element."""
        return f"{self.packed}_bytes"


PROFILE = Entity("profile", "profileId", "pr")
COMPANY = Entity("company", "companyID", "co")
ENTITIES = (PROFILE, COMPANY)
