"""Target encoding of each leg's first carrier by its booking rate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farepick.functions.sql import aggregate, array_expr, extend
from farepick.operators.skew import SkewDetector
from farepick.schema import FIRST_CARRIER_COLUMNS, LABEL

POPULARITY_FEATURES = ("carrier0_pop", "carrier1_pop", "carrier_pop_product")


def carrier_rates(offers: DataFrame) -> DataFrame:
    """Compute offer count, booking count and booking rate per ``leg`` and non-null ``carrier``. Supports streaming."""
    carriers = offers.selectExpr(
        LABEL, f"posexplode({array_expr(FIRST_CARRIER_COLUMNS)}) AS (leg, carrier)"
    )
    count_aggs = {"n_offers": "count(*)", "n_booked": f"count_if({LABEL} = 1)"}
    totals = aggregate(
        carriers.filter("carrier IS NOT NULL"), ["leg", "carrier"], count_aggs
    )
    return extend(totals, {"popularity": "n_booked / n_offers"})


def add_carrier_popularity(
    offers: DataFrame, rates: DataFrame, skew: SkewDetector | None = None
) -> DataFrame:
    """Add both legs' booking rates and their product. Null or unseen carriers default to 0."""
    skew = skew or SkewDetector(offers)
    for leg, carrier_col in enumerate(FIRST_CARRIER_COLUMNS):
        leg_rates = rates.filter(f"leg = {leg}").selectExpr(
            f"carrier AS {carrier_col}", f"popularity AS carrier{leg}_pop"
        )
        offers = skew.join(offers, leg_rates, carrier_col)
    outbound = "coalesce(carrier0_pop, 0D)"
    inbound = "coalesce(carrier1_pop, 0D)"
    return extend(
        offers,
        dict(zip(POPULARITY_FEATURES, [outbound, inbound, f"{outbound} * {inbound}"])),
    )
