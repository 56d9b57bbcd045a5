"""Helpers for building small test tables. All offers, travellers and junk texts in the tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farepick.schema import LABELLED_OFFERS_SCHEMA, SCORED_OFFERS_SCHEMA


def day(offset: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=offset)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, defaulting to a sequential ``Id``, one shared unbooked search and nulls elsewhere."""
    rows_with_defaults = [
        {"Id": index, "ranker_id": "a", "selected": 0} | row
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = LABELLED_OFFERS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(
    path: Path, rows: Iterable[dict], schema: StructType = LABELLED_OFFERS_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in ``Id`` order, as a list of values for one column or a list of tuples for several."""
    rows = [
        tuple(row[1:])
        for row in sorted(
            df.selectExpr("Id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def make_scored_searches(
    spark: SparkSession, searches: Sequence[tuple[int, Sequence[int]]]
) -> DataFrame:
    """Build scored offers from one ``(size, booked_ranks)`` pair per search."""
    rows = [
        {
            "ranker_id": f"s{search_index}",
            "selected": int(rank in booked_ranks),
            "pred_score": -float(rank),
        }
        for search_index, (size, booked_ranks) in enumerate(searches)
        for rank in range(size, 0, -1)
    ]
    return make_df(spark, rows, SCORED_OFFERS_SCHEMA)


def random_offers(seed: int, n_searches: int, first_id: int = 0) -> list[dict]:
    """Generate offers with ties, nulls, varying booking counts and inconsistent context, skewed to one company."""
    rng = random.Random(seed)

    def random_context() -> dict:
        return {
            "profileId": rng.choice([1, 1, 2, 3, 4, None]),
            "companyID": rng.choice([7, 7, 7, 7, 8, None]),
            "requestDate": rng.choice(
                [day(rng.randrange(n_searches // 2))] * 9 + [None]
            ),
        }

    rows = []
    for search_index in range(n_searches):
        search_context = {"ranker_id": f"s{seed}-{search_index}", **random_context()}
        for _ in range(rng.randint(1, 5)):
            offer = {
                "Id": first_id + len(rows),
                "selected": int(rng.random() < 0.5),
                "totalPrice": rng.choice(
                    [
                        100.0,
                        100.0,
                        0.0,
                        None,
                        rng.uniform(50, 900),
                        rng.uniform(50, 900),
                    ]
                ),
                "legs0_duration": rng.choice(
                    [
                        "01:30:00",
                        "n/a",
                        f"0{rng.randrange(10)}:{rng.randint(10, 59)}:00",
                    ]
                ),
                "legs0_departureAt": rng.choice(
                    [None, f"2024-06-15T{rng.randrange(24):02}:40:00"]
                ),
                "legs0_segments0_seatsAvailable": rng.choice([None, 1.0, 4.0, 9.0]),
                "legs0_segments0_marketingCarrier_code": rng.choice(
                    [None, "SU", "S7", ""]
                ),
            }
            rows.append(
                search_context
                | offer
                | (random_context() if rng.random() < 0.25 else {})
            )
    return rows


def make_stump(
    member_no: int, tree_no: int = 0, scale: float = 1.0, **root_overrides
) -> list[dict]:
    """Build a decision stump that predicts 1 if price < 10, 2 if price >= 10 and 3 if missing, times ``scale``."""
    root_id = 100 * member_no + 10 * tree_no
    tree_fields = {"member_no": member_no, "tree_no": tree_no, "cover": 1.0}
    child_ids = {
        "yes_node": root_id + 1,
        "no_node": root_id + 2,
        "missing_node": root_id + 3,
    }
    root = {
        "node_id": root_id,
        "node_no": 0,
        "feature": "price",
        "threshold": 10.0,
        **child_ids,
        **root_overrides,
    }
    leaves = [
        {
            "node_id": root_id + node_no,
            "node_no": node_no,
            "leaf_value": node_no * scale,
        }
        for node_no in (1, 2, 3)
    ]
    return [node | tree_fields for node in (root, *leaves)]
