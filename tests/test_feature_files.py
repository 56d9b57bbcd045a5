"""Tests for column-wise reads and writes of feature tables. All offers are synthetic test data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from farepick.operators.vectors import FeatureVectors
from farepick.sources.outputs import save_part_files
from tests.rows import values

FEATURES = {
    "price": "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE id / 7 END",
    "direct": "nullif(id % 3, 2) = 1",
    "stops": "int(nullif(id % 4, 3))",
    "minutes": f"IF(id = 1, {2**63 - 1}, nullif(id, 2))",
}


def values_repr(df) -> str:
    return repr(values(df, *df.columns))


@pytest.fixture
def vectors(spark) -> FeatureVectors:
    key_exprs = (
        "id AS Id",
        "string(nullif(id div 4, 1)) AS ranker_id",
        "TIMESTAMP_NTZ'2024-03-10 02:30:00' AS requestDate",
    )
    df = spark.range(0, 20, 1, 2).selectExpr(
        *key_exprs, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )
    return FeatureVectors.of(df, list(FEATURES))


def test_part_files_from_failed_attempts_are_not_committed(spark, tmp_path):
    def write_parts(staging_dir: str) -> list[str]:
        assert not (tmp_path / "_SUCCESS").exists() and not list(
            tmp_path.glob("part-*")
        )
        for name in ("part-failed.parquet", "part-done.parquet"):
            pq.write_table(spark.range(3).toArrow(), f"{staging_dir}/{name}")
        return ["part-done.parquet"]

    assert save_part_files(spark.range(0), str(tmp_path), write_parts).count() == 3
