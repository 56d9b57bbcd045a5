"""A trained ensemble, stored as a table with one row per tree node plus metadata for each member."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farepick.functions.sql import extend
from farepick.schema import TREE_NODES_SCHEMA
from farepick.sources.files import exists, is_file, read_json, write_json
from farepick.sources.inputs import read_validated_parquet
from farepick.sources.outputs import save_table

_NODE_ID_COLUMNS = ("node_id", "yes_node", "no_node", "missing_node")


@dataclass(frozen=True)
class Ensemble:
    """An ensemble of rankers whose scores are summed.

    ``nodes`` follows ``TREE_NODES_SCHEMA``. ``members`` holds each ranker's ``features``, ``params`` and training
    ``log``, in member order; it is empty for a node table without metadata. With ``routes_newcomers``, even-numbered
    members score offers for new travellers and odd-numbered members score offers for known travellers.
    """

    nodes: DataFrame
    members: Sequence[dict[str, Any]] = ()
    routes_newcomers: bool = False

    @property
    def member_scores(self) -> list[str]:
        """SQL expressions that select the score for each entry of ``members`` from a scored table."""
        return [f"scores[{member_no}]" for member_no in range(len(self.members))]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load a directory written by ``save``, or a standalone Parquet node table."""
        if is_file(spark, path) or not exists(spark, f"{path}/ensemble.json"):
            return cls(read_validated_parquet(spark, path, TREE_NODES_SCHEMA))
        return cls(
            read_validated_parquet(spark, f"{path}/nodes", TREE_NODES_SCHEMA),
            **read_json(spark, f"{path}/ensemble.json"),
        )

    def save(self, path: str) -> Ensemble:
        """Write the ensemble to ``path`` and return the reloaded copy."""
        spark = self.nodes.sparkSession
        save_table(self.nodes, f"{path}/nodes")
        write_json(
            spark,
            f"{path}/ensemble.json",
            {"routes_newcomers": self.routes_newcomers, "members": self.members},
        )
        return Ensemble.load(spark, path)

    def joined_by(self, other: Ensemble) -> Ensemble:
        """Return a new ensemble with the members of ``other`` appended, regardless of tree family."""
        if self.routes_newcomers or other.routes_newcomers:
            raise ValueError(
                "An ensemble that routes newcomers cannot take further members"
            )
        max_member_no, max_node_id = self.nodes.selectExpr(
            "max(member_no)", "max(node_id)"
        ).first()
        min_member_no, min_node_id = other.nodes.selectExpr(
            "min(member_no)", "min(node_id)"
        ).first()
        offset_exprs = {
            column: f"{column} + {max_node_id + 1 - min_node_id}L"
            for column in _NODE_ID_COLUMNS
        }
        offset_exprs["member_no"] = f"member_no + {max_member_no + 1 - min_member_no}"
        members = (
            [*self.members, *other.members] if self.members and other.members else ()
        )
        return Ensemble(
            self.nodes.unionByName(extend(other.nodes, offset_exprs)), members
        )
