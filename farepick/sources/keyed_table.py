"""A merge-on-read Parquet table with upsert support, for jobs that update results incrementally."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farepick.functions.sql import extend
from farepick.sources.files import (
    count_matches,
    list_names,
    read_json,
    get_size_bytes,
    write_bytes,
    write_json,
)
from farepick.sources.sizes import KeySet, with_join_hint

# Commit types: the delta of one upsert, all deltas since the snapshot compacted into one, and a full snapshot.
_CHANGES = "changes"
_FOLDED = "folded"
_SNAPSHOT = "snapshot"
_METADATA_COLUMNS = ("_version", "_removed")


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class KeyedTable:
    """A table with one row per key, stored as a base snapshot plus delta directories.

    An upsert writes only its own rows, then commits them with an empty marker file. An interrupted write therefore
    leaves the previous version readable, and nothing is rewritten in place. To limit read amplification, deltas are
    compacted into one when their count reaches ``max_changes``. The snapshot is rebuilt, range-partitioned by key, only
    once the deltas reach ``max_change_share`` of its size. Files hold sorted runs of keys, so selective reads skip most
    of them. Keys must be non-null, and concurrent writers are not supported. Without keys, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        max_change_share: float = 0.25,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self.max_change_share = max_change_share
        self._known: list[_Commit] = []
        self._changed: tuple[_Commit | None, KeySet | None] = None, None

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table has no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def read(
        self, before: int | None = None, only: KeySet | None = None
    ) -> DataFrame | None:
        """Read the current table, or its state prior to version ``before``. Return None if nothing had been committed.

        ``only`` filters on a subset of the key columns. It is applied before versions are merged, so selective reads
        of a large table stay cheap regardless of how many deltas have accumulated.
        """
        commits = self._live_commits(before)
        if not commits:
            return None
        if only or not self.keys or len(commits) == 1:
            return (
                self._latest_changes(commits, only)
                .filter("NOT _removed")
                .drop(*_METADATA_COLUMNS)
            )
        if self._changed[0] != commits[-1]:
            self._changed = commits[-1], KeySet(
                self._load(commits[1:]).select(*self.keys)
            )
        unchanged_df = self._changed[1].rows_not_in(self._load(commits[:1]))
        return (
            self._latest_changes(commits[1:])
            .filter("NOT _removed")
            .unionByName(unchanged_df)
            .drop(*_METADATA_COLUMNS)
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        upsert_commit = next(
            commit for commit in self._commits() if commit.version == version
        )
        return (
            self._load([upsert_commit]).filter("NOT _removed").drop(*_METADATA_COLUMNS)
        )

    def upsert(
        self,
        rows: DataFrame,
        stale: DataFrame | None = None,
        version: int | None = None,
        is_ordered: bool = False,
    ) -> None:
        """Upsert ``rows`` and delete any keys in ``stale`` that are not also in ``rows``.

        Streams pass their batch ID as ``version`` for idempotent writes: an already committed version is skipped.
        Set ``is_ordered`` to skip the sort when the rows already come in long runs of ascending keys.
        """
        commits = self._live_commits()
        latest_version = commits[-1].version if commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        changes_df = _with_metadata_columns(rows, version)
        if not commits:
            write_json(
                self.spark, f"{self.path}/schema.json", changes_df.schema.jsonValue()
            )
        elif stale is not None:
            deleted_keys_df = (
                stale.select(*self.keys)
                .distinct()
                .join(with_join_hint(rows), self.keys, "left_anti")
            )
            changes_df = changes_df.unionByName(
                _with_metadata_columns(deleted_keys_df, version, removed=True),
                allowMissingColumns=True,
            )
        self._commit(
            changes_df, version, _CHANGES if commits else _SNAPSHOT, is_ordered
        )
        if len(commits) >= self.max_changes:
            self._compact(version)

    def obsolete_folders(self) -> list[str]:
        """List data directories not needed by the current or previous version, for a retention job to delete."""
        latest_version = self.version
        retained_commits = self._live_commits(before=latest_version) + [
            commit for commit in self._commits() if commit.version == latest_version
        ]
        obsolete_dirs = set(list_names(self.spark, f"{self.path}/data/*")) - {
            commit.folder for commit in retained_commits
        }
        return [f"{self.path}/data/{name}" for name in sorted(obsolete_dirs)]

    def _compact(self, version: int) -> None:
        commits = self._live_commits()
        snapshot_size, *delta_sizes = (
            get_size_bytes(self.spark, f"{self.path}/data/{commit.folder}")
            for commit in commits
        )
        if sum(delta_sizes) < self.max_change_share * snapshot_size:
            self._commit(self._latest_changes(commits[1:]), version, _FOLDED)
        else:
            snapshot_df = (
                self.read().repartitionByRange(*self.keys) if self.keys else self.read()
            )
            self._commit(
                _with_metadata_columns(snapshot_df, version), version, _SNAPSHOT
            )

    def _latest_changes(
        self, commits: Sequence[_Commit], only: KeySet | None = None
    ) -> DataFrame:
        stored_df = self._load(commits)
        changes_df = only.rows_in(stored_df).to(stored_df.schema) if only else stored_df
        if len(commits) == 1 or not self.keys:
            return changes_df
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
        return (
            extend(changes_df, {"_age": row_number_expr})
            .filter("_age = 1")
            .drop("_age")
        )

    def _commit(
        self, rows: DataFrame, version: int, kind: str, is_ordered: bool = False
    ) -> None:
        commit_dir = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        sorted_df = (
            rows.sortWithinPartitions(*self.keys)
            if self.keys and not is_ordered
            else rows
        )
        sorted_df.write.parquet(f"{self.path}/data/{commit_dir}", compression="zstd")
        write_bytes(self.spark, f"{self.path}/commits/{commit_dir}", b"", replace=False)
        self._known = sorted({*self._known, _Commit(version, kind, commit_dir)})

    def _commits(self) -> list[_Commit]:
        """Return all commits ordered by version. Within a version, the delta precedes its compaction."""
        marker_glob = f"{self.path}/commits/[0-9]*"
        if count_matches(self.spark, marker_glob) != len(self._known):
            names = list_names(self.spark, marker_glob)
            self._known = [
                _Commit(int(name.split("-")[0]), name.split("-")[1], name)
                for name in names
            ]
        return self._known

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the latest snapshot, the latest compacted delta after it, and any subsequent deltas."""
        live_commits: list[_Commit] = []
        for commit in self._commits():
            if before is None or commit.version < before:
                retained_commits = {
                    _SNAPSHOT: [],
                    _FOLDED: live_commits[:1],
                    _CHANGES: live_commits,
                }[commit.kind]
                live_commits = [*retained_commits, commit]
        return live_commits

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType.fromJson(read_json(self.spark, f"{self.path}/schema.json"))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{commit.folder}" for commit in commits)
        )


def _with_metadata_columns(
    rows: DataFrame, version: int, removed: bool = False
) -> DataFrame:
    return extend(rows, dict(zip(_METADATA_COLUMNS, [f"{version}L", str(removed)])))
