"""Tests for input schema validation, output overwrites and keyed tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from farepick.plans.settings import Settings
from farepick.schema import (
    DOUBLE,
    LABELLED_OFFERS_SCHEMA,
    LONG,
    RANKING_SCHEMA,
    STRING,
    UNLABELLED_OFFERS_SCHEMA,
    build_schema,
)
from farepick.sources import keyed_table
from farepick.sources.files import exists
from farepick.sources.inputs import SchemaError, read_offers, read_unlabelled_offers
from farepick.sources.keyed_table import KeyedTable
from farepick.sources.outputs import save_ranking, save_table
from farepick.sources.sizes import KeySet
from farepick.sources.workspace import materialize, get_shared_root, short_lived_scratch
from tests.rows import make_arrow_table, make_df, values, write_table

OFFER_TYPES = {field.name: field.dataType for field in LABELLED_OFFERS_SCHEMA}


def make_key_value_df(spark, mapping: dict):
    rows = [{"key": key, "value": value} for key, value in mapping.items()]
    return make_df(spark, rows, build_schema({"key": LONG, "value": STRING}))


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    columns = {
        name: dtype for name, dtype in OFFER_TYPES.items() if name != "taxes"
    } | {"companyID": DOUBLE}
    with pytest.raises(
        SchemaError,
        match="companyID is double, not bigint; required column taxes is missing",
    ):
        read_offers(
            spark, write_table(tmp_path / "offers.parquet", [{}], build_schema(columns))
        )


def test_detects_column_missing_from_one_file(spark, tmp_path):
    write_table(tmp_path / "first.parquet", [{}])
    write_table(tmp_path / "second.parquet", [{}], UNLABELLED_OFFERS_SCHEMA)
    with pytest.raises(
        SchemaError, match="second.parquet: required column selected is missing"
    ):
        read_offers(spark, str(tmp_path))


@pytest.mark.parametrize(
    "layout", ["{}.parquet", "month={}/a b.parquet"], ids=["flat", "partitioned"]
)
@pytest.mark.parametrize(
    "root",
    ["{}", "viewfs://{.name}/data"],
    ids=["read by tasks", "only through Hadoop"],
)
def test_schema_error_identifies_invalid_file_among_many(spark, tmp_path, layout, root):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{tmp_path.name}.link./data", tmp_path.as_uri()
    )
    for index in range(40):
        write_table(
            tmp_path / layout.format(index),
            [{}],
            UNLABELLED_OFFERS_SCHEMA if index == 27 else LABELLED_OFFERS_SCHEMA,
        )
    assert read_unlabelled_offers(spark, root.format(tmp_path)).count() == 40
    with pytest.raises(
        SchemaError, match=f"{layout.format(27)}: required column selected is missing"
    ):
        read_offers(spark, root.format(tmp_path))


def test_reads_partition_columns_from_directory_names(spark, tmp_path):
    write_table(
        tmp_path / "month=3" / "selected=1" / "offers.parquet",
        [{}],
        UNLABELLED_OFFERS_SCHEMA,
    )
    offers = read_offers(spark, str(tmp_path))
    assert (
        values(offers, "month", "selected") == [(3, 1)]
        and offers.schema["selected"].dataType == LONG
    )


def test_reads_nanosecond_request_timestamps(spark, tmp_path):
    request_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    table = make_arrow_table(
        [{"requestDate": request_time}, {}], LABELLED_OFFERS_SCHEMA
    )
    table = table.drop_columns("requestDate").append_column(
        "requestDate", table["requestDate"].cast("timestamp[ns]")
    )
    pq.write_table(table, tmp_path / "offers.parquet")
    assert values(read_offers(spark, str(tmp_path)), "requestDate") == [
        request_time,
        None,
    ]


def test_unlabelled_offers_preserve_wall_clock_time(spark, tmp_path):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    path = write_table(
        tmp_path / "offers.parquet",
        [{"requestDate": dst_gap_time}],
        UNLABELLED_OFFERS_SCHEMA,
    )
    assert values(read_unlabelled_offers(spark, path), "selected", "requestDate") == [
        (0, dst_gap_time)
    ]


def test_save_ranking_round_trips_special_keys_and_overwrites_output(spark, tmp_path):
    # Synthetic search keys that require CSV quoting.
    keys = ["", " padded ", 'a,"b"', "two\nlines", "back\\slash", "null"]
    path = str(tmp_path / "ranking")
    save_ranking(make_df(spark, [{"Id": 99}], RANKING_SCHEMA), path)
    assert (
        values(
            save_ranking(
                make_df(spark, [{"ranker_id": key} for key in keys], RANKING_SCHEMA),
                path,
            ),
            "ranker_id",
        )
        == keys
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_ranking_files_have_header_and_are_sorted_by_id(
    spark, tmp_path, set_option, single_file
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranking = spark.range(0, 500, 1, 4).selectExpr(
        "hash(id) * 1L AS Id", "'a' AS ranker_id", "1 AS selected"
    )
    save_ranking(ranking, str(tmp_path), single_file)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.glob("part-*"))]
    assert (len(parts) == 1) == single_file
    assert {lines[0] for lines in parts} == {"Id,ranker_id,selected"}
    assert [int(line.split(",")[0]) for lines in parts for line in lines[1:]] == values(
        ranking, "Id"
    )


def test_save_table_overwrites_interrupted_write(spark, tmp_path):
    save_table(spark.range(5), str(tmp_path))
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert save_table(spark.range(2), str(tmp_path)).count() == 2
    assert (
        pq.ParquetFile(sorted(tmp_path.glob("part-*"))[-1])
        .metadata.row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )


def test_save_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            save_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_materialize_writes_under_shared_root(spark):
    [path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_shared_root(spark).removeprefix("file:") in path


def test_short_lived_scratch_deletes_only_tables_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch():
        [path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert exists(spark, path)
    assert not exists(spark, path)
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_reuses_shared_root_without_modifying_session():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert get_shared_root(session) == get_shared_root(session) and get_shared_root(
        session
    ).startswith("file:/")


def test_settings_round_trip_and_report_missing_or_unknown_keys(spark, tmp_path):
    settings = Settings.under(
        "/out", labelled_offers="/a", unlabelled_offers="/b", models="/elsewhere"
    )
    settings.save(spark, str(tmp_path / "settings.json"))
    assert Settings.load(spark, str(tmp_path / "settings.json")) == settings
    assert (settings.models, settings.ranking) == ("/elsewhere", "/out/ranking")
    with pytest.raises(ValueError, match="Missing settings: unlabelled_offers"):
        Settings.under("/out", labelled_offers="/a")
    with pytest.raises(ValueError, match="Unknown settings: model"):
        Settings.under("/out", model="/a")


@pytest.mark.parametrize(
    ("share", "obsolete"),
    [(0, [0, 1, 2, 3]), (100, [1, 2, 3])],
    ids=["renewed", "folded"],
)
def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path, share, obsolete):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], max_changes=3, max_change_share=share
    )
    assert table.read() is None
    steps = [({1: "a", 2: "b"}, []), ({2: None, 3: "c"}, []), ({3: "d"}, [1, 3])]
    steps += [({1: "back"}, []), ({}, [2]), ({}, [])]
    expected, snapshots = {}, []
    for updates, stale_keys in steps:
        table.upsert(
            make_key_value_df(spark, updates),
            stale=make_key_value_df(spark, dict.fromkeys(stale_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in stale_keys
        } | updates
        snapshots.append(expected)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(table.read(before=2).collect()) == snapshots[1]
    assert dict(table.written_in(3).collect()) == {1: "back"}
    assert [
        int(Path(folder).name.split("-")[0]) for folder in table.obsolete_folders()
    ] == obsolete


def test_keyed_table_pushes_down_small_key_sets_and_merges_overlapping_ranges(
    spark, tmp_path, set_option
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(5_000).selectExpr("id AS key", "'old' AS value"))
    table.upsert(spark.range(4_000, 6_000).selectExpr("id AS key", "'new' AS value"))
    filtered_df = table.read(
        only=KeySet(
            make_key_value_df(spark, {7: None, 4_500: None, -1: None}).select("key")
        )
    )
    assert dict(filtered_df.collect()) == {7: "old", 4_500: "new"}
    assert (
        "PushedFilters: [In(key"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )

    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 4_000,
        "new": 2_000,
    }


def test_uncommitted_or_replayed_upsert_has_no_effect(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, {1: "first"}), version=0)
    table.upsert(make_key_value_df(spark, {1: "replayed"}), version=0)
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "write_bytes", lambda *args, **kwargs: None)
        table.upsert(make_key_value_df(spark, {1: "written but never committed"}))
    assert table.read().collect() == [(1, "first")]
    table.upsert(make_key_value_df(spark, {2: "second"}))
    assert sorted(table.read().collect()) == [(1, "first"), (2, "second")]
