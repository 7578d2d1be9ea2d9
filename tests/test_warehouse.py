"""Tests for publishing tables: visibility to readers and the files affected by each write."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from starmart import scratch
from starmart.errors import ConfigurationError, PublishConflictError, SchemaError
from starmart.sources.warehouse import Warehouse
from tests.support import write_parquet_file, frame, rows, collect_table_rows

SCHEMA = "key int, value string"


def make_records(**keys_by_value: int | None) -> list[dict]:
    return [{"key": key, "value": value} for value, key in keys_by_value.items()]


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.draft() as draft:
        draft.replace("a.one", spark.range(1))
    previous_snapshot = warehouse.current()
    with warehouse.draft() as draft:
        draft.replace_all({"a.one": spark.range(2), "b.two": spark.range(1)})
        assert draft.table("a.one").count() == 2
        assert collect_table_rows(warehouse) == {"a.one": [(0,)]}
    assert collect_table_rows(warehouse) == {"a.one": [(0,), (1,)], "b.two": [(0,)]}
    assert rows(previous_snapshot.table("a.one")) == [(0,)]


def test_failed_job_publishes_nothing(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.draft() as draft:
        draft.replace("a.one", spark.range(1))
        raise KeyboardInterrupt
    assert warehouse.current().number == 0


def test_concurrent_jobs_commit_unless_they_conflict(spark, warehouse):
    with warehouse.draft() as outer_draft:
        outer_draft.replace("a.one", spark.range(1))
        with warehouse.draft() as inner_draft:
            inner_draft.replace("a.two", spark.range(2))
    assert set(warehouse.current().tables) == {"a.one", "a.two"}

    with pytest.raises(
        PublishConflictError, match="a.two"
    ), warehouse.draft() as outer_draft:
        outer_draft.replace("a.one", outer_draft.table("a.two"))
        with warehouse.draft() as inner_draft:
            inner_draft.truncate("a.two")
    assert collect_table_rows(warehouse) == {"a.one": [(0,)], "a.two": []}


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append("a.one", spark.range(1))
    with warehouse.draft() as draft:
        draft.append("a.one", spark.range(1, 2).selectExpr("'x' AS note", "id"))
        with pytest.raises(SchemaError, match="a.one.id"):
            draft.append("a.one", spark.range(1).selectExpr("string(id) AS id"))
    assert rows(warehouse.table("a.one")) == [(0, None), (1, "x")]
    assert warehouse.current().n_rows("a.one") == 2
    assert rows(warehouse.current().appended_since(draft.base, "a.one")) == [(1, "x")]


def test_upsert_writes_one_directory_and_preserves_source_files(
    spark, tmp_path, any_size
):
    base_dir = tmp_path / "odd [name] é%20{x}"
    write_parquet_file(base_dir / "in" / "kept.parquet", make_records(a=1), SCHEMA)
    source_dir = write_parquet_file(
        base_dir / "in" / "hit.parquet", make_records(b=2, c=None, d=4), SCHEMA
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    keys = frame(spark, make_records(c=None, d=4, e=5), "key int")
    with warehouse.draft() as draft:
        draft.adopt("a.one", source_dir)
        draft.append("a.one", frame(spark, make_records(f=6), SCHEMA))
        draft.upsert("a.one", frame(spark, make_records(C=None, E=5), SCHEMA), keys)
    assert rows(warehouse.table("a.one")) == [
        (1, "a"),
        (2, "b"),
        (5, "E"),
        (6, "f"),
        (None, "C"),
    ]
    assert warehouse.current().n_rows("a.one") == 5
    (output_dir,) = warehouse.current().paths("a.one")
    assert Path(output_dir.removeprefix("file:")).is_dir()
    assert {path.name for path in Path(source_dir).iterdir()} == {
        "kept.parquet",
        "hit.parquet",
    }


def test_only_relevant_date_partitions_are_written_and_read(spark, warehouse):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    for index, days in enumerate([[], [first_day, second_day], [second_day]]):
        with warehouse.draft() as draft:
            totals = frame(
                spark, [{"on": day, "n": index} for day in days], "on date, n int"
            )
            assert draft.replace_days("a.one", totals, "on") == list(map(str, days))
    assert rows(warehouse.table("a.one")) == [(first_day, 1), (second_day, 2)]
    assert draft.paths("a.one")[0] == draft.base.paths("a.one")[0]
    assert len(draft.days("a.one", [second_day, date(2024, 1, 3)]).inputFiles()) == 1


def test_upsert_handles_empty_table_and_empty_updates(spark, warehouse):
    for records in (make_records(), make_records(a=1), make_records()):
        with warehouse.draft() as draft:
            updates_df = frame(spark, records, SCHEMA)
            draft.upsert("a.one", updates_df, updates_df.select("key"))
    assert rows(warehouse.table("a.one")) == [(1, "a")]


def test_folders_are_unused_when_no_recent_release_references_them(spark, warehouse):
    def publish_at(timestamp: int, table_name: str) -> str:
        with warehouse.draft() as draft:
            draft.replace(table_name, spark.range(1))
        (table_dir,) = draft.paths(table_name)
        manifest_path = max(
            Path(warehouse.root.removeprefix("file:")).glob("_releases/*.json")
        )
        for path in (table_dir.removeprefix("file:"), manifest_path):
            os.utime(path, (timestamp, timestamp))
        return table_dir

    def list_unused_since(timestamp: int) -> list[str]:
        return warehouse.unused_folders(datetime.fromtimestamp(timestamp))

    assert list_unused_since(10**9) == []
    publish_at(1_000_000, "a.kept")
    replaced_dir = publish_at(2_000_000, "a.one")
    publish_at(3_000_000, "a.one")
    assert list_unused_since(2_500_000) == []
    assert list_unused_since(3_500_000) == [replaced_dir]


def test_rejects_path_traversal_in_table_names(spark, warehouse):
    with pytest.raises(ValueError, match="namespace.table"), warehouse.draft() as draft:
        draft.replace("a./../../b", spark.range(1))


def test_workspace_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, configure, tmp_path
):
    (tmp_path / "theirs").write_text("")
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.CHECKPOINT_SETTING: str(tmp_path)})
    with scratch.workspace(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert list(tmp_path.glob("*/*/*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.starmart.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError):
        scratch.get_checkpoint_dir(spark)


def test_broadcast_size_estimate_accounts_for_string_length(spark, configure):
    configure({scratch.BROADCAST_SETTING: "10000"})
    assert scratch.measure(spark.range(10).selectExpr("repeat('x', 10)")).fits_broadcast
    assert not scratch.measure(
        spark.range(10).selectExpr("repeat('x', 1000)")
    ).fits_broadcast
