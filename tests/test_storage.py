"""Tests for scratch directories, persisted JSON values and the upsert table."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowgauge.sources.files import (
    exists,
    materialize,
    load_or_create_json,
    new_scratch_path,
    staged,
)
from flowgauge.sources.upsert import UpsertTable
from tests.build import make_df
from tests.compare import rows

SCHEMA = "name string, amount bigint"


def make_amounts_df(*records):
    return make_df(records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(make_amounts_df(("a", 1), ("b", 1), ("b", 2)), version=0)
    return table


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(make_amounts_df(("a", 1)), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [("a", 1)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "test")


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(make_amounts_df(("a", 1)), "test") as staged_df:
        path = staged_df.inputFiles()[0]
        assert rows(staged_df) == [("a", 1)]
    assert not exists(spark, path)


def test_load_or_create_json_reuses_persisted_value(spark, tmp_path):
    path = str(tmp_path / "new" / "value.json")
    assert load_or_create_json(spark, path, lambda: {"lanes": ["é"]}) == {
        "lanes": ["é"]
    }
    assert load_or_create_json(spark, path, lambda: "something else") == {
        "lanes": ["é"]
    }


def test_new_table_is_empty(spark, tmp_path):
    assert (
        rows(UpsertTable(spark, str(tmp_path / "none"), SCHEMA, ["name"]).read()) == []
    )


def test_upsert_replaces_all_rows_with_matching_keys(table):
    table.upsert(make_amounts_df(("b", 3), ("c", 3)), version=1)
    table.upsert(make_amounts_df(("c", 4), ("c", 4)), version=2)
    assert rows(table.read()) == [("a", 1), ("b", 3), ("c", 4), ("c", 4)]
    assert rows(table.read(before=2)) == [("a", 1), ("b", 3), ("c", 3)]


def test_merge_is_idempotent(table):
    for _ in range(2):
        table.merge(make_amounts_df(("a", 10)), version=1, amount=F.sum("amount"))
    assert rows(table.read())[0] == ("a", 11)


def test_replayed_upsert_preserves_existing_reader_snapshot(table):
    table.upsert(make_amounts_df(("a", 2)), version=1)
    snapshot_df = table.read()
    table.upsert(make_amounts_df(("a", 3)), version=1)
    assert (rows(snapshot_df)[0], rows(table.read())[0]) == (("a", 2), ("a", 3))


def test_uncommitted_version_is_ignored_and_replaced(table, tmp_path):
    table.upsert(make_amounts_df(("a", 99)), version=1)
    (tmp_path / "version=1" / "attempt=0" / "_SUCCESS").unlink()
    assert (table.next_version(), rows(table.read())[0]) == (1, ("a", 1))
    table.upsert(make_amounts_df(("a", 2)), version=1)
    assert rows(table.read()) == [("a", 2), ("b", 1), ("b", 2)]


def test_upsert_rejects_versions_from_another_checkpoint(table):
    table.upsert(make_amounts_df(), version=1)
    for version in (0, 3):
        with pytest.raises(ValueError, match="expects version 2"):
            table.upsert(make_amounts_df(("a", 5)), version)


def test_read_skips_versions_superseded_by_compaction(table):
    for version in range(1, 18):
        table.upsert(make_amounts_df((f"n{version % 2}", version)), version)
    assert rows(table.read()) == [("a", 1), ("b", 1), ("b", 2), ("n0", 16), ("n1", 17)]
    version_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert version_dirs == {"version=0", "version=16", "version=17"}
    assert rows(table.read_versions([16])) == [("n0", 16), ("n1", 15)]


def test_upsert_without_keys_overwrites_all_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, [])
    for version, records in enumerate([[("a", 1)], [("b", 2)], []]):
        table.upsert(make_amounts_df(*records), version)
        assert rows(table.read()) == records
