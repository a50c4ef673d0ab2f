"""Tests for releases, project areas and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit import ProjectArea, Release
from cohortkit.sources import project_area
from cohortkit.sources.release import ReleaseError
from cohortkit.sources.scratch import free_materialized, materialize, get_checkpoint_dir
from tests.support.compare import to_multiset
from tests.support.releases import write_table


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k int, v string")


def test_schema_check_reports_missing_tables_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"moh_uid": ["1"], "msd_uid": [1]}), tmp_path / "service_roll.parquet"
    )
    with pytest.raises(ReleaseError) as exc_info:
        Release(spark, str(tmp_path)).check()
    exc_info.match("table payroll cannot be read")
    exc_info.match("service_roll.moh_uid is string, expected bigint")
    exc_info.match("service_roll.swn_nbr is missing")


def test_fingerprint_tracks_only_declared_inputs_and_detects_same_size_changes(
    spark, release_of
):
    release_dir = release_of(service_roll=[dict(moh_uid=1)])
    roll_path = Path(release_dir, "service_roll.parquet")
    input_tables = ["service_roll"]
    fingerprint = Release(spark, release_dir).stamp(input_tables)
    original_stat = roll_path.stat()
    assert Release(spark, f"{release_dir}/").stamp(input_tables) == fingerprint
    assert Release(spark, release_dir).stamp(input_tables, "other rules") != fingerprint
    assert (
        Release(spark, release_dir, release_id="reissued").stamp(input_tables)
        != fingerprint
    )
    write_table(Path(release_dir, "payroll.parquet"), "payroll", [dict(uid=1)])
    assert Release(spark, release_dir).stamp(input_tables) == fingerprint
    write_table(roll_path, "service_roll", [dict(moh_uid=2)])
    os.utime(roll_path, (original_stat.st_atime, original_stat.st_mtime + 60))
    assert roll_path.stat().st_size == original_stat.st_size
    assert Release(spark, release_dir).stamp(input_tables) != fingerprint


def test_table_can_be_overwritten_from_itself_without_affecting_readers(spark, area):
    original_df = area.write("t", rows(spark, (1, "a")))
    area.write("t", original_df.selectExpr("k + 1 AS k", "v"))
    assert to_multiset(original_df) == to_multiset([(1, "a")])
    assert to_multiset(ProjectArea(spark, area.root).read("t")) == to_multiset(
        [(2, "a")]
    )


def test_uncommitted_table_versions_are_ignored(spark, area):
    rows(spark, (9, "left by a made-up crash")).write.parquet(
        f"{area.root}/t/table_version=1"
    )
    assert not area.has("t")
    with pytest.raises(LookupError):
        area.read("t")
    area.write("t", rows(spark, (1, "a")))
    rows(spark, (9, "left by a made-up crash")).write.parquet(
        f"{area.root}/t/table_version=3"
    )
    area.upsert("t", rows(spark, (2, "b")), ["k"])
    assert to_multiset(area.read("t")) == to_multiset([(1, "a"), (2, "b")])


def test_table_origin_is_retained_across_writes(spark, area):
    area.write("t", rows(spark, (1, "a")), origin="spring")
    area.write("t", rows(spark, (1, "b")))
    assert area.has("t", "spring")
    assert not area.has("t", "autumn")


def test_upserts_replace_by_key_and_compact_at_version_limit(spark, area, monkeypatch):
    monkeypatch.setattr(project_area, "MAX_VERSIONS_PER_TABLE", 3)
    area.write("t", rows(spark, (1, "kept"), (None, "old")))
    for n in range(10):
        area.upsert("t", rows(spark, (None, str(n)), (2, str(n))), ["k"])
        assert to_multiset(area.read("t")) == to_multiset(
            [(1, "kept"), (None, str(n)), (2, str(n))]
        )
    active_versions = {Path(file).parent.name for file in area.read("t").inputFiles()}
    superseded_versions = {Path(folder).name for folder in area.superseded("t")}
    assert len(active_versions) <= 3
    assert (
        superseded_versions
        == {folder.name for folder in Path(area.root, "t").iterdir()} - active_versions
    )


def test_read_with_key_filter_returns_latest_rows(spark, area):
    area.write("t", rows(spark, (1, "a"), (2, "b"), (3, "c")))
    area.upsert("t", rows(spark, (2, "y"), (3, "z")), ["k"])
    keys_df = rows(spark, (1, ""), (2, ""), (2, "")).select("k")
    assert to_multiset(area.read("t", among=keys_df)) == to_multiset(
        [(1, "a"), (2, "y")]
    )


def test_database_views_persist_across_sessions_and_reflect_upserts(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS project")
    area = ProjectArea(spark, str(tmp_path), database="project")
    views = {"letters": "SELECT v FROM {table} WHERE k < 3"}
    area.write("t", rows(spark, (1, "a"), (2, "b"), (3, "c")))
    area.publish("t", views)
    assert to_multiset(spark.newSession().table("project.letters")) == to_multiset(
        ["a", "b"]
    )
    area.upsert("t", rows(spark, (1, "z")), ["k"])
    assert to_multiset(spark.newSession().table("project.letters")) == to_multiset(
        ["z", "b"]
    )


def test_views_persist_in_project_area_and_reflect_overwrites(spark, area):
    views = {"small_letters": "SELECT v FROM {table} WHERE k < 3"}
    area.write("t", rows(spark, (1, "a"), (3, "c")))
    area.publish("t", views)
    files_before = set(Path(area.root).rglob("*"))
    area.publish("t", views)
    assert set(Path(area.root).rglob("*")) == files_before

    reopened_area = ProjectArea(spark.newSession(), area.root)
    assert to_multiset(reopened_area.view("small_letters")) == to_multiset(["a"])
    area.write("t", rows(spark, (2, "b")))
    assert (
        to_multiset(reopened_area.view("small_letters"))
        == to_multiset(spark.table("small_letters"))
        == to_multiset(["b"])
    )


def test_materialized_results_and_default_areas_use_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in ProjectArea(spark).root
    assert ProjectArea(spark).root != ProjectArea(spark).root


def test_free_materialized_deletes_only_materialized_results(spark, area):
    table_df = area.write("t", spark.range(3))
    materialized_df = materialize(table_df)
    materialized_dir = Path(
        materialized_df.inputFiles()[0].removeprefix("file:")
    ).parent
    for df in (table_df, materialized_df.filter("id > 0")):
        free_materialized(df)
    assert table_df.count() == materialized_df.count() == 3
    free_materialized(materialized_df)
    assert not materialized_dir.exists()


def test_missing_checkpoint_dir_on_cluster_raises_without_local_fallback():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_context))
