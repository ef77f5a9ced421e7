"""Test snapshot tables, control files and the shared scratch folder."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rooftally.operators.joins import MAX_PUSHDOWN_VALUES
from rooftally.session import temporary_settings
from rooftally.sources.files import Folder
from rooftally.sources.scratch import (
    CLEAN_SHUFFLES,
    resolve_output_folder,
    get_checkpoint_folder,
    stage,
    staging_area,
)
from rooftally.sources.snapshots import (
    SnapshotTable,
    read_snapshot,
    find_unreferenced_folders,
)
from tests.builders import archive_date, make_dataframe, collect_sorted_rows

SCHEMA = "since DATE, n BIGINT"


def add_up(rows):
    return rows.groupBy("since").agg(F.sum("n").alias("n"))


def add(spark, table, version, *rows):
    updates = make_dataframe(spark, rows, SCHEMA)
    table.merge(version, updates, table.periods_of(updates), add_up)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "since")
    assert collect_sorted_rows(table.read()) == []
    add(spark, table, 0, (archive_date(0), 1), (archive_date(1), 1))
    add(spark, table, 1, (archive_date(1), 5))
    add(spark, table, 1, (archive_date(1), 5))
    add(spark, table, 2, (archive_date(2), 7))
    assert collect_sorted_rows(table.read()) == [
        (archive_date(0), 1),
        (archive_date(1), 6),
        (archive_date(2), 7),
    ]
    assert [path.name for path in tmp_path.glob("version=1/period=*")] == [
        f"period={archive_date(1)}"
    ]
    assert find_unreferenced_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/version=0/period={archive_date(1)}"
    ]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "since")
    add(spark, table, 0, (archive_date(0), 1))
    with pytest.raises(Exception, match="lost"):
        table.append(
            1, table.read().withColumn("n", F.expr("n + bigint(raise_error('lost'))"))
        )
    assert collect_sorted_rows(read_snapshot(spark, str(tmp_path))) == [
        (archive_date(0), 1)
    ]
    add(spark, table, 1, (archive_date(0), 1))
    assert collect_sorted_rows(table.read()) == [(archive_date(0), 2)]


def test_partition_fragmented_by_appends_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rooftally.sources.snapshots.MAX_FOLDERS_PER_PERIOD", 2)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "since")
    for version in range(3):
        table.append(version, make_dataframe(spark, [(archive_date(0), 1)], SCHEMA))
    snapshot = read_snapshot(spark, str(tmp_path))
    assert collect_sorted_rows(snapshot) == [(archive_date(0), 1)] * 3
    assert all("version=2" in path for path in snapshot.inputFiles())


def test_key_lookup_pushes_down_small_key_sets_and_handles_large_ones(
    spark, tmp_path, set_conf
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "since", order=["n"])
    n_stored = 400_000
    since_expr = f"DATE '{archive_date(0)}' AS since"
    table.append(
        0, spark.range(n_stored).selectExpr(since_expr, f"id * 7919 % {n_stored} AS n")
    )
    set_conf({"spark.sql.adaptive.enabled": "false"})

    few_keys = make_dataframe(
        spark,
        [
            (archive_date(0), 5),
            (archive_date(0), 5),
            (archive_date(0), 333_333),
            (archive_date(0), -1),
            (archive_date(0), None),
            (archive_date(1), 6),
        ],
        SCHEMA,
    )
    existing = table.known(few_keys, ["since", "n"])
    assert sorted(row.n for row in existing.collect()) == [5, 333_333]
    scan = existing._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and 0 < scan.metrics().apply("numOutputRows").value() <= n_stored / 8
    )
    assert collect_sorted_rows(table.absent(few_keys, ["since", "n"])) == [
        (archive_date(0), None),
        (archive_date(0), -1),
        (archive_date(1), 6),
    ]

    many_keys = spark.range(-2, 2 * MAX_PUSHDOWN_VALUES).selectExpr(
        since_expr, "id AS n"
    )
    assert collect_sorted_rows(table.absent(many_keys, ["since", "n"]), "n") == [
        (-2,),
        (-1,),
    ]


def test_commit_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.commit_json("first.json", ["é"])
    with pytest.raises(FileExistsError):
        folder.commit_json("first.json", ["other"])
    assert (folder.names(), folder.read_json("first.json")) == (["first.json"], ["é"])


def test_output_defaults_to_checkpoint_folder(spark):
    assert resolve_output_folder(spark, None).startswith(get_checkpoint_folder(spark))
    assert resolve_output_folder(spark, "given") == "given"


def test_staging_area_cleans_up_only_its_own_files(spark):
    def path_exists(path):
        return Folder(spark, path).has("")

    previously_staged = stage(spark.range(3))
    with staging_area(spark):
        staged_files = stage(previously_staged).inputFiles()
        assert all(map(path_exists, staged_files))
    assert (
        not any(map(path_exists, staged_files))
        and stage(previously_staged).count() == 3
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("before", ["true", "false"])
def test_staging_preserves_shuffle_cleanup_setting(spark, set_conf, before):
    set_conf({CLEAN_SHUFFLES: before})
    stage(spark.range(3))
    assert spark.conf.get(CLEAN_SHUFFLES) == before


def test_overlapping_contexts_restore_setting_on_last_exit(spark):
    first, second = (
        temporary_settings(spark, {"rooftally.trial": "on"}) for _ in range(2)
    )
    with ExitStack() as outer_stack:
        with first:
            outer_stack.enter_context(second)
        assert spark.conf.get("rooftally.trial") == "on"
    assert spark.conf.get("rooftally.trial", None) is None
