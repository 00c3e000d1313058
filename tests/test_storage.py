"""Tests that stored results remain consistent when a run is interrupted."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.sources.csv_files import read_csv, write_csv
from fieldmetrics.sources.datasets import AtomicDatasetGroup, write_dataset
from fieldmetrics.sources.stored_tables import DatedTable, SummaryTable
from tests.building import make_df, parse_iso_date
from tests.comparing import assert_rows_equal

MONDAY = parse_iso_date("2021-03-01")
TUESDAY = parse_iso_date("2021-03-02")
FRIDAY = parse_iso_date("2021-03-05")


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    dataset_group = AtomicDatasetGroup(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dataset_group.read("a")
    dataset_group.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).filter(F.raise_error(F.lit("stopped")).isNull())
    with pytest.raises(Exception, match="stopped"):
        dataset_group.publish({"a": spark.range(2), "b": failing_df})
    assert (dataset_group.read("a").count(), dataset_group.read("b").count()) == (1, 1)
    for row_count in (3, 4):
        dataset_group.publish(
            {"a": spark.range(row_count), "b": spark.range(row_count)}
        )
        assert (dataset_group.read("a").count(), dataset_group.read("b").count()) == (
            row_count,
            row_count,
        )


def test_dataset_group_can_be_published_as_csv(spark, tmp_path):
    dataset_group = AtomicDatasetGroup(spark, str(tmp_path))
    dataset_group.publish({"a": spark.range(2)}, write=write_csv)
    assert_rows_equal(read_csv(spark, dataset_group.path("a")), [(0,), (1,)])


@pytest.mark.parametrize("write", [write_dataset, write_csv])
def test_write_only_overwrites_previous_output(spark, tmp_path, write):
    (tmp_path / "interrupted/_temporary").mkdir(parents=True)
    assert write(spark.range(2), f"{tmp_path}/interrupted").count() == 2
    (tmp_path / "notes.txt").write_text("not a result")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(2), str(path))
    assert (tmp_path / "notes.txt").read_text() == "not a result"


def test_recover_completes_rewrite_interrupted_after_truncation(spark, tmp_path):
    table = SummaryTable(spark, f"{tmp_path}/table", "id bigint")
    table.overwrite(spark.range(2))
    original_overwrite = table.overwrite

    def truncate_and_fail(df):
        original_overwrite(df.limit(0))
        raise InterruptedError

    with patch.object(table, "overwrite", truncate_and_fail), pytest.raises(
        InterruptedError
    ):
        table.rewrite(table.read().union(spark.range(5, 6)))
    assert table.read().isEmpty()

    table.recover()
    assert_rows_equal(table.read(), [(0,), (1,), (5,)])
    table.rewrite(table.read().filter("id > 0"))
    table.recover()
    assert_rows_equal(table.read(), [(1,), (5,)])


def test_rewrite_dates_leaves_other_partitions_unchanged(spark, tmp_path):
    schema = "id bigint, day date"
    table = DatedTable(spark, f"{tmp_path}/table", schema, "day")
    table.append(make_df(spark, schema, [(1, MONDAY), (2, TUESDAY), (3, FRIDAY)]))
    friday_files = table.read_dates([FRIDAY]).inputFiles()

    updated_df = table.read_dates([MONDAY, TUESDAY]).withColumn("day", F.lit(TUESDAY))
    table.rewrite_dates({MONDAY, TUESDAY}, updated_df)
    assert_rows_equal(table.read(), [(1, TUESDAY), (2, TUESDAY), (3, FRIDAY)])
    assert (
        table.read_dates([FRIDAY, parse_iso_date("1999-01-01")]).inputFiles()
        == friday_files
    )
    assert not any((tmp_path / "table.recovery").iterdir())


@pytest.mark.parametrize("moves", range(4))
def test_revision_recovers_from_any_failed_rename_without_rewriting_files(
    spark, tmp_path, moves
):
    schema = "id bigint, day date"
    table = DatedTable(spark, f"{tmp_path}/table", schema, "day")
    table.append(make_df(spark, schema, [(1, MONDAY), (2, TUESDAY), (3, FRIDAY)]))
    original_move_entries = storage.move_entries
    remaining_moves = iter(range(moves))

    def move_until_interrupted(session, names, source, target):
        for name in names:
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move_entries(session, [name], source, target)

    updated_df = table.read_dates([MONDAY, TUESDAY]).withColumn("day", F.lit(TUESDAY))
    with patch.object(storage, "move_entries", move_until_interrupted), pytest.raises(
        InterruptedError
    ):
        table.revise(updated_df, [MONDAY])
    files = sorted(file.name for file in tmp_path.rglob("part-*"))
    table.recover()
    assert_rows_equal(table.read(), [(1, TUESDAY), (2, TUESDAY), (3, FRIDAY)])
    assert table.read_dates([MONDAY]).isEmpty()
    assert (
        sorted(file.name for file in tmp_path.rglob("part-*")) == files
        and len(files) == 4
    )


def test_revision_interrupted_before_commit_marker_is_discarded(spark, tmp_path):
    schema = "id bigint, day date"
    table = DatedTable(spark, f"{tmp_path}/table", schema, "day")
    table.revise(make_df(spark, schema, [(1, MONDAY)]))
    with pytest.raises(InterruptedError), table.revision(
        make_df(spark, schema, [(2, MONDAY)])
    ):
        raise InterruptedError
    table.recover()
    table.revise(make_df(spark, schema, [(3, FRIDAY)]))
    assert_rows_equal(table.read(), [(1, MONDAY), (3, FRIDAY)])


def test_file_listing_preserves_special_characters(spark, tmp_path):
    folder, names = tmp_path / "[a] {b,c}", ["a, b", "line\nbreak", "x=1%20", "é #?"]
    (folder / "empty").mkdir(parents=True)
    (folder / "full").mkdir()
    for name in names:
        (folder / "full" / name).touch()
    assert storage.list_names(spark, f"{folder}/full") == names
    assert (
        storage.list_names(spark, f"{folder}/empty")
        == storage.list_names(spark, f"{folder}/none")
        == []
    )
    assert storage.find_matching_paths(spark, str(folder), "{empty,full,none}/a*") == [
        f"file:{folder}/full/a, b"
    ]
    assert storage.find_matching_paths(spark, f"{tmp_path}/none", "a") == []


def test_materialized_partitions_are_ordered_and_read_only_their_own_files(spark):
    with storage.scratch(spark):
        partitions = dict(
            storage.materialize_parts(
                spark.range(6).selectExpr("id", "id % 3 * 5 AS part"), "part"
            )
        )
        assert list(partitions) == [0, 5, 10]
        assert_rows_equal(partitions[5], [(1,), (4,)])
        (partition_dir,) = {
            Path(urlparse(file).path).parent for file in partitions[5].inputFiles()
        }
        assert (
            list(
                storage.materialize_parts(
                    spark.range(0).selectExpr("id", "id AS part"), "part"
                )
            )
            == []
        )
    assert partition_dir.name == "part=5" and not partition_dir.parent.exists()


def test_staged_data_is_written_under_checkpoint_root_and_deleted_on_exit(spark):
    with storage.staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(storage.get_checkpoint_root(spark)).path)
        assert staged_df.count() == 3
    assert not file.parent.exists() and file.parent.parent.exists()


def test_checkpoint_root_uses_session_conf(spark, tmp_path):
    original_dir = spark.sparkContext.getCheckpointDir() or str(tmp_path)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
    )
    try:
        assert storage.get_checkpoint_root(session) == str(tmp_path)
        assert str(tmp_path) in spark.sparkContext.getCheckpointDir()
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result(spark):
    def list_part_files() -> set[Path]:
        return set(
            Path(urlparse(storage.get_checkpoint_root(spark)).path).rglob("part-*")
        )

    source_df = storage.materialize(spark.range(3))
    initial_files = list_part_files()
    result_df = storage.materialize_with_cleanup(
        spark, lambda: storage.checkpoint(storage.materialize(source_df))
    )
    assert len({path.parent for path in list_part_files() - initial_files}) == 1
    assert_rows_equal(result_df, source_df)
